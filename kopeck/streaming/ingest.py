"""Streaming jobs that append operations to a table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kopeck.functions.money import AMOUNT_TYPE
from kopeck.operators.ledger import clean_operations
from kopeck.sources.exports import OPERATION_FILES, with_export_headers
from kopeck.sources.schemas import DATE, ID, POSTING_COLUMNS, TEXT, schema
from kopeck.sources.tables import read_parquet
from kopeck.streaming.job import StreamJob

_TYPED_OPERATIONS_SCHEMA = schema(
    file_name=TEXT,
    AccountDb=ID,
    AccountCR=ID,
    DateOp=DATE,
    Amount=AMOUNT_TYPE,
    Currency=TEXT,
    Comment=TEXT,
)


class CsvIngest(StreamJob):
    """Appends operation rows from :func:`kopeck.sources.exports.stream_export` with exactly-once semantics."""

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.table_path, _TYPED_OPERATIONS_SCHEMA)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        typed_df = with_export_headers(clean_operations(stream), OPERATION_FILES)
        return {
            "rows": typed_df.writeStream.format("parquet").option(
                "path", self.table_path
            )
        }


@dataclass(frozen=True)
class Deduplication(StreamJob):
    """Appends each distinct posting once, regardless of how late its duplicates arrive.

    This requires state that never expires. To limit the cost, only a SHA-256 digest of each posting is stored,
    on disk in RocksDB with changelog checkpointing. The number of ``state_partitions`` is fixed by the first
    run and defaults to the session's shuffle partition count.
    """

    state_partitions: int | None = None

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.table_path, OPERATION_FILES.schema)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        digest = F.unhex(
            F.sha2(
                F.to_json(F.struct(*POSTING_COLUMNS), {"ignoreNullFields": "true"}), 256
            )
        )
        deduplicated_df = stream.select(
            *POSTING_COLUMNS, digest.alias("digest")
        ).dropDuplicates(["digest"])
        return {
            "rows": deduplicated_df.drop("digest")
            .writeStream.format("parquet")
            .option("path", self.table_path)
        }

    def _settings(self) -> dict[str, str]:
        num_partitions = self.state_partitions or self.spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        return {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.streaming.stateStore.providerClass": (
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
            ),
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        }
