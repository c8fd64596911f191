"""Streaming jobs that maintain small daily aggregates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kopeck.functions.money import or_zero, cast_totals_to_double
from kopeck.operators.ledger import clean_operations
from kopeck.operators.quality import DELIVERY_COUNTERS, compute_delivery_counters
from kopeck.sources import files
from kopeck.sources.schemas import DATE, DOUBLE, ID, OPERATIONS, TEXT, schema
from kopeck.sources.tables import read_parquet, overwrite_table
from kopeck.streaming.job import StreamJob

_COUNTERS_SCHEMA = schema(load_date=DATE, **dict.fromkeys(DELIVERY_COUNTERS, ID))
_DAILY_TOTALS_SCHEMA = schema(
    date_op=DATE,
    currency=TEXT,
    closed_count=ID,
    closed_amt=DOUBLE,
    late_count=ID,
    late_amt=DOUBLE,
)


@dataclass(frozen=True)
class DeliveryQuality(StreamJob):
    """Maintains running :func:`kopeck.operators.quality.compute_delivery_counters` totals for static ``accounts``."""

    accounts: DataFrame

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.table_path, _COUNTERS_SCHEMA)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"counters": stream.writeStream.foreachBatch(self._take_in)}

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the micro-batch's counts to the running totals from the previous batch.

        The totals alternate between two folders, so a retried batch starts from the same state.
        """
        previous_path, next_path = (
            files.join(self.folder, "running", str(i % 2))
            for i in (batch_id - 1, batch_id)
        )
        counters = compute_delivery_counters(batch_df, self.accounts)
        if batch_id > 0:
            combined_df = counters.unionByName(
                read_parquet(self.spark, previous_path, _COUNTERS_SCHEMA)
            )
            counters = combined_df.groupBy("load_date").agg(
                *[F.sum(name).alias(name) for name in DELIVERY_COUNTERS]
            )
        overwrite_table(overwrite_table(counters, next_path), self.table_path)


@dataclass(frozen=True)
class DailyClose(StreamJob):
    """Counts and sums operations per day and currency, split into on-time (within ``grace_days``) and late arrivals.

    Late rows are also appended to an adjustments table. Lateness is based on each row's ``load_date`` rather than
    processing time, so a replay produces the same daily totals.
    """

    grace_days: int = 3

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.table_path, _DAILY_TOTALS_SCHEMA)

    def read_adjustments(self) -> DataFrame:
        """Read the raw operations that arrived after their day was closed."""
        return read_parquet(self.spark, self._adjustments_path, OPERATIONS)

    @property
    def _adjustments_path(self) -> str:
        return files.join(self.folder, "adjustments")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        dated_df = stream.dropna(subset="date_op")
        is_late = F.datediff("load_date", "date_op") > self.grace_days
        totals = (
            clean_operations(dated_df)
            .groupBy("date_op", "currency")
            .agg(
                F.count_if(~is_late).alias("closed_count"),
                or_zero(F.sum(F.when(~is_late, F.col("amount")))).alias("closed_amt"),
                F.count_if(is_late).alias("late_count"),
                or_zero(F.sum(F.when(is_late, F.col("amount")))).alias("late_amt"),
            )
        )
        return {
            "totals": cast_totals_to_double(totals)
            .writeStream.outputMode("complete")
            .foreachBatch(self._store_totals),
            "adjustments": dated_df.where(is_late)
            .writeStream.format("parquet")
            .option("path", self._adjustments_path),
        }

    def _store_totals(self, totals: DataFrame, _batch_id: int) -> None:
        overwrite_table(totals, self.table_path)

    def _settings(self) -> dict[str, str]:
        # Aggregation happens map-side. With one row per day and currency, the state needs only a few state stores.
        return {"spark.sql.shuffle.partitions": "4"}
