"""Date-partitioned Parquet tables with full and per-partition overwrites."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from kopeck.functions.columns import date_in
from kopeck.operators.rows import replicate_without_shuffle, replicate_rows
from kopeck.sources import files
from kopeck.sources.tables import read_parquet, read_paths


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table partitioned by the date column ``partition``, with each file sorted by ``order``.

    Every write is an idempotent overwrite, so it is safe to retry after an interruption. If the input has a
    ``copies`` column, each row is written that many times. Set ``gathered`` to skip the shuffle when the input is
    already suitably partitioned.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str
    order: str
    gathered: bool = False

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read the table. With ``first`` or ``last`` (inclusive), other partitions are pruned before file listing."""
        if first is None and last is None:
            return read_parquet(self.spark, self.path, self.schema).select(
                self.schema.names
            )
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(f"no table at {self.path}")
        min_folder = self._folder(first or date.min)
        max_folder = self._folder(last or date.max)
        if min_folder == max_folder:
            return self._read_folders(
                [min_folder] if files.exists(self.spark, min_folder) else []
            )
        return self._read_folders(
            [
                folder
                for folder in self._stored_folders()
                if min_folder <= folder <= max_folder
            ]
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write_partitions(df, "static")

    def replace_date(self, df: DataFrame, day: date) -> None:
        """Overwrite the partition for ``day`` with the matching rows of ``df``, even if there are none."""
        partition_df = self._balanced(df.where(date_in(self.partition, [day]))).drop(
            self.partition
        )
        _overwrite_writer(
            partition_df.sortWithinPartitions(self.order), "static"
        ).parquet(self._folder(day))

    def overwrite_dates(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df`` (dynamic partition overwrite)."""
        self._write_partitions(df, "dynamic")

    def replace_dates(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite multiple date partitions in one job, with the same result as :meth:`replace_date`.

        Dynamic overwrite skips existing partitions that have no rows in ``df``. These are detected by their stale
        files and then emptied. Spark lists the files of the affected partitions, in parallel if there are many.
        """
        existing_folders = sorted(
            set(self._stored_folders()) & set(map(self._folder, days))
        )
        old_files = set(self._read_folders(existing_folders).inputFiles())
        self.overwrite_dates(df.where(date_in(self.partition, days)))
        stale_files = old_files.intersection(
            self._read_folders(existing_folders).inputFiles()
        )
        for folder in {path.split("/")[-2] for path in stale_files}:
            self.replace_date(df.limit(0), date.fromisoformat(folder.partition("=")[2]))

    def _stored_folders(self) -> list[str]:
        return [
            files.join(self.path, name)
            for name in files.list_folder(self.spark, self.path)
        ]

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        options = {"basePath": self.path} if folders else {}
        return read_paths(
            self.spark, folders, self.schema, "parquet", **options
        ).select(self.schema.names)

    def _write_partitions(self, df: DataFrame, overwrite_mode: str) -> None:
        sorted_df = self._balanced(df, self.partition).sortWithinPartitions(
            self.partition, self.order
        )
        _overwrite_writer(sorted_df, overwrite_mode).partitionBy(
            self.partition
        ).parquet(self.path)

    def _balanced(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Cast ``df`` to the table schema and rebalance it: a small date goes to one task, and a large one is split."""
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        if "copies" in df.columns:
            with_copies = df.selectExpr(*cast_exprs, "copies")
            return (
                replicate_without_shuffle(with_copies)
                if self.gathered
                else replicate_rows(with_copies, gather_by=partition_cols)
            )
        typed_df = df.selectExpr(*cast_exprs)
        return (
            typed_df if self.gathered else typed_df.hint("rebalance", *partition_cols)
        )

    def _folder(self, day: date) -> str:
        return files.join(self.path, f"{self.partition}={day.isoformat()}")


def _overwrite_writer(df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
    return df.write.mode("overwrite").options(
        partitionOverwriteMode=overwrite_mode, compression="zstd"
    )
