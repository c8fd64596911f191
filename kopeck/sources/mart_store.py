"""Storage for the three published marts."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopeck.sources import files, schemas
from kopeck.sources.partitioned import DatePartitionedTable
from kopeck.sources.tables import read_parquet

_INTAKE_LOG_SCHEMA = schemas.schema(load_date=schemas.DATE)


@dataclass(frozen=True)
class MartStore:
    """The marts under ``folder``, each partitioned by ``CutoffDt``, and a log of processed load dates.

    ``paths`` overrides the location of individual marts, such as those written by another system, which may use
    32-bit ids.
    """

    spark: SparkSession
    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_marts := set(self.paths) - set(schemas.MARTS):
            raise ValueError(f"no mart is called {', '.join(sorted(unknown_marts))}")

    def __getitem__(self, name: str) -> DatePartitionedTable:
        schema = schemas.MARTS[name]
        path = self.paths.get(name) or files.join(self.folder, name)
        return DatePartitionedTable(
            self.spark, str(path), schema, "CutoffDt", order=schema.names[0]
        )

    def register_views(
        self, *names: str, first: date | None = None, last: date | None = None
    ) -> None:
        """Register the named marts (all three by default) as temp views, optionally limited to a date range."""
        for name in names or schemas.MARTS:
            self[name].read(first, last).createOrReplaceTempView(name)

    def describe(self) -> str:
        """Return a human-readable summary of each mart's location and schema."""
        return "\n".join(
            f"{name} at {self[name].path}\n{self[name].schema.treeString()}"
            for name in schemas.MARTS
        )

    def last_load_date(self) -> date | None:
        """Return the latest load date that a refresh has fully processed, if any."""
        if not files.exists(self.spark, self._intake_log):
            return None
        return (
            read_parquet(self.spark, self._intake_log, _INTAKE_LOG_SCHEMA)
            .agg(F.max("load_date"))
            .first()[0]
        )

    def record_load_date(self, load_date: date) -> None:
        """Record that the marts are loaded through ``load_date``. Append mode ensures no earlier entry is lost."""
        self._log_entry(load_date).write.mode("append").parquet(self._intake_log)

    def forget_load_dates(self) -> None:
        """Truncate the load date log. Call this before replacing the marts."""
        if files.exists(self.spark, self._intake_log):
            self._log_entry(None).limit(0).write.mode("overwrite").parquet(
                self._intake_log
            )

    @property
    def _intake_log(self) -> str:
        return files.join(self.folder, "intake_log")

    def _log_entry(self, load_date: date | None) -> DataFrame:
        return self.spark.range(1, numPartitions=1).select(
            F.lit(load_date).cast("date").alias("load_date")
        )
