"""Streaming state partitioned by date, so that a micro-batch only reads and writes the dates it affects.

Each date is double-buffered in two slots, and an index tracks the active one. A batch reads the active slot, writes
the other, and then writes a new index, which also alternates between two paths. A retried batch therefore starts
from the same state, and storage never exceeds twice the state size, however long the job runs.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kopeck.functions.columns import date_in
from kopeck.scratch import workspace
from kopeck.sources import files
from kopeck.sources.schemas import DATE, ID, schema
from kopeck.sources.tables import read_parquet, read_paths, overwrite_table

_INDEX_SCHEMA = schema(day=DATE, slot=ID)


@dataclass(frozen=True)
class DatedState:
    """A state snapshot after a micro-batch: each date's active slot, and the dates the batch updated (``touched``)."""

    spark: SparkSession
    folder: str
    schema: StructType
    slots: Mapping[date, int]
    touched: Collection[date] = ()

    @classmethod
    def after_batch(
        cls,
        folder: str,
        batch_id: int,
        batch_df: DataFrame,
        date_col: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> "DatedState":
        """Combine ``batch_df`` with the stored state for its dates using ``merge``. ``date_col`` must have no nulls."""
        spark = batch_df.sparkSession
        previous_index_path, next_index_path = (
            files.join(folder, "index", str(i % 2)) for i in (batch_id - 1, batch_id)
        )
        previous_slots = (
            dict(read_parquet(spark, previous_index_path, _INDEX_SCHEMA).collect())
            if batch_id > 0
            else {}
        )
        previous_state = cls(spark, folder, batch_df.schema, previous_slots)
        with workspace(spark, "batch") as materialize:
            staged_df = materialize(batch_df)
            slot_updates = {
                day: 1 - previous_state.slots.get(day, 1)
                for day in staged_df.agg(F.collect_set(date_col)).first()[0]
            }
            target_slot = date_in(
                date_col, [day for day, slot in slot_updates.items() if slot]
            ).cast("int")
            (
                merge(staged_df.unionByName(previous_state.read(slot_updates)))
                .withColumns(
                    {"day": F.col(date_col).cast("string"), "slot": target_slot}
                )
                .hint("rebalance", "day")
                .write.option("partitionOverwriteMode", "dynamic")
                .parquet(
                    files.join(folder, "rows"),
                    mode="overwrite",
                    partitionBy=["day", "slot"],
                )
            )
        slots = {**previous_state.slots, **slot_updates}
        index = pa.table(
            {
                "day": pa.array(list(slots), pa.date32()),
                "slot": pa.array(slots.values(), pa.int64()),
            }
        )
        overwrite_table(
            spark.createDataFrame(index, _INDEX_SCHEMA).coalesce(1), next_index_path
        )
        return replace(previous_state, slots=slots, touched=sorted(slot_updates))

    def read(self, days: Collection[date]) -> DataFrame:
        """Read the current state for ``days`` without scanning other partitions."""
        slot_paths = [
            f"rows/day={day.isoformat()}/slot={self.slots[day]}"
            for day in days
            if day in self.slots
        ]
        return read_paths(
            self.spark,
            [files.join(self.folder, path) for path in slot_paths],
            self.schema,
            "parquet",
        )
