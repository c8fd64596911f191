"""Skew-tolerant row selection, ranking and replication that avoid shuffling a whole group to one task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kopeck.operators.sizing import estimate_shuffle_partitions
from kopeck.scratch import stage

_MAX_LOCAL_COPIES = 100
_COPIES_PER_CHUNK = 50_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit map-side (for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``),
    so even a very large group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1).drop("place")


def rank_with_total(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add a 1-based row number per group as ``place`` and the group's sum of ``value_col`` as ``group_total``.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned on the sort order,
    so a large group spans many partitions. Each partition is numbered independently, then offset by the group's
    row count in the preceding partitions. The partitioned data is materialized because range boundaries are
    sampled and must not change between the two reads. ``group_col`` must not contain nulls.
    """
    partitioned_df = stage(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "slice", F.spark_partition_id()
        ),
        "slices",
    )
    group_window = Window.partitionBy(group_col)
    offsets_df = (
        partitioned_df.groupBy(group_col, "slice")
        .agg(F.count("*").alias("size"), F.sum(value_col).alias("subtotal"))
        .select(
            group_col,
            "slice",
            (F.sum("size").over(group_window.orderBy("slice")) - F.col("size")).alias(
                "shift"
            ),
            F.sum("subtotal").over(group_window).alias("group_total"),
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(group_col, "slice").orderBy(*order_by)
    )
    return (
        partitioned_df.withColumn("place", local_row_number)
        .join(offsets_df, [group_col, "slice"])
        .select(
            *df.columns, (F.col("place") + F.col("shift")).alias("place"), "group_total"
        )
    )


def replicate_rows(df: DataFrame, gather_by: Sequence[str] | None = None) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column (at least 1), then drop that column.

    Replication happens after all shuffles. If ``gather_by`` is set, rows with few copies are first rebalanced by those
    columns. Adaptive query execution (AQE) sizes partitions before replication, so rows with many copies are instead
    split into chunks and repartitioned. The partition count scales with the input and is set explicitly so that AQE
    cannot coalesce the partitions.
    """
    low_fanout_df = filter_without_pushdown(df, F.col("copies") <= _MAX_LOCAL_COPIES)
    if gather_by is not None:
        low_fanout_df = low_fanout_df.hint("rebalance", *gather_by)
    chunks_df = (
        filter_without_pushdown(df, F.col("copies") > _MAX_LOCAL_COPIES)
        .withColumn(
            "_made",
            F.explode(
                F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_CHUNK))
            ),
        )
        .repartition(estimate_shuffle_partitions(df), *df.columns, "_made")
        .withColumn(
            "copies",
            F.least(F.col("copies") - F.col("_made"), F.lit(_COPIES_PER_CHUNK)),
        )
    )
    return replicate_without_shuffle(low_fanout_df.unionByName(chunks_df.drop("_made")))


def replicate_without_shuffle(df: DataFrame) -> DataFrame:
    """Replicate rows like :func:`replicate_rows`, but without a shuffle. Use when ``copies`` is known to be small."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies", "_copy"
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter ``df`` without predicate pushdown, for conditions on columns that are expensive to compute.

    Spark would push a plain filter below the projection and recompute those columns for every reference. Generators
    are not pushed down, so this uses one that emits a row only where ``condition`` is true.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
