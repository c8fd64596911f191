"""Mergeable quantile sketches stored as DataFrames of bucket counts.

A sketch counts values in logarithmically spaced buckets (Masson, Rim and Lee, "DDSketch", 2019). Its size depends on
the value range rather than the row count. Sketches are merged by summing counts, so quantiles are deterministic
regardless of partitioning or task completion order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a sketch of ``value_col`` for each group. Values must be non-negative; nulls are ignored.

    Zeros are counted in the null ``bucket``, which sorts first.
    """
    bucket = F.ceil(F.log(value_col) / math.log(_GAMMA)).alias("bucket")
    return (
        df.where(F.isnotnull(value_col))
        .groupBy(*group_cols, bucket)
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge the sketches in each group. The result equals a sketch built from their combined values."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's value count ``n`` and one quantile column per entry in ``probabilities``."""
    sketch_window = Window.partitionBy(*group_cols)
    midpoint = F.pow(F.lit(_GAMMA), "bucket") * 2 / (1 + _GAMMA)
    cumulative_counts = sketches.select(
        *group_cols,
        F.coalesce(midpoint, F.lit(0.0)).alias("value"),
        F.sum("n").over(sketch_window.orderBy("bucket")).alias("reached"),
        F.sum("n").over(sketch_window).alias("n"),
    )
    quantiles = [
        F.min(F.when(F.col("reached") >= p * F.col("n"), F.col("value"))).alias(name)
        for name, p in probabilities.items()
    ]
    return cumulative_counts.groupBy(*group_cols).agg(F.max("n").alias("n"), *quantiles)
