"""Scale shuffle partition counts with input size to keep per-task memory bounded.

Spark sizes partitions by compressed bytes, but aggregates per account and day take many times that in memory. The
same applies to scan partitions, which cannot be smaller than a row group. Large inputs are therefore repartitioned
before aggregation. Small inputs keep Spark's default plan.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.session import get_shuffle_partitions

TASK_BYTES_SETTING = "spark.kopeck.taskBytes"
DEFAULT_TASK_BYTES = 4 * 1024 * 1024
_UNKNOWN_SIZE = 2**63 - 1


def repartition_if_large(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large input by ``keys`` ahead of an aggregation or join; return a small input unchanged."""
    num_partitions = estimate_partitions(df)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` like :func:`repartition_if_large`, but also when the input is small."""
    num_partitions = estimate_partitions(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Count rows by ``keys`` into the column ``name``, applying :func:`repartition_if_large` first."""
    return repartition_if_large(df, *keys).groupBy(*keys).agg(F.count("*").alias(name))


def estimate_partitions(df: DataFrame) -> int | None:
    """Estimate one partition per ``spark.kopeck.taskBytes`` of source data, rounded up so that no core is idle.

    Return ``None`` if Spark's defaults already provide that many partitions.
    """
    spark = df.sparkSession
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    num_waves = math.ceil(_estimate_input_bytes(df) / task_bytes / parallelism)
    return num_waves * parallelism if num_waves > 1 else None


def estimate_shuffle_partitions(df: DataFrame) -> int:
    """Return the larger of :func:`estimate_partitions` and the session's shuffle partition count."""
    return max(estimate_partitions(df) or 0, get_shuffle_partitions(df.sparkSession))


def _estimate_input_bytes(df: DataFrame) -> int:
    """Sum the known storage sizes of the source tables of ``df``. A table referenced twice is counted once."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = {
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    }
    return sum(sizes - {_UNKNOWN_SIZE})
