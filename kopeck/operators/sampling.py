"""Deterministic sampling for tables without a primary key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kopeck.functions.columns import fingerprint
from kopeck.operators.joins import lookup_join
from kopeck.operators.rows import top_n_per_group
from kopeck.scratch import stage

BUCKETS = 1024


def stratified_sample(
    df: DataFrame,
    strata_cols: Sequence[str],
    sample_size: int,
    seed: int,
    num_buckets: int = BUCKETS,
) -> DataFrame:
    """Sample up to ``sample_size`` rows per stratum, uniformly and without replacement.

    The first scan counts each stratum's rows by hash bucket, and sampling from those counts sets a quota per bucket.
    The second scan fills the quotas from the few selected buckets, so most rows are never shuffled. Both steps depend
    only on ``seed`` and row content, not on row order. The stratum's total row count is added as ``stratum_rows``.
    """
    bucketed_df = df.withColumns(
        {"stratum": fingerprint(strata_cols), "content": fingerprint(df.columns)}
    ).withColumn(
        "bucket",
        F.xxhash64("stratum", F.pmod(F.xxhash64(F.lit(seed), "content"), num_buckets)),
    )
    bucket_counts_df = (
        bucketed_df.groupBy("stratum", "bucket")
        .agg(F.count("*").alias("copies"))
        .withColumn("stratum_rows", F.sum("copies").over(Window.partitionBy("stratum")))
    )
    sampled_buckets_df = _sample_without_replacement(
        bucket_counts_df, "stratum", "bucket", sample_size, seed
    )
    quotas_df = sampled_buckets_df.groupBy("bucket", "stratum_rows").agg(
        F.count("*").alias("quota")
    )
    candidates_df = lookup_join(
        bucketed_df, stage(quotas_df, "quotas"), "bucket", "inner"
    )
    distinct_df = candidates_df.groupBy(candidates_df.columns).agg(
        F.count("*").alias("copies")
    )
    sampled_df = _sample_without_replacement(
        distinct_df, "bucket", "content", sample_size, seed
    ).where(F.col("place") <= F.col("quota"))
    return sampled_df.select(*df.columns, "stratum_rows")


def _sample_without_replacement(
    df: DataFrame, group_col: str, item_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` items per group, where each ``item_col`` value has a frequency of ``copies``.

    Each copy gets an independent exponential arrival time and the earliest are selected. ``place`` is the draw order.
    """
    copy_no = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(sample_size))))
    arrivals_df = df.withColumn("copy_no", copy_no).withColumn(
        "arrival", _exponential_order_statistic(item_col, seed)
    )
    return top_n_per_group(arrivals_df, [group_col], ["arrival", item_col], sample_size)


def _exponential_order_statistic(item_col: str, seed: int) -> Column:
    """Return the ``copy_no``-th smallest of ``copies`` exponential arrival times without generating them all.

    The interarrival times are also exponential, with a rate equal to the number of remaining copies.
    """

    def interarrival_time(rank: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), item_col, rank), 11) + 1
        ) / float(2**53)
        return -F.log(uniform) / (F.col("copies") - rank + 1)

    return F.aggregate(
        F.sequence(F.lit(1), "copy_no"),
        F.lit(0.0),
        lambda acc, rank: acc + interarrival_time(rank),
    )
