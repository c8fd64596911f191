"""Ledger-wide statistics computed from fixed-size sketches and histograms to minimise shuffling."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kopeck.functions.columns import month_start
from kopeck.operators.joins import lookup_join
from kopeck.operators.ledger import clean_operations, explode_ledger_sides, side_name
from kopeck.operators.rows import filter_without_pushdown

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_INITIAL_MERGE_GROUPS = 512
_BUCKETS_PER_HEAVY_SHARE = 16


def estimate_active_accounts(
    operations: DataFrame, log2_buckets: int = 14
) -> DataFrame:
    """Count operations and estimate distinct payers and payees at the ``day``, ``month`` and ``all`` grains.

    Builds one HyperLogLog sketch per day and side and merges them for the coarser grains. The default sketch size
    gives a relative error of about 0.8%.
    """
    daily_sketches = (
        operations.dropna(subset="date_op")
        .groupBy("date_op")
        .agg(
            F.count("*").alias("op_count"),
            F.hll_sketch_agg("account_db", log2_buckets).alias("payers"),
            F.hll_sketch_agg("account_cr", log2_buckets).alias("payees"),
        )
    )
    rollup_df = (
        daily_sketches.withColumn("month", month_start("date_op"))
        .rollup("month", "date_op")
        .agg(
            F.sum("op_count").alias("op_count"),
            F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("payers"),
            F.hll_sketch_estimate(F.hll_union_agg("payees")).alias("payees"),
        )
    )
    grain = (
        F.when(F.isnotnull("date_op"), "day")
        .when(F.isnotnull("month"), "month")
        .otherwise("all")
    )
    period_start = F.coalesce("date_op", "month")
    return rollup_df.select(
        grain.alias("grain"),
        period_start.alias("period_start"),
        "op_count",
        "payers",
        "payees",
    )


def estimate_amount_quantiles(
    operations: DataFrame, sketch_size: int = 8_000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of positive amounts per month and currency.

    Each quantile is an observed amount taken from a KLL sketch; at the default size, the rank error is below 0.04%
    with 99% confidence. Nearly every task produces a sketch for the main currency, so they are merged in two stages.
    """
    cleaned_df = clean_operations(operations.dropna(subset=["date_op", "currency"]))
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit(list(_QUANTILES.values()))
    )
    return (
        filter_without_pushdown(cleaned_df, F.col("amount") > 0)
        .withColumns(
            {
                "month_start": month_start("date_op"),
                "merger": F.spark_partition_id() % _INITIAL_MERGE_GROUPS,
            }
        )
        .groupBy("month_start", "currency", "merger")
        .agg(
            F.kll_sketch_agg_double(F.col("amount").cast("double"), sketch_size).alias(
                "sketch"
            )
        )
        .groupBy("month_start", "currency")
        .agg(F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
        .select(
            "month_start",
            "currency",
            F.kll_sketch_get_n_double("sketch").alias("op_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def find_heavy_hitters(operations: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return accounts with at least ``min_share`` of the operations on the debit or the credit side.

    The first pass counts operations in a fixed number of hash buckets. A heavy hitter's bucket always meets the
    threshold too, so the second pass only needs to count the accounts in those few buckets. Its counts are exact.
    """
    num_buckets = math.ceil(_BUCKETS_PER_HEAVY_SHARE / min_share)
    entries = (
        explode_ledger_sides(operations)
        .dropna(subset="account_id")
        .withColumn("bucket", F.pmod(F.xxhash64("account_id"), num_buckets))
    )
    is_heavy = F.col("count") / F.col("side_count") >= min_share
    heavy_buckets = (
        entries.groupBy("is_debit", "bucket")
        .count()
        .withColumn("side_count", F.sum("count").over(Window.partitionBy("is_debit")))
        .where(is_heavy)
        .drop("count")
    )
    # Each side can have at most 1 / min_share heavy buckets, which bounds the size of the lookup table.
    size_bound_df = operations.sparkSession.range(2 * math.ceil(1 / min_share))
    return (
        lookup_join(
            entries,
            heavy_buckets,
            ["is_debit", "bucket"],
            "inner",
            source=size_bound_df,
        )
        .groupBy("is_debit", "account_id", "side_count")
        .count()
        .where(is_heavy)
        .select(
            side_name().alias("side"),
            "account_id",
            F.col("count").alias("op_count"),
            "side_count",
        )
    )
