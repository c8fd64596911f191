"""Queries that summarise the ledger using approximate aggregates or sampling."""

from pyspark.sql import DataFrame, SparkSession

from kopeck.functions.columns import month_start
from kopeck.operators import estimates
from kopeck.operators.sampling import stratified_sample
from kopeck.sources.tables import read_ledger


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of paying and receiving accounts per day, per month and overall."""
    return estimates.estimate_active_accounts(read_ledger(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount quantiles per month and currency, for use in setting thresholds."""
    return estimates.estimate_amount_quantiles(read_ledger(spark, data_dir))


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: accounts on the debit or credit side of a large share of all operations."""
    return estimates.find_heavy_hitters(read_ledger(spark, data_dir), min_share)


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample operations, stratified by month and currency. The result is deterministic for a given seed."""
    operations_df = read_ledger(spark, data_dir).select(
        month_start("date_op").alias("month_start"), "*"
    )
    return stratified_sample(operations_df, ["month_start", "currency"], size, seed)
