"""Queries on the network of payments between accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kopeck.bank import CLEARING_ACCOUNT, TECHNICAL_ACCOUNTS
from kopeck.graph.communities import find_communities
from kopeck.graph.edges import aggregate_rouble_flows
from kopeck.graph.groups import find_connected_groups
from kopeck.graph.rank import page_rank
from kopeck.graph.rings import find_rings
from kopeck.graph.trace import trace_funds
from kopeck.operators.rates import convert_at_latest_rate, convert_at_asof_rate
from kopeck.sources.tables import read_ledger, read_rates


def payment_rings(
    spark: SparkSession, data_dir: str, max_days: int = 7, min_percent: int = 90
) -> DataFrame:
    """Find three-account cycles that return nearly the full amount to the payer, a way of inflating turnover."""
    return find_rings(read_ledger(spark, data_dir), max_days, min_percent)


def payment_groups(spark: SparkSession, data_dir: str, min_dates: int = 3) -> DataFrame:
    """Find connected components of accounts linked by regular payments."""
    return find_connected_groups(read_ledger(spark, data_dir), min_dates)


def account_rank(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank weighted by roubles received, so high-ranking payers contribute more."""
    converted_df = convert_at_latest_rate(
        read_ledger(spark, data_dir), read_rates(spark, data_dir)
    )
    return page_rank(aggregate_rouble_flows(converted_df), iterations)


def funds_trace(
    spark: SparkSession,
    data_dir: str,
    source: int = CLEARING_ACCOUNT,
    start_date: date = date(2024, 3, 1),
) -> DataFrame:
    """Find accounts reachable by funds leaving ``source`` since ``start_date``, with earliest arrival and hop count."""
    return trace_funds(read_ledger(spark, data_dir), source, start_date)


def trading_communities(
    spark: SparkSession, data_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Detect communities of accounts whose rouble flows are mostly internal.

    Operations are converted at the rate as of their date, so that older ones are included. The tax and clearing
    accounts are excluded because they are hubs that would connect all accounts.
    """
    converted_df = convert_at_asof_rate(
        read_ledger(spark, data_dir), read_rates(spark, data_dir)
    )
    return find_communities(
        aggregate_rouble_flows(converted_df, TECHNICAL_ACCOUNTS), resolution
    )
