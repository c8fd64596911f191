"""Queries on account activity and payment patterns over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kopeck.functions.money import cast_totals_to_double
from kopeck.operators import account_activity, payment_patterns
from kopeck.operators.marts import account_mart, owned_days
from kopeck.operators.metrics import TURNOVER_METRICS, compute_daily_metrics
from kopeck.sources.tables import read_accounts, read_bank, read_ledger


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily debits, credits and closing balance per account and currency."""
    return cast_totals_to_double(
        account_activity.compute_running_balances(read_ledger(spark, data_dir))
    )


def account_rolling_turnover(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = 30,
    min_days: int = 5,
    factor: int = 5,
) -> DataFrame:
    """Compare daily turnover in the account mart with each account's rolling baseline and flag spikes."""
    bank = read_bank(spark, data_dir)
    mart_df = account_mart(owned_days(bank, TURNOVER_METRICS), bank)
    return cast_totals_to_double(
        account_activity.detect_turnover_spikes(
            mart_df, lookback_days, min_days, factor
        )
    )


def dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 3, 31),
    min_idle_days: int = 60,
) -> DataFrame:
    """Find inactive or never-used accounts, which are absent from recent marts."""
    ledger_df = read_ledger(spark, data_dir)
    accounts_df = read_accounts(spark, data_dir)
    return account_activity.find_idle_accounts(
        ledger_df, accounts_df, as_of, min_idle_days
    )


def transit_accounts(
    spark: SparkSession, data_dir: str, min_percent: int = 95, min_days: int = 3
) -> DataFrame:
    """Find accounts with repeated same-day pass-through activity."""
    daily_metrics_df = compute_daily_metrics(
        read_bank(spark, data_dir), TURNOVER_METRICS
    )
    return cast_totals_to_double(
        account_activity.find_pass_through_accounts(
            daily_metrics_df, min_percent, min_days
        )
    )


def reversal_matching(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Match each reversal to its candidate original payments, keeping unmatched reversals."""
    return payment_patterns.match_reversals(read_ledger(spark, data_dir), window_days)


def recurring_payments(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Find payments that repeat unchanged in consecutive months, such as rent and instalments."""
    return payment_patterns.find_recurring_payments(
        read_ledger(spark, data_dir), min_months
    )
