"""Account activity over time: running balances, turnover spikes, idle accounts and pass-through activity.

All windows run over daily aggregates, so partition size is bounded by the number of days, not by ledger size.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kopeck.functions.columns import month_start
from kopeck.functions.money import or_zero
from kopeck.operators.ledger import clean_operations, explode_ledger_sides
from kopeck.operators.ownership import deduplicate_accounts


def compute_running_balances(operations: DataFrame) -> DataFrame:
    """Compute debits, credits and the cumulative closing balance per account, currency and day."""
    is_debit = F.col("is_debit")
    amount = F.col("amount")
    daily_totals = (
        explode_ledger_sides(
            clean_operations(operations.dropna(subset=["date_op", "currency"]))
        )
        .dropna(subset="account_id")
        .groupBy("account_id", "currency", "date_op")
        .agg(
            F.sum(F.when(is_debit, amount)).alias("debit_amt"),
            F.sum(F.when(~is_debit, amount)).alias("credit_amt"),
        )
        .dropna(how="all", subset=["debit_amt", "credit_amt"])
        .withColumns(
            {"debit_amt": or_zero("debit_amt"), "credit_amt": or_zero("credit_amt")}
        )
    )
    running_window = (
        Window.partitionBy("account_id", "currency")
        .orderBy("date_op")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_totals.withColumn(
        "balance", F.sum(F.col("credit_amt") - F.col("debit_amt")).over(running_window)
    )


def detect_turnover_spikes(
    account_mart: DataFrame,
    lookback_days: int = 30,
    min_days: int = 5,
    factor: int | Decimal = 5,
) -> DataFrame:
    """Compare each account's daily turnover with its previous ``lookback_days`` calendar days and flag spikes.

    A day is a spike if its turnover exceeds ``factor`` times the lookback average, which must be positive and cover
    at least ``min_days`` active days. Lookback aggregates are computed as the difference of two running totals, so
    their cost does not depend on the window length.
    """
    daily_totals = account_mart.groupBy("AccountId", "CutoffDt").agg(
        F.sum(F.col("TotalAmt") * F.col("copies")).alias("TotalAmt")
    )
    account_window = Window.partitionBy("AccountId").orderBy("day")

    def aggregate_over_lookback(agg_expr: Column) -> Column:
        through_previous_day = agg_expr.over(
            account_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        before_lookback = agg_expr.over(
            account_window.rangeBetween(Window.unboundedPreceding, -lookback_days - 1)
        )
        return or_zero(through_previous_day) - or_zero(before_lookback)

    prior_days = F.col("prior_days")
    prior_amt = F.col("prior_amt")
    is_spike = (
        (prior_days >= min_days)
        & (prior_amt > 0)
        & (F.col("TotalAmt") * prior_days > prior_amt * factor)
    )
    return (
        daily_totals.withColumn("day", F.unix_date("CutoffDt"))
        .select(
            *daily_totals.columns,
            aggregate_over_lookback(F.count("*")).cast("int").alias("prior_days"),
            aggregate_over_lookback(F.sum("TotalAmt")).alias("prior_amt"),
        )
        .withColumn("is_spike", is_spike)
    )


def find_idle_accounts(
    operations: DataFrame, accounts: DataFrame, as_of: date, min_idle_days: int = 60
) -> DataFrame:
    """Return accounts that were neither used nor opened in the ``min_idle_days`` days up to ``as_of``.

    ``idle_days`` is null for an account that was never used and has no opening date.
    """
    last_activity = (
        explode_ledger_sides(operations.where(F.col("date_op") <= as_of))
        .groupBy("account_id")
        .agg(F.max("date_op").alias("last_op_date"))
    )
    idle_days = F.datediff(F.lit(as_of), F.greatest("last_op_date", "date_open"))
    return (
        deduplicate_accounts(accounts)
        .join(last_activity, "account_id", "left")
        .select(
            "account_id",
            "client_id",
            "date_open",
            "last_op_date",
            idle_days.alias("idle_days"),
        )
        .where(F.isnull("idle_days") | (F.col("idle_days") >= min_idle_days))
    )


def find_pass_through_accounts(
    daily_metrics: DataFrame, min_percent: int | Decimal = 95, min_days: int = 3
) -> DataFrame:
    """Return accounts whose payments and receipts nearly offset each other on at least ``min_days`` days.

    A day counts as a transit day if both amounts are positive and the smaller is at least ``min_percent`` percent
    of the larger.
    """
    paid = F.col("PaymentAmt")
    received = F.col("EnrollementAmt")
    min_amt = F.least(paid, received)
    max_amt = F.greatest(paid, received)
    is_transit = (paid > 0) & (received > 0) & (min_amt * 100 >= max_amt * min_percent)
    return (
        daily_metrics.dropna(subset="account_id")
        .groupBy(F.col("account_id").alias("AccountId"))
        .agg(
            F.count_if(is_transit).alias("transit_days"),
            F.count("*").alias("active_days"),
            F.sum(F.when(is_transit, min_amt)).alias("transit_amt"),
        )
        .where(F.col("transit_days") >= min_days)
    )


def find_monthly_limit_breaches(
    daily_metrics: DataFrame, metric: str, limit: int | Decimal
) -> DataFrame:
    """Return each account and month whose month-to-date ``metric`` is at least ``limit`` at the end of any day.

    Includes the first breach date, the running total on that date and the month-end total, which may be lower
    because of reversals.
    """
    month_to_date_window = Window.partitionBy("account_id", "month_start").orderBy(
        "date_op"
    )
    breach_date = F.when(F.col("running") >= limit, F.col("date_op"))
    return (
        daily_metrics.withColumn("month_start", month_start("date_op"))
        .withColumn("running", F.sum(or_zero(metric)).over(month_to_date_window))
        .groupBy("account_id", "month_start")
        .agg(
            F.min(breach_date).alias("alert_date"),
            F.min_by("running", breach_date).alias("alert_amt"),
            F.max_by("running", "date_op").alias("month_amt"),
        )
        .dropna(subset="alert_date")
    )
