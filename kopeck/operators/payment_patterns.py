"""Detect reversals and recurring payments by matching on accounts, currency and amount."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kopeck.functions.columns import month_index
from kopeck.operators.joins import filter_and_reduce
from kopeck.operators.ledger import clean_operations, payments
from kopeck.operators.rows import replicate_rows
from kopeck.operators.sizing import repartition_if_large
from kopeck.scratch import stage

_PAYMENT_SERIES_KEYS = ["account_db", "account_cr", "currency", "amount"]


def match_reversals(operations: DataFrame, window_days: int = 30) -> DataFrame:
    """Return each negative operation with the count and latest date of the payments it may reverse.

    Candidates have the opposite amount, the same accounts and currency, and are dated up to ``window_days`` earlier.
    Both sides are pre-aggregated to one row per key and day, so duplicates cause no join fan-out. The range join
    uses window-sized date buckets, so a reversal joins only to payments in the one or two buckets its window overlaps.
    """
    output_columns = ["account_db", "account_cr", "date_op", "amount", "currency"]
    ops_with_minus_sign = clean_operations(
        operations.where(F.col("amount").contains("-"))
    )
    reversal_counts = (
        ops_with_minus_sign.where(F.col("amount") < 0)
        .groupBy(output_columns)
        .agg(F.count("*").alias("copies"))
    )
    reversals = stage(reversal_counts, "reversals")
    daily_payment_counts = filter_and_reduce(
        payments(operations).withColumn("amount", -F.col("amount")),
        reversals.select(_PAYMENT_SERIES_KEYS),
        "left_semi",
        lambda df: df.groupBy(
            *_PAYMENT_SERIES_KEYS, F.col("date_op").alias("paid_on")
        ).count(),
        source=reversals,
    )

    def date_bucket(date_col: Column | str) -> Column:
        return F.floor(F.unix_date(date_col) / (window_days + 1))

    window_buckets = F.array_distinct(
        F.array(date_bucket(F.date_sub("date_op", window_days)), date_bucket("date_op"))
    )
    in_window = F.datediff("date_op", "paid_on").between(0, window_days)
    matched = (
        reversals.withColumn("tile", F.explode(window_buckets))
        .join(
            daily_payment_counts.withColumn("tile", date_bucket("paid_on")),
            [*_PAYMENT_SERIES_KEYS, "tile"],
            "left",
        )
        .groupBy(*output_columns, "copies")
        .agg(
            F.sum(F.when(in_window, F.col("count")).otherwise(0)).alias(
                "candidate_count"
            ),
            F.max(F.when(in_window, F.col("paid_on"))).alias("original_date"),
        )
    )
    return replicate_rows(matched)


def find_recurring_payments(operations: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs where the same payment recurs in at least ``min_months`` consecutive months."""
    monthly_payments = (
        repartition_if_large(
            payments(operations.dropna(subset="currency")), *_PAYMENT_SERIES_KEYS
        )
        .groupBy(*_PAYMENT_SERIES_KEYS, month_index("date_op").alias("month"))
        .agg(
            F.min("date_op").alias("first_date"),
            F.max("date_op").alias("last_date"),
            F.count("*").alias("ops"),
        )
    )
    # Gaps and islands: the month index minus the row number is constant across consecutive months.
    run_id = F.col("month") - F.row_number().over(
        Window.partitionBy(_PAYMENT_SERIES_KEYS).orderBy("month")
    )
    return (
        monthly_payments.withColumn("run", run_id)
        .groupBy(*_PAYMENT_SERIES_KEYS, "run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.count("*").cast("int").alias("month_count"),
            F.sum("ops").alias("op_count"),
        )
        .where(F.col("month_count") >= min_months)
        .drop("run")
    )
