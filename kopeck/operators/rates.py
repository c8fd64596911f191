"""Currency conversion to roubles, at the latest rate (used by the marts) or the rate as of the operation date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kopeck.bank import BASE_CURRENCY
from kopeck.functions.arithmetic import EXACT, MoneyArithmetic
from kopeck.functions.money import PRODUCT_TYPE, round_to_kopecks
from kopeck.operators.joins import lookup_join
from kopeck.operators.ledger import clean_operations, explode_ledger_sides
from kopeck.operators.rows import union_all
from kopeck.scratch import stage
from kopeck.sources.schemas import POSTING_COLUMNS

_BLOCK_BITS = 9


def clean_rates(rates: DataFrame, arithmetic: MoneyArithmetic = EXACT) -> DataFrame:
    """Parse ``rate`` as a number, using null for unparseable values. No rows are dropped."""
    return rates.withColumn("rate", arithmetic.rate(F.col("rate")))


def get_latest_rates(
    rates: DataFrame, arithmetic: MoneyArithmetic = EXACT
) -> DataFrame:
    """Return all rows for each currency's latest date, including ties, duplicates and unparseable rates."""
    recency_rank = F.rank().over(
        Window.partitionBy("currency").orderBy(F.desc("rate_date"))
    )
    latest_rates = (
        rates.dropna(subset=["currency", "rate_date"])
        .withColumn("age", recency_rank)
        .where(F.col("age") == 1)
    )
    return clean_rates(latest_rates.drop("age"), arithmetic)


def get_latest_rates_with_counts(
    rates: DataFrame, arithmetic: MoneyArithmetic = EXACT
) -> DataFrame:
    """Return :func:`get_latest_rates` with duplicates collapsed into a ``rate_copies`` count to avoid join fan-out."""
    grouped_rates = get_latest_rates(rates, arithmetic).groupBy(
        "currency", "rate_date", "rate"
    )
    return grouped_rates.agg(F.count("*").alias("rate_copies"))


def join_rates(
    cleaned_ops: DataFrame, rates: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Join each operation to every row of ``rates`` for its currency dated on or before the operation."""
    return lookup_join(cleaned_ops, rates, "currency", "inner", source).where(
        F.col("rate_date") <= F.col("date_op")
    )


def convert_at_latest_rate(operations: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert operations to an exact rouble value, ``rub_amount``, at the latest rate for their currency.

    Operations that predate that rate or have no rate are dropped. If a currency has several rows on its latest
    date, the operation appears once per row.
    """
    ops_with_rates = join_rates(
        clean_operations(operations), get_latest_rates(rates), source=rates
    )
    return ops_with_rates.select(*POSTING_COLUMNS, "rate_date", "rate", _rub_amount())


def get_valid_daily_rates(rates: DataFrame) -> DataFrame:
    """Return the highest positive rate per currency and rate date."""
    return (
        clean_rates(rates.dropna(subset=["currency", "rate_date"]))
        .where(F.col("rate") > 0)
        .groupBy("currency", "rate_date")
        .agg(F.max("rate").alias("rate"))
    )


def convert_at_asof_rate(operations: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row per operation, converted at the latest valid rate on or before its date, or with nulls if none.

    The as-of join uses equi-join lookups to avoid sorting the ledger or partitioning it by currency. Dates are bucketed
    into blocks. A rate gets one row per day it covers in its first block and one row per later block it extends into,
    so the lookups stay small even for rates millennia apart. Dates after a currency's last rate are clamped to its date.
    """
    daily_rates = get_valid_daily_rates(rates).withColumn(
        "first", F.unix_date("rate_date")
    )
    next_rate_day = F.lead("first").over(
        Window.partitionBy("currency").orderBy("first")
    )
    rate_intervals = daily_rates.withColumn(
        "last", F.coalesce(next_rate_day - 1, "first")
    )
    first_block_days = F.sequence(
        "first", F.least("last", F.col("first").bitwiseOR(2**_BLOCK_BITS - 1))
    )
    later_blocks = F.when(
        _date_bucket("last") > _date_bucket("first"),
        F.sequence(_date_bucket("first") + 1, _date_bucket("last")),
    )
    rate_calendar = stage(
        union_all(
            rate_intervals.select(
                "currency", "rate_date", "rate", F.explode(periods).alias(name)
            )
            for name, periods in (("day", first_block_days), ("block", later_blocks))
        ),
        "calendar",
    )
    rates_by_day = rate_calendar.dropna(subset="day").drop("block")
    rates_by_block = (
        rate_calendar.dropna(subset="block")
        .drop("day")
        .toDF("currency", "earlier_date", "earlier_rate", "block")
    )
    last_rate_days = rates_by_day.groupBy("currency").agg(
        F.max("day").alias("last_quote")
    )

    keyed_ops = lookup_join(
        clean_operations(operations), last_rate_days, "currency", source=rate_calendar
    )
    keyed_ops = keyed_ops.withColumn(
        "day",
        F.when(F.isnotnull("date_op"), F.least(F.unix_date("date_op"), "last_quote")),
    )
    ops_with_rates = lookup_join(
        keyed_ops, rates_by_day, ["currency", "day"], source=rate_calendar
    ).withColumn("block", _date_bucket("day"))
    ops_with_rates = lookup_join(
        ops_with_rates, rates_by_block, ["currency", "block"], source=rate_calendar
    ).withColumns(
        {
            "rate_date": F.coalesce("rate_date", "earlier_date"),
            "rate": F.coalesce("rate", "earlier_rate"),
        }
    )
    return ops_with_rates.select(*POSTING_COLUMNS, "rate_date", "rate", _rub_amount())


def revalue_positions(operations: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each account's net position per foreign currency, at book value and at the latest valid rate.

    ``book_rub`` converts each operation at its as-of rate, ``current_rub`` converts the whole position at the
    latest rate, and ``gain_rub`` is the difference between the two after rounding.
    """
    foreign_currency_ops = convert_at_asof_rate(
        operations.where(F.col("currency") != BASE_CURRENCY), rates
    )

    def signed_sum(column_name: str) -> Column:
        return F.sum(
            F.when(F.col("is_debit"), -F.col(column_name)).otherwise(F.col(column_name))
        )

    positions = (
        explode_ledger_sides(foreign_currency_ops.dropna(subset=["amount", "rate"]))
        .dropna(subset="account_id")
        .groupBy("account_id", "currency")
        .agg(
            signed_sum("amount").alias("position_amt"),
            round_to_kopecks(signed_sum("rub_amount")).alias("book_rub"),
        )
    )
    current_rates = (
        get_valid_daily_rates(rates)
        .groupBy("currency")
        .agg(F.max_by("rate", "rate_date").alias("rate"))
    )
    current_value = round_to_kopecks(F.col("position_amt") * F.col("rate"))
    return lookup_join(positions, current_rates, "currency", source=rates).select(
        "account_id",
        "currency",
        "position_amt",
        "book_rub",
        current_value.alias("current_rub"),
        (current_value - F.col("book_rub")).alias("gain_rub"),
    )


def _rub_amount() -> Column:
    return (F.col("amount") * F.col("rate")).cast(PRODUCT_TYPE).alias("rub_amount")


def _date_bucket(epoch_day_col: str) -> Column:
    return F.shiftright(epoch_day_col, _BLOCK_BITS)
