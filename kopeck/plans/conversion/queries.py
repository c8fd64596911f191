"""Queries that clean amounts and rates and convert operations to roubles."""

from pyspark.sql import DataFrame, SparkSession

from kopeck.functions.money import cast_totals_to_double
from kopeck.operators import rates
from kopeck.operators.ledger import clean_operations
from kopeck.sources.tables import read_ledger, read_rates


def operations_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with decimal-comma strings parsed into exact amounts."""
    return clean_operations(read_ledger(spark, data_dir))


def rates_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rate table with decimal-comma strings parsed into exact rates."""
    return rates.clean_rates(read_rates(spark, data_dir))


def latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest exchange rate records for each currency, which the marts use for conversion."""
    return rates.get_latest_rates(read_rates(spark, data_dir)).select(
        "currency", "rate_date", "rate"
    )


def operations_rub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operations included in the marts, converted to roubles at the latest exchange rate."""
    return rates.convert_at_latest_rate(
        read_ledger(spark, data_dir), read_rates(spark, data_dir)
    )


def operations_rub_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all operations to roubles at the exchange rate as of the operation date."""
    return rates.convert_at_asof_rate(
        read_ledger(spark, data_dir), read_rates(spark, data_dir)
    )


def fx_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's gain or loss on foreign currency positions since booking."""
    return cast_totals_to_double(
        rates.revalue_positions(
            read_ledger(spark, data_dir), read_rates(spark, data_dir)
        )
    )
