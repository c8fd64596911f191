"""Data quality queries for the Parquet tables, run before or after a build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopeck.functions.money import cast_totals_to_double
from kopeck.jobs.checks import quarantine_operations
from kopeck.operators import quality
from kopeck.operators.rows import union_all
from kopeck.scratch import new_scratch_path
from kopeck.sources.tables import (
    read_accounts,
    read_bank,
    read_clients,
    read_ledger,
    read_table,
)


def dq_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data quality job's five counts on the Parquet tables instead of CSV files."""
    bank = read_bank(spark, data_dir)
    return quality.summary(bank.operations, bank.accounts, bank.clients)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate client and account ids, and report whether their rows conflict."""
    return union_all(
        quality.find_duplicate_keys(read_table(spark, data_dir, name), key).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key in (
            ("bank_clients", "client_id"),
            ("bank_accounts", "account_id"),
        )
    )


def dq_operation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid operations separately, and return the invalid ones with their rejection reasons."""
    _, quarantined = quarantine_operations(
        read_ledger(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return quarantined


def dq_incomplete_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete client rows with their missing fields and the number of affected accounts."""
    return quality.incomplete_clients(
        read_clients(spark, data_dir), read_accounts(spark, data_dir)
    )


def dq_duplicate_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings, which the marts count more than once."""
    return quality.find_duplicate_operations(read_ledger(spark, data_dir))


def dq_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan account and client references, whose turnover is missing from the marts."""
    return quality.find_orphan_keys(read_bank(spark, data_dir))


def dq_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose registration, opening and first use dates are out of order."""
    return quality.find_date_order_violations(read_bank(spark, data_dir))


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, blanks and lengths for every column of the four mart inputs."""
    table_names = (
        "ledger_operations",
        "bank_accounts",
        "bank_clients",
        "currency_rates",
    )
    return quality.profile_columns(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def dropped_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the ledger reaches the client mart and where the rest is dropped."""
    return cast_totals_to_double(
        quality.count_operation_outcomes(read_bank(spark, data_dir))
    )
