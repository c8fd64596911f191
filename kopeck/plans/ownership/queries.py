"""Queries that deduplicate the account and client tables and track their changes."""

from pyspark.sql import DataFrame, SparkSession

from kopeck.functions.money import cast_totals_to_double
from kopeck.jobs.account_table import AccountTable
from kopeck.operators import ownership
from kopeck.operators.similarity import find_similar_pairs
from kopeck.scratch import new_scratch_path
from kopeck.sources.tables import read_accounts, read_bank, read_clients, read_table


def account_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account with a single owner, resolving duplicate and conflicting records."""
    return ownership.build_account_lookup(
        read_accounts(spark, data_dir), read_clients(spark, data_dir)
    )


def accounts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial accounts table, upsert the change feed into it and return the stored result."""
    table = AccountTable(spark, new_scratch_path(spark, "accounts"))
    table.start_from(read_accounts(spark, data_dir))
    table.merge(_read_account_updates(spark, data_dir))
    return table.read()


def account_owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's ownership history with validity intervals (SCD Type 2)."""
    return ownership.build_owner_history(
        read_accounts(spark, data_dir), _read_account_updates(spark, data_dir)
    )


def turnover_by_owner_at_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily client turnover using point-in-time account ownership."""
    return cast_totals_to_double(
        ownership.turnover_by_owner(
            read_bank(spark, data_dir), _read_account_updates(spark, data_dir)
        )
    )


def similar_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of ids that are likely duplicates of the same client."""
    return find_similar_pairs(read_clients(spark, data_dir))


def _read_account_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_updates")
