"""Queries that publish marts from the Parquet tables and read back the published data."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopeck.functions.arithmetic import FLOAT32
from kopeck.functions.columns import date_in
from kopeck.functions.money import cast_totals_to_double
from kopeck.jobs import mart_reports
from kopeck.jobs.mart_comparison import compare_stores
from kopeck.jobs.publish import ALL_MARTS, publish_date, publish_marts, refresh_marts
from kopeck.jobs.sql_views import build_drill_down_sql, run_sql
from kopeck.operators.metrics import MartRules
from kopeck.scratch import new_scratch_path
from kopeck.sources.mart_store import MartStore
from kopeck.sources.schemas import ACCOUNT_MART, CLIENT_MART, PAYMENTS_MART
from kopeck.sources.tables import read_bank


def corporate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payments mart: the seven metrics per account, owner and day."""
    return _publish_to_new_store(spark, data_dir, [PAYMENTS_MART])[PAYMENTS_MART].read()


def corporate_payments_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payments mart with float32 amounts, to validate a migration value by value against a legacy mart."""
    store = _create_mart_store(spark)
    publish_marts(
        read_bank(spark, data_dir), store, [PAYMENTS_MART], MartRules(money=FLOAT32)
    )
    return store[PAYMENTS_MART].read()


def corporate_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account mart: daily turnover with the account number, opening date and owner."""
    return _publish_to_new_store(spark, data_dir, [ACCOUNT_MART])[ACCOUNT_MART].read()


def corporate_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client mart: daily turnover across each client's accounts, with client attributes."""
    return _publish_to_new_store(spark, data_dir, [CLIENT_MART])[CLIENT_MART].read()


def read_marts(spark: SparkSession, data_dir: str, num_rows: int = 20) -> DataFrame:
    """Preview the first rows of each published mart."""
    return mart_reports.preview_marts(
        _publish_to_new_store(spark, data_dir, ALL_MARTS), num_rows
    )


def marts_for_cutoff_date(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 3, 15)
) -> DataFrame:
    """Run the daily job for ``cutoff_date`` and return the account mart for that date."""
    store = _create_mart_store(spark)
    publish_date(read_bank(spark, data_dir), store, cutoff_date)
    return store[ACCOUNT_MART].read(cutoff_date, cutoff_date)


def marts_incremental_refresh(
    spark: SparkSession, data_dir: str, published_up_to: date = date(2024, 3, 28)
) -> DataFrame:
    """Build the marts up to a load date, refresh them, and return the client mart with refreshed dates flagged."""
    bank = read_bank(spark, data_dir)
    store = _create_mart_store(spark)
    refresh_marts(bank, store, published_up_to)
    refreshed_dates = refresh_marts(bank, store)
    return (
        store[CLIENT_MART]
        .read()
        .withColumn("refreshed", date_in("CutoffDt", refreshed_dates))
    )


def mart_period_query(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 2, 1),
    end_date: date = date(2024, 2, 29),
) -> DataFrame:
    """Aggregate each account's seven metrics over a date range, using SQL on the published payments mart."""
    store = _publish_to_new_store(spark, data_dir, [PAYMENTS_MART])
    return cast_totals_to_double(
        mart_reports.build_period_report(store, start_date, end_date)
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily turnover between the ledger and each published mart."""
    bank = read_bank(spark, data_dir)
    store = _create_mart_store(spark)
    publish_marts(bank, store)
    return cast_totals_to_double(mart_reports.reconcile(bank, store))


def compare_marts(
    spark: SparkSession,
    data_dir: str,
    baseline_date: date = date(2024, 2, 18),
    tolerance_kopecks: int = 0,
) -> DataFrame:
    """Diff the current marts against marts built from the loads and rates available as of ``baseline_date``."""
    bank = read_bank(spark, data_dir)
    baseline_store = _create_mart_store(spark)
    current_store = _create_mart_store(spark)
    baseline_rates_df = bank.rates.where(F.col("rate_date") <= baseline_date)
    publish_marts(
        replace(
            bank.where(F.col("load_date") <= baseline_date), rates=baseline_rates_df
        ),
        baseline_store,
    )
    publish_marts(bank, current_store)
    return cast_totals_to_double(
        compare_stores(baseline_store, current_store, tolerance_kopecks)
    )


def sql_drilldown(spark: SparkSession, data_dir: str, statement: str = "") -> DataFrame:
    """Run SQL over the input tables, both ledger sides and the marts.

    The default statement returns each daily metric with its top operation.
    """
    bank = read_bank(spark, data_dir)
    return run_sql(
        statement or build_drill_down_sql(bank),
        _publish_to_new_store(spark, data_dir, ALL_MARTS),
        bank,
    )


def _publish_to_new_store(
    spark: SparkSession, data_dir: str, mart_names: Sequence[str]
) -> MartStore:
    store = _create_mart_store(spark)
    publish_marts(read_bank(spark, data_dir), store, mart_names)
    return store


def _create_mart_store(spark: SparkSession) -> MartStore:
    return MartStore(spark, new_scratch_path(spark, "marts"))
