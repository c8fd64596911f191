"""Queries that report on clients."""

from pyspark.sql import DataFrame, SparkSession

from kopeck.functions.money import cast_totals_to_double
from kopeck.operators import client_reports
from kopeck.operators.marts import client_mart, owned_days
from kopeck.operators.metrics import TURNOVER_METRICS
from kopeck.sources.tables import read_bank


def client_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the payments mart by client and month.

    Includes the shares of tax payments and payments to individuals, and the month-on-month change.
    """
    return cast_totals_to_double(
        client_reports.build_monthly_profile(owned_days(read_bank(spark, data_dir)))
    )


def top_clients(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the top clients by turnover for each month."""
    return cast_totals_to_double(
        client_reports.rank_clients_by_turnover(
            _build_client_mart(spark, data_dir), top_n
        )
    )


def segment_turnover_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the client mart by month, client type and legal form."""
    return cast_totals_to_double(
        client_reports.build_turnover_rollup(_build_client_mart(spark, data_dir))
    )


def client_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate client-to-client payment flows in roubles, ranked per payer."""
    return cast_totals_to_double(
        client_reports.aggregate_client_flows(read_bank(spark, data_dir))
    )


def client_external_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily external turnover per client, separating out transfers between the client's own accounts."""
    return cast_totals_to_double(
        client_reports.compute_external_turnover(read_bank(spark, data_dir))
    )


def _build_client_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    bank = read_bank(spark, data_dir)
    return client_mart(owned_days(bank, TURNOVER_METRICS), bank)
