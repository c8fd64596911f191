"""Queries that train a model, report its evaluation metrics and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kopeck.models.anomalies import score_operations
from kopeck.models.client_types import score_persons
from kopeck.models.forecast import forecast_payments
from kopeck.models.outcome import ModelResult
from kopeck.models.purposes import classify_purposes
from kopeck.models.segments import FEATURES, segment_clients
from kopeck.operators.marts import owned_days
from kopeck.operators.metrics import compute_daily_metrics
from kopeck.operators.rates import convert_at_asof_rate
from kopeck.reports import report
from kopeck.sources.tables import read_bank, read_ledger, read_rates, read_table


def purpose_classifier(
    spark: SparkSession, data_dir: str, holdout_start: date = date(2024, 3, 1)
) -> DataFrame:
    """Classify every payment purpose with a model trained on the labelled examples in ``purpose_labels``."""
    labels_df = read_table(spark, data_dir, "purpose_labels")
    ledger_df = read_ledger(spark, data_dir)
    return _report_model_outcome(
        "purpose classifier", classify_purposes(labels_df, ledger_df, holdout_start)
    )


def client_type_model(
    spark: SparkSession, data_dir: str, holdout_start: date = date(2021, 1, 1)
) -> DataFrame:
    """Score how likely each client is to be an individual based on its operations, and include its recorded type."""
    return _report_model_outcome(
        "client type model", score_persons(read_bank(spark, data_dir), holdout_start)
    )


def client_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 8
) -> DataFrame:
    """Cluster clients by the magnitudes of six of their metrics."""
    daily_metrics_df = owned_days(read_bank(spark, data_dir), list(FEATURES.values()))
    return _report_model_outcome(
        "client segments", segment_clients(daily_metrics_df, num_segments)
    )


def payment_forecast(
    spark: SparkSession, data_dir: str, month: date = date(2024, 3, 1)
) -> DataFrame:
    """Forecast each account's payments for ``month``, with actuals for that month and the previous one."""
    daily_metrics_df = compute_daily_metrics(read_bank(spark, data_dir), ["PaymentAmt"])
    return _report_model_outcome(
        "payment forecast", forecast_payments(daily_metrics_df, month)
    )


def operation_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each operation's deviation from its payer's usual behaviour; review the highest scores first."""
    return score_operations(
        convert_at_asof_rate(read_ledger(spark, data_dir), read_rates(spark, data_dir))
    )


def _report_model_outcome(model_name: str, result: ModelResult) -> DataFrame:
    report(
        f"{model_name}: "
        + ", ".join(f"{name} = {value}" for name, value in result.quality.items())
    )
    return result.rows
