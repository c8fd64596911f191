"""Forecast monthly outgoing payments per account."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.functions.columns import month_index
from kopeck.functions.money import or_zero, round_to_kopecks
from kopeck.models.outcome import ModelResult
from kopeck.scratch import stage

_RECENT_MONTHS = 3
_LARGEST_FINITE_LOG = 709.0


def forecast_payments(daily_metrics: DataFrame, month: date) -> ModelResult:
    """Return ``forecast_amt``, ``previous_amt`` and ``actual_amt`` for ``month``, per account with earlier history.

    A single log-scale linear model is trained across all accounts to predict the previous month from its lag
    features, then applied one month ahead. No data from ``month`` or later leaks into the forecast. If there is too
    little history to train on, the forecast falls back to the previous month's amount. ``log_rmse`` is the forecast
    error, and ``previous_month_log_rmse`` is the error of the naive previous-month baseline.
    """
    monthly_payments = stage(
        daily_metrics.dropna(subset="account_id")
        .withColumn("age", month_index(F.lit(month)) - month_index("date_op"))
        .where(F.col("age") >= 0)
        .groupBy("account_id", "age")
        .agg(
            F.greatest(F.sum("PaymentAmt"), F.lit(0)).cast("double").alias("paid"),
            F.count("*").alias("days"),
        ),
        "monthly-payments",
    )
    train_df = _build_lag_features(monthly_payments, target_age=1)
    inference_df = _build_lag_features(monthly_payments, target_age=0)
    forecast = F.col("previous_amt")
    if not train_df.isEmpty():
        inference_df = (
            LinearRegression(solver="normal", regParam=0.01)
            .fit(train_df)
            .transform(inference_df)
        )
        forecast = round_to_kopecks(
            F.expm1(
                F.greatest(
                    F.least("prediction", F.lit(_LARGEST_FINITE_LOG)), F.lit(0.0)
                )
            )
        )
    predictions = inference_df.select(
        F.col("account_id").alias("AccountDB"),
        "previous_amt",
        "actual_amt",
        forecast.alias("forecast_amt"),
    )

    def log_rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.log1p(prediction_col) - F.log1p("actual_amt"), 2)))

    metrics = predictions.agg(
        log_rmse("forecast_amt").alias("log_rmse"),
        log_rmse("previous_amt").alias("previous_month_log_rmse"),
    )
    return ModelResult(predictions, metrics.first().asDict())


def _build_lag_features(monthly_payments: DataFrame, target_age: int) -> DataFrame:
    """Build lag ``features`` per account with earlier history, with the target month's log amount as ``label``."""
    lag = F.col("age") - target_age
    amount = F.col("paid")

    def amount_at_lag(months_back: int) -> Column:
        return or_zero(F.max(F.when(lag == months_back, amount)))

    mean_log_amount = or_zero(F.avg(F.when((lag > 0) & (amount > 0), F.log1p(amount))))
    recent_active_days = or_zero(
        F.sum(F.when(lag.between(1, _RECENT_MONTHS), F.col("days")))
    )
    # Probability of at least one payment in a month, modelling active days as a Poisson process at the recent rate.
    payment_probability = 1 - F.exp(-recent_active_days / _RECENT_MONTHS)
    lagged_log_amounts = [
        F.log1p(amount_at_lag(months_back))
        for months_back in range(1, _RECENT_MONTHS + 1)
    ]
    features = F.array(
        *lagged_log_amounts,
        mean_log_amount,
        F.log1p(recent_active_days),
        payment_probability * mean_log_amount
    )
    return (
        monthly_payments.groupBy("account_id")
        .agg(
            F.bool_or(lag > 0).alias("has_past"),
            amount_at_lag(1).alias("previous_amt"),
            amount_at_lag(0).alias("actual_amt"),
            F.log1p(amount_at_lag(0)).alias("label"),
            array_to_vector(features).alias("features"),
        )
        .where("has_past")
    )
