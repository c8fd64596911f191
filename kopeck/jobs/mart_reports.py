"""Reports on the published marts: previews, control totals, period reports and reconciliation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from kopeck.bank import Bank
from kopeck.functions.columns import all_of
from kopeck.functions.money import TOTAL_TYPE, or_zero
from kopeck.operators.metrics import (
    DEFAULT_RULES,
    TURNOVER_METRICS,
    MartRules,
    compute_daily_metrics,
)
from kopeck.operators.rows import union_all
from kopeck.operators.sizing import repartition_if_large
from kopeck.sources import schemas
from kopeck.sources.mart_store import MartStore
from kopeck.sources.schemas import (
    ACCOUNT_MART,
    CLIENT_MART,
    MARTS,
    METRICS,
    PAYMENTS_MART,
)

_AMOUNT_COLUMNS = (*METRICS, "TotalAmt")
_DIMENSION_COLUMNS = (
    "AccountId",
    "AccountNum",
    "DateOpen",
    "ClientId",
    "ClientName",
    "Type",
    "Form",
    "RegisterDate",
)
_TURNOVER_SOURCES = {
    "payments_amt": (PAYMENTS_MART, TURNOVER_METRICS),
    "account_amt": (ACCOUNT_MART, ["TotalAmt"]),
    "info_amt": (CLIENT_MART, ["TotalAmt"]),
}
_KOPECK_PRECISION_LIMIT = 2.0**46


def preview_marts(store: MartStore, num_rows: int = 20) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows of each mart, numbered from 1, reading only as many files as needed."""
    label_schema = schemas.schema(mart=schemas.TEXT, row_no=IntegerType())
    previews = [
        store.spark.createDataFrame(
            [
                (name, row_no, *row)
                for row_no, row in enumerate(store[name].read().take(num_rows), start=1)
            ],
            StructType(label_schema.fields + schema.fields),
        )
        for name, schema in MARTS.items()
    ]
    return union_all(previews).select(
        *label_schema.names, *_DIMENSION_COLUMNS, *_AMOUNT_COLUMNS, "CutoffDt"
    )


def compute_control_totals(store: MartStore) -> DataFrame:
    """Return the row count and the exact sum of each amount column, per mart and date."""
    return (
        union_all(store[name].read().withColumn("mart", F.lit(name)) for name in MARTS)
        .groupBy("mart", "CutoffDt")
        .agg(
            F.count("*").alias("row_count"),
            *[F.sum(_to_exact_amount(name)).alias(name) for name in _AMOUNT_COLUMNS],
        )
    )


def build_period_report(
    store: MartStore, start_date: date, end_date: date
) -> DataFrame:
    """Sum each account's seven metrics from ``start_date`` to ``end_date`` and count its active days.

    Only the period's partitions are read. They stay registered under the payments mart's name for further SQL.
    """
    store.register_views(PAYMENTS_MART, first=start_date, last=end_date)
    sums = ", ".join(
        f"sum(CAST({name} AS {TOTAL_TYPE.simpleString()})) AS {name}"
        for name in METRICS
    )
    return store.spark.sql(
        f"""
        SELECT AccountId, ClientId, count(DISTINCT CutoffDt) AS active_days, {sums}
        FROM {{period}}
        GROUP BY AccountId, ClientId
        """,
        period=repartition_if_large(store.spark.table(PAYMENTS_MART), "AccountId"),
    )


def reconcile(
    bank: Bank, store: MartStore, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Compare daily turnover in the converted ledger with that in each published mart.

    Unmatched accounts and owners drop turnover and duplicate ids multiply it; the first column that differs from the
    previous one identifies the step. A day is ``balanced`` if the marts match the ledger to the kopeck, allowing for
    double-precision rounding of amounts above 7e13 roubles.
    """
    ledger_by_date = compute_daily_metrics(bank, TURNOVER_METRICS, rules).groupBy(
        F.col("date_op").alias("CutoffDt")
    )
    step_totals = [
        ledger_by_date.agg(
            F.sum(sum(map(or_zero, TURNOVER_METRICS))).alias("ledger_amt")
        )
    ]
    for name, (mart, metrics) in _TURNOVER_SOURCES.items():
        turnover = sum(or_zero(_to_exact_amount(metric)) for metric in metrics)
        tolerance = sum(map(_rounding_error_bound, metrics))
        mart_by_date = store[mart].read().groupBy("CutoffDt")
        step_totals.append(
            mart_by_date.agg(
                F.sum(turnover).alias(name), F.sum(tolerance).alias(f"{name}_leeway")
            )
        )
    combined = union_all(step_totals)
    totals = combined.groupBy("CutoffDt").agg(
        *[or_zero(F.sum(name)).alias(name) for name in combined.columns[1:]]
    )
    within_tolerance = [
        F.abs(F.col(name) - F.col("ledger_amt")) <= F.col(f"{name}_leeway")
        for name in _TURNOVER_SOURCES
    ]
    return totals.select(
        "CutoffDt",
        "ledger_amt",
        *_TURNOVER_SOURCES,
        all_of(within_tolerance).alias("balanced"),
    )


def _rounding_error_bound(name: str) -> Column:
    """Bound the error of :func:`_to_exact_amount` using the spacing between doubles, where that exceeds a kopeck."""
    magnitude = F.abs(name)
    return F.when(
        magnitude >= _KOPECK_PRECISION_LIMIT,
        F.pow(2, F.floor(F.log2(magnitude)) - 52) + 0.005,
    ).otherwise(0.0)


def _to_exact_amount(name: str) -> Column:
    """Cast a published double to a decimal with kopeck precision, so that sums do not depend on row order."""
    return F.col(name).cast(TOTAL_TYPE)
