"""Aggregate any number of rouble metrics per account and day in a single pass over the ledger.

Metrics are aggregated in two stages, both of which affect the result at kopeck precision. Amounts are first summed
per currency and rate and rounded to two decimals, then the rounded subtotals are summed. The first stage is additive
before rounding, so it is exposed as a separate step whose output streaming jobs can store and merge.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.functions.arithmetic import EXACT, MoneyArithmetic
from kopeck.operators.ledger import (
    DEBIT,
    OWN_ACCOUNT,
    clean_operations,
    explode_ledger_sides,
)
from kopeck.operators.rates import join_rates, get_latest_rates_with_counts
from kopeck.operators.sizing import repartition_by_keys, repartition_if_large

_DAY_GRAIN = ("account_id", "date_op")
_RATE_GRAIN = (*_DAY_GRAIN, "currency", "rate", "rate_copies")


@dataclass(frozen=True, eq=False)
class Metric:
    """Definition of a rouble total that an account pays (``side`` is debit) or receives (credit).

    ``when`` is an optional filter on operations, and ``times`` names an optional weight column. ``name`` must be
    a plain SQL identifier.
    """

    name: str
    side: str
    when: Column | None = None
    times: str | None = None


def presence(name: str) -> str:
    """Return the name of the flag column that distinguishes a metric with no operations from one with only nulls."""
    return f"has_{name}"


def join_latest_rates(
    operations: DataFrame, rates: DataFrame, money: MoneyArithmetic = EXACT
) -> DataFrame:
    """Clean operations and join the latest ``rate`` and ``rate_copies``, as input for :func:`compute_daily_sums`."""
    return join_rates(
        clean_operations(operations, money),
        get_latest_rates_with_counts(rates, money),
        source=rates,
    )


def compute_daily_sums(
    operations: DataFrame,
    metrics: Sequence[Metric],
    money: MoneyArithmetic = EXACT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate metrics per ``account_id``, ``date_op`` and the ``by`` columns, from operations joined with rates.

    Only groups with an operation that matches some metric are returned. Each metric produces a column of the same
    name, which is null if no matching operation has a value, and a :func:`presence` flag. Null account ids form
    their own group.
    """
    return finalise_sums(
        compute_sums_per_rate(operations, metrics, money, by),
        [metric.name for metric in metrics],
        money,
        by,
    )


def compute_sums_per_rate(
    operations: DataFrame,
    metrics: Sequence[Metric],
    money: MoneyArithmetic = EXACT,
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Compute unrounded partial sums per account, day, currency and rate (the first aggregation stage).

    ``operations`` must already be joined with rates. A large ledger is repartitioned by account and day before
    aggregation, so a hot account is distributed across tasks.
    """
    value_cols = _part_column_names("value", money)
    values_df = operations.withColumns(
        dict(zip(value_cols, map(F.expr, money.summands())))
    )
    sides = {metric.side for metric in metrics}
    if len(sides) == 1:
        (side,) = sides
        entries = values_df.withColumns(
            {"is_debit": F.lit(side == DEBIT), "account_id": F.col(OWN_ACCOUNT[side])}
        )
    else:
        entries = explode_ledger_sides(values_df)

    flags, agg_exprs = {}, {}
    for metric in metrics:
        flag = presence(metric.name)
        flags[flag] = F.expr("is_debit" if metric.side == DEBIT else "NOT is_debit")
        if metric.when is not None:
            flags[flag] &= metric.when.eqNullSafe(True)
        agg_exprs[flag] = f"bool_or({flag})"
        for part_col, value_col in zip(
            _part_column_names(metric.name, money), value_cols
        ):
            weighted_expr = (
                f"{value_col} * {metric.times}" if metric.times else value_col
            )
            agg_exprs[part_col] = f"sum(if({flag}, {weighted_expr}, NULL))"
    matched_df = entries.withColumns(flags).where(" OR ".join(flags))
    return (
        repartition_if_large(matched_df, *_DAY_GRAIN)
        .groupBy(*by, *_RATE_GRAIN)
        .agg(*_to_aliased_columns(agg_exprs))
    )


def merge_sums(
    partial_sums: DataFrame, names: Sequence[str], money: MoneyArithmetic = EXACT
) -> DataFrame:
    """Merge :func:`compute_sums_per_rate` results computed from different subsets of the ledger."""
    sum_exprs = {
        part_col: f"sum({part_col})"
        for name in names
        for part_col in _part_column_names(name, money)
    }
    return partial_sums.groupBy(*_RATE_GRAIN).agg(
        *_to_aliased_columns(sum_exprs | _presence_aggregates(names))
    )


def multiply_sums(
    partial_sums: DataFrame, name: str, weight_col: str, money: MoneyArithmetic = EXACT
) -> DataFrame:
    """Multiply one metric from :func:`compute_sums_per_rate` by ``weight_col``; a null weight marks it as absent."""
    weighted_parts = {
        part_col: F.col(part_col) * F.col(weight_col)
        for part_col in _part_column_names(name, money)
    }
    return partial_sums.withColumns(
        {
            **weighted_parts,
            presence(name): F.col(presence(name)) & F.isnotnull(weight_col),
        }
    ).drop(weight_col)


def finalise_sums(
    partial_sums: DataFrame,
    names: Sequence[str],
    money: MoneyArithmetic = EXACT,
    by: Sequence[str] = (),
    gather_by: str = "account_id",
) -> DataFrame:
    """Combine partial sums into daily rouble totals (the second aggregation stage), partitioned by ``gather_by``.

    At this point an account has at most one row per day and rate, so shuffling by account alone does not risk skew.
    Downstream joins and windows by account reuse that partitioning.
    """
    conversion_exprs = {
        f"{name}_converted": money.converted(_part_column_names(name, money))
        for name in names
    }
    total_exprs = {
        name: money.total(f"{name}_converted", _part_column_names(name, money))
        for name in names
    }
    return (
        repartition_by_keys(partial_sums, gather_by)
        .select("*", *_to_aliased_columns(conversion_exprs))
        .groupBy(*by, *_DAY_GRAIN)
        .agg(*_to_aliased_columns(total_exprs | _presence_aggregates(names)))
    )


def _part_column_names(name: str, money: MoneyArithmetic) -> list[str]:
    return [f"{name}_{part}" for part in money.parts]


def _presence_aggregates(names: Sequence[str]) -> dict[str, str]:
    return {flag: f"bool_or({flag})" for flag in map(presence, names)}


def _to_aliased_columns(sql_exprs: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"{sql_expr} AS {name}") for name, sql_expr in sql_exprs.items()]
