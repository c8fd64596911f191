"""Column expression helpers shared across operators."""

import operator
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_GREGORIAN_START_DATE = date(1583, 1, 1)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_null(col_names: Iterable[str]) -> Column:
    """Check whether any of the given columns is null."""
    return any_of(F.isnull(name) for name in col_names)


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose conditions are true, preserving their order."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )


def map_get_or_default(key: Column, mapping: Mapping[int, int], default: int) -> Column:
    """Look up ``key`` in ``mapping``, falling back to ``default``. Missing keys skip the cost of the map lookup."""
    if not mapping:
        return F.lit(default)
    map_col = F.map_from_arrays(
        F.lit(list(mapping)).cast("array<long>"), F.lit(list(mapping.values()))
    )
    return F.when(key.isin(list(mapping)), map_col[key]).otherwise(default)


def month_start(date_col: Column | str) -> Column:
    """Truncate ``date_col`` to the first day of the month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def date_in(col_name: str, dates: Collection[date]) -> Column:
    """Check whether the date column ``col_name`` is in ``dates``, allowing predicate pushdown.

    Date literals and pushed-down filters use Java's legacy calendar, which corrupts some of the pre-Gregorian
    dates caused by data entry errors. Those dates are compared as strings instead.
    """
    column = F.col(col_name)
    ancient = [day.isoformat() for day in dates if day < _GREGORIAN_START_DATE]
    modern_match = column.isin([day for day in dates if day >= _GREGORIAN_START_DATE])
    return (
        modern_match
        | ((column < _GREGORIAN_START_DATE) & column.cast("string").isin(ancient))
        if ancient
        else modern_match
    )


def fingerprint(col_names: Sequence[str]) -> Column:
    """Compute a 64-bit hash of the given columns.

    Spark's hash functions skip nulls, so without the null flags (null, 7) and (7, null) would always collide.
    """
    return F.xxhash64(*col_names, *[F.isnull(name) for name in col_names])
