"""Skew-tolerant joins for ledgers in which a single key accounts for a large share of the rows.

The account and client tables grow with the ledger, so they are broadcast only after their size has been measured.
Above the limit, an explicit sort-merge hint stops Spark from broadcasting based on a wrong size estimate. Hot keys
are salted where they are cheap to count, as in the ledger itself, and the join is always structured so that adaptive
query execution (AQE) can split skewed partitions.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DecimalType, StringType

from kopeck.functions.columns import map_get_or_default
from kopeck.operators.sizing import count_by, estimate_shuffle_partitions
from kopeck.session import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.kopeck.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_HISTOGRAM_BUCKETS = 65_536
_ROWS_PER_KEY_THRESHOLD = 32


class _TableSize(NamedTuple):
    rows: int
    text_bytes: int


_size_cache: WeakKeyDictionary[DataFrame, dict[str, int | None]] = WeakKeyDictionary()
_bucket_count_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], Counter[int]]
] = WeakKeyDictionary()


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    source: DataFrame | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a smaller lookup ``table`` that has few rows per key. Null keys never match.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    ``source`` is a materialised table from which ``table`` was derived, with at least as many rows and the same
    string columns. Its size is measured instead, which avoids computing ``table`` twice.

    ``census`` is a materialised table with roughly the same key distribution as ``rows``. If ``table`` is too large
    to broadcast, the key frequencies in ``census`` determine which keys to salt.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table, source):
        return rows.join(F.broadcast(table), keys, how)
    num_salts = None if census is None else _compute_salt_counts(census, keys)
    if num_salts is None:
        return skew_join(rows, table, keys, how)
    # Salting by partition id distributes even duplicate rows and, unlike a random salt, is stable across task retries.
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return skew_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def filter_and_reduce(
    rows: DataFrame,
    keys_df: DataFrame,
    how: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    source: DataFrame,
) -> DataFrame:
    """Apply ``reduce_fn`` to the ``rows`` that match (``left_semi``) or do not match (``left_anti``) ``keys_df``.

    ``reduce_fn`` must group by at least the key columns. The filter runs before the aggregation if the keys can be
    broadcast, and after it otherwise, so unaggregated rows are never shuffled. See :func:`lookup_join` for ``source``.
    """
    distinct_keys = keys_df.distinct()
    if fits_broadcast(distinct_keys, source):
        return reduce_fn(rows.join(F.broadcast(distinct_keys), keys_df.columns, how))
    reduced_df = reduce_fn(rows)
    return skew_join(reduced_df, distinct_keys, keys_df.columns, how).select(
        reduced_df.columns
    )


def skew_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that is always eligible for AQE skew join optimisation.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream
    reuses the partitioning. Grouping by the join key just before the join breaks the first condition, and doing so
    afterwards breaks the second. Null-safe equality partitions by derived expressions that no adjacent operator
    shares, so both conditions hold. With null keys dropped from one side, it is equivalent to regular equality.
    """
    if how in ("inner", "left_semi"):
        rows = rows.dropna(subset=list(on))
    key_aliases = {key: f"_{key}_of_table" for key in on}
    right_df = table.dropna(subset=list(on)).withColumnsRenamed(key_aliases)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = rows.join(right_df.hint("merge"), join_conditions, how).drop(
        *key_aliases.values()
    )
    return joined_df.select(
        *on, *[name for name in joined_df.columns if name not in on]
    )


def many_to_many_join(
    rows: DataFrame, table: DataFrame, on: str, source: DataFrame
) -> DataFrame:
    """Perform a many-to-many inner join. ``table`` must have no more rows per key than ``source``.

    A key with high fan-out has small inputs but a large output, which AQE cannot anticipate. Its ``rows`` are
    therefore salted across many tasks, and its rows in ``table`` are replicated to each of them.
    """
    bucket = F.pmod(F.hash(on), _HISTOGRAM_BUCKETS)
    num_partitions = estimate_shuffle_partitions(rows)
    hot_keys = count_by(source.dropna(subset=on), on).where(
        F.col("count") > _ROWS_PER_KEY_THRESHOLD
    )
    salt_counts = dict(
        hot_keys.groupBy(bucket)
        .agg(F.least(F.max("count"), F.lit(num_partitions)))
        .collect()
    )
    if not salt_counts:
        return rows.join(broadcast_if_small(table, source), on)
    num_salts = map_get_or_default(bucket, salt_counts, 1)
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.hash(*rows.columns), num_salts)
    ).repartition(num_partitions, on, "_salt")
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [on, "_salt"]).drop("_salt")


def broadcast_if_small(table: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if ``table`` fits the limit, or a sort-merge hint otherwise. Use for joins without skew."""
    return table.hint("broadcast" if fits_broadcast(table, source) else "merge")


def fits_broadcast(table: DataFrame, source: DataFrame | None = None) -> bool:
    """Return whether the rows of ``table`` are guaranteed to fit within ``spark.kopeck.broadcastBytes``."""
    max_bytes = int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    dtypes = {field.name: field.dataType for field in table.schema}
    is_measurable = all(
        isinstance(dtype, AtomicType) and dtype != BinaryType()
        for dtype in dtypes.values()
    )
    if max_bytes <= 0 or not is_measurable:
        return False
    string_cols = tuple(
        name for name, dtype in dtypes.items() if isinstance(dtype, StringType)
    )
    size = _measure_table_size(table if source is None else source, string_cols)
    row_bytes = 8 + sum(
        24 if isinstance(dtype, (DecimalType, StringType)) else 8
        for dtype in dtypes.values()
    )
    return size.rows * row_bytes + size.text_bytes <= max_bytes


def row_count(table: DataFrame) -> int:
    """Return the row count, cached per DataFrame and shared with :func:`lookup_join`."""
    return _measure_table_size(table, ()).rows


def _compute_salt_counts(census: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salt values for each row's key, or ``None`` if no key needs salting.

    Rows are counted per hash bucket rather than per key, so the histogram has a fixed size. It is cached per
    DataFrame and key columns.
    """
    typed_keys = [F.col(key).try_cast(census.schema[key].dataType) for key in keys]
    bucket = F.pmod(F.hash(*typed_keys), _HISTOGRAM_BUCKETS)
    cached_counts = _bucket_count_cache.setdefault(census, {})
    if tuple(keys) not in cached_counts:
        cached_counts[tuple(keys)] = Counter(
            dict(census.groupBy(bucket).count().collect())
        )
    counts = cached_counts[tuple(keys)]
    num_partitions = min(
        get_shuffle_partitions(census.sparkSession), _HISTOGRAM_BUCKETS // 4
    )
    rows_per_partition = counts.total() / num_partitions
    salt_counts = {
        bucket_id: math.ceil(count / rows_per_partition)
        for bucket_id, count in counts.most_common()
        if count > rows_per_partition
    }
    return map_get_or_default(bucket, salt_counts, 1) if salt_counts else None


def _measure_table_size(table: DataFrame, string_cols: Sequence[str]) -> _TableSize:
    """Return the row count and the total bytes in ``string_cols``.

    Each statistic is cached per DataFrame, with the row count under the key ``*``.
    """
    cached_stats = _size_cache.setdefault(table, {})
    stat_exprs = {
        "*": F.count("*"),
        **{name: F.sum(F.octet_length(name)) for name in string_cols},
    }
    if missing_exprs := [
        expr.alias(name)
        for name, expr in stat_exprs.items()
        if name not in cached_stats
    ]:
        (stats_row,) = table.agg(*missing_exprs).collect()
        cached_stats.update(stats_row.asDict())
    return _TableSize(
        cached_stats["*"], sum(cached_stats[name] or 0 for name in string_cols)
    )
