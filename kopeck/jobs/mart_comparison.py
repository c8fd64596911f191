"""Read-only comparison of two versions of the marts, to validate a migration or a rebuild."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.functions.columns import concat_matching_labels
from kopeck.functions.money import TOTAL_TYPE, or_zero
from kopeck.operators.rows import union_all
from kopeck.operators.sizing import repartition_by_keys, repartition_if_large
from kopeck.sources.mart_store import MartStore
from kopeck.sources.schemas import DOUBLE, MARTS

_OLD, _NEW = 1, 2
_GROUP_KEYS = ["entity_id", "CutoffDt"]


def compare_stores(
    old: MartStore, new: MartStore, allowance_kopecks: int = 0
) -> DataFrame:
    """Return one row for each mart, account or client, and date whose rows differ between ``old`` and ``new``.

    Amount columns are compared by exact sum, with a tolerance of ``allowance_kopecks``, and the others by their
    distinct values. ``change_kind`` is ``added``, ``removed`` or ``changed``; for the last, ``changed_columns`` lists
    the columns that differ. ``max_gap`` is the largest difference between two sums, in roubles.
    """
    tolerance = Decimal(allowance_kopecks) / 100
    return union_all(
        _diff_mart(name, old[name].read(), new[name].read(), tolerance)
        for name in MARTS
    )


def _diff_mart(
    mart: str, old: DataFrame, new: DataFrame, tolerance: Decimal
) -> DataFrame:
    entity_col, *compared_cols, _ = MARTS[mart].names
    amount_cols = [
        name for name in compared_cols if MARTS[mart][name].dataType == DOUBLE
    ]
    combined = union_all(
        df.withColumn("version", F.lit(version))
        for version, df in ((_OLD, old), (_NEW, new))
    )
    groups = _summarise_groups(
        combined.withColumnRenamed(entity_col, "entity_id"),
        amount_cols,
        [n for n in compared_cols if n not in amount_cols],
    )

    def abs_diff(name: str) -> Column:
        return F.abs(or_zero(f"{name}_change"))

    def differs(name: str) -> Column:
        if name not in amount_cols:
            return F.col(name)
        return F.col(f"{name}_versions").isin(_OLD, _NEW) | (abs_diff(name) > tolerance)

    old_count = F.col("old_rows")
    new_count = F.col("new_rows")
    changed_columns = F.nullif(
        concat_matching_labels({name: differs(name) for name in compared_cols}),
        F.lit(""),
    )
    return groups.where((old_count != new_count) | changed_columns.isNotNull()).select(
        F.lit(mart).alias("mart"),
        *_GROUP_KEYS,
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
        .alias("change_kind"),
        old_count,
        new_count,
        F.when((old_count > 0) & (new_count > 0), changed_columns).alias(
            "changed_columns"
        ),
        F.array_max(F.array(*map(abs_diff, amount_cols))).alias("max_gap"),
    )


def _summarise_groups(
    df: DataFrame, amount_cols: list[str], dimension_cols: list[str]
) -> DataFrame:
    """Per group, count each version's rows and flag the ``dimension_cols`` that have a value in one version only.

    Each amount column yields the ``_change`` in its sum and a bitmask of the ``_versions`` in which it is non-null.
    Rows are pre-aggregated by ``dimension_cols``, and no set is ever collected. Large marts are shuffled once, before
    aggregation.
    """
    version = F.col("version")
    aggregates = {
        "old_rows": F.count_if(version == _OLD),
        "new_rows": F.count_if(version == _NEW),
    }
    for name in amount_cols:
        exact_amount = F.col(name).try_cast(TOTAL_TYPE)
        aggregates[f"{name}_change"] = F.sum(
            F.when(version == _OLD, -exact_amount).otherwise(exact_amount)
        )
        aggregates[f"{name}_versions"] = F.bit_or(
            F.when(exact_amount.isNotNull(), version).otherwise(0)
        )
    merge_fns = {
        name: F.bit_or if name.endswith("_versions") else F.sum for name in aggregates
    }
    pre_aggregated = (
        repartition_if_large(df, *_GROUP_KEYS)
        .groupBy(*_GROUP_KEYS, *dimension_cols)
        .agg(*[aggregates[name].alias(name) for name in aggregates])
    )
    value_stats = (
        repartition_by_keys(pre_aggregated, *_GROUP_KEYS)
        .select(
            "*",
            F.posexplode(
                F.array(*[F.col(name).cast("string") for name in dimension_cols])
            ).alias("column", "value"),
        )
        .groupBy(*_GROUP_KEYS, "column", "value")
        .agg(*[merge_fn(name).alias(name) for name, merge_fn in merge_fns.items()])
    )
    column_index = F.col("column")
    in_one_version = F.least("old_rows", "new_rows") == 0
    return value_stats.groupBy(_GROUP_KEYS).agg(
        *[
            merge_fn(F.when(column_index == 0, F.col(name))).alias(name)
            for name, merge_fn in merge_fns.items()
        ],
        *[
            F.bool_or(in_one_version & (column_index == i)).alias(name)
            for i, name in enumerate(dimension_cols)
        ],
    )
