"""Tests for comparing two sets of published marts using only their directories, regardless of location or writer."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from kopeck import MartStore, compare_stores
from kopeck.operators.sizing import TASK_BYTES_SETTING
from kopeck.plans.marts.queries import compare_marts
from kopeck.session import overridden
from kopeck.sources.schemas import (
    ACCOUNT_MART,
    CLIENT_MART,
    DOUBLE,
    MARTS,
    PAYMENTS_MART,
    TABLES,
)
from tests.support import (
    DAY,
    arrow_table,
    day,
    snapshot_file_stats,
    recorded_tasks,
    collect_row_counts,
    run_reference_sql,
)


def write_external_marts(spark, base_dir, **marts):
    """Write marts as an external system might, with custom directory names and 32-bit IDs."""
    paths = {name: base_dir / f"mart {index}" for index, name in enumerate(MARTS)}
    for name, path in paths.items():
        path.mkdir(parents=True)
        table = arrow_table(marts.get(name, ()), MARTS[name])
        downcast_fields = [
            field.with_type(pa.int32()) if field.type == pa.int64() else field
            for field in table.schema
        ]
        pq.write_to_dataset(
            table.cast(pa.schema(downcast_fields)), path, partition_cols=["CutoffDt"]
        )
    return MartStore(spark, str(base_dir), paths)


def payments(account_id, owner=10, paid=1.0, tax=None, on=DAY):
    return (account_id, owner, paid, None, tax, None, None, None, None, on)


def client_mart_row(client_id, name, client_type, total=1.0):
    return (client_id, name, client_type, "АО", DAY, total, DAY)


def test_compare_stores_diffs_counts_sums_and_distinct_values_without_writing(
    spark, tmp_path
):
    old = write_external_marts(
        spark,
        tmp_path / "old",
        corporate_payments=[
            *map(payments, (1, 2, 3, 4, 5)),
            payments(6, paid=0.1),
            payments(6, paid=0.2),
        ],
        corporate_info=[
            client_mart_row(1, "A", "Ю"),
            client_mart_row(1, "B", "Ф"),
            client_mart_row(2, "A", None),
            client_mart_row(None, "A", "Ю"),
        ],
    )
    new = write_external_marts(
        spark,
        tmp_path / "new",
        corporate_payments=[
            payments(1, on=day(1)),
            payments(2, paid=1.01),
            payments(3, owner=None, tax=0.0),
            *[payments(4, paid=0.5)] * 2,
            payments(5),
            *[payments(6, paid=0.15)] * 2,
        ],
        corporate_account=[(1, "n", DAY, 10, "A", -3.0, DAY)],
        corporate_info=[
            client_mart_row(1, "A", "Ф"),
            client_mart_row(1, "B", "Ю"),
            client_mart_row(2, "A ", ""),
            client_mart_row(None, "A", "Ю"),
        ],
    )
    stats_before = snapshot_file_stats(tmp_path)
    diffs_beyond_tolerance = [
        (PAYMENTS_MART, 1, DAY, "removed", 1, 0, None, 1),
        (PAYMENTS_MART, 1, day(1), "added", 0, 1, None, 1),
        (PAYMENTS_MART, 3, DAY, "changed", 1, 1, "ClientId,TaxAmt", 0),
        (PAYMENTS_MART, 4, DAY, "changed", 1, 2, None, 0),
        (ACCOUNT_MART, 1, DAY, "added", 0, 1, None, 3),
        (CLIENT_MART, 2, DAY, "changed", 1, 1, "ClientName,Type", 0),
    ]
    one_kopeck_diff = (
        PAYMENTS_MART,
        2,
        DAY,
        "changed",
        1,
        1,
        "PaymentAmt",
        Decimal("0.01"),
    )
    assert collect_row_counts(compare_stores(old, new)) == Counter(
        [*diffs_beyond_tolerance, one_kopeck_diff]
    )
    assert collect_row_counts(compare_stores(old, new, allowance_kopecks=1)) == Counter(
        diffs_beyond_tolerance
    )
    assert snapshot_file_stats(tmp_path) == stats_before


def test_mart_store_rejects_path_for_unknown_mart(spark):
    with pytest.raises(ValueError, match="no mart is called payments"):
        MartStore(spark, "marts", {"payments": "elsewhere"})


def reference_summaries(data_dir, mart):
    key_column, *value_columns, _ = MARTS[mart].names
    groups = defaultdict(list)
    for row in run_reference_sql(data_dir, mart):
        groups[row[key_column], row["CutoffDt"]].append(row)

    def summarize_column(name, rows):
        if MARTS[mart][name].dataType != DOUBLE:
            return {row[name] for row in rows}
        kopecks = [
            round(Decimal(row[name]) * 100) for row in rows if row[name] is not None
        ]
        return sum(kopecks) if kopecks else None

    return {
        key: (len(rows), {name: summarize_column(name, rows) for name in value_columns})
        for key, rows in groups.items()
    }


def test_compare_marts_matches_python_diff_of_reference_marts(
    spark, small_dir, tmp_path
):
    for name in TABLES:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        for column in {"load_date", "rate_date"} & set(table.column_names):
            table = table.filter(pc.field(column) <= date(2024, 2, 18))
        pq.write_table(table, tmp_path / f"{name}.parquet")
    expected = Counter()
    for mart in MARTS:
        old_summaries = reference_summaries(tmp_path, mart)
        new_summaries = reference_summaries(small_dir, mart)
        for key in old_summaries.keys() | new_summaries.keys():
            (old_count, old), (new_count, new) = old_summaries.get(
                key, (0, {})
            ), new_summaries.get(key, (0, {}))
            if (old_count, old) != (new_count, new):
                change_type = (
                    "changed" if old and new else "added" if new else "removed"
                )
                changed_columns = (
                    ",".join(name for name in old if new and old[name] != new[name])
                    or None
                )
                max_diff = max(
                    abs((old.get(name) or 0) - (new.get(name) or 0))
                    for name in old | new
                    if "Amt" in name
                )
                expected[
                    mart,
                    *key,
                    change_type,
                    old_count,
                    new_count,
                    changed_columns,
                    max_diff / 100,
                ] += 1
    assert {row[3] for row in expected} == {"added", "removed", "changed"}
    assert collect_row_counts(compare_marts(spark, small_dir)) == expected


def test_large_marts_are_shuffled_once_and_compared_in_parallel(spark, tmp_path):
    old = write_external_marts(
        spark,
        tmp_path / "old",
        corporate_payments=[payments(n, 1) for n in range(2000)],
    )
    new = write_external_marts(
        spark,
        tmp_path / "new",
        corporate_payments=[payments(n, 2, 1.5, 0.0) for n in range(2000)],
    )
    small_task_conf = {TASK_BYTES_SETTING: "2000", "spark.sql.shuffle.partitions": "2"}
    with overridden(spark, small_task_conf), recorded_tasks(spark, tmp_path) as tasks:
        actual = collect_row_counts(
            compare_stores(old, new), "changed_columns", "max_gap"
        )
    assert actual == {("ClientId,PaymentAmt,TaxAmt", Decimal("0.5")): 2000}
    assert sum(task.shuffled for task in tasks) == 4000
    assert 0 < max(task.grouped for task in tasks) < 1000
