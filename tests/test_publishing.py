"""Tests for mart publishing, partition overwrites, failure recovery and reads."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kopeck import MartStore, publish_date, publish_marts, refresh_marts
from kopeck.jobs import mart_reports
from kopeck.plans.marts.queries import read_marts
from kopeck.scratch import get_shared_folder
from kopeck.session import overridden
from kopeck.sources.partitioned import DatePartitionedTable
from kopeck.sources.schemas import CLIENT_MART, MARTS, PAYMENTS_MART
from tests.support import (
    DAY,
    account,
    make_bank,
    client,
    day,
    snapshot_file_stats,
    op,
    collect_row_counts,
    run_reference_sql,
)

ACCOUNTS = [account(n, 10 * n) for n in (1, 2, 3)]
CLIENTS = [client(10 * n) for n in (1, 2, 3)]
EARLY_OPERATIONS = [
    op(3, 1, "1", day(0)),
    op(1, 2, "2", day(0)),
    op(1, 2, "4", day(1)),
    op(2, 3, "8", day(2)),
]
LATE_OPERATIONS = [
    op(1, 2, "16", day(1), loaded=day(5)),
    op(3, 2, "32", day(5)),
    op(3, 2, on=None, loaded=day(6)),
]


@pytest.fixture
def store(spark, tmp_path):
    return MartStore(spark, str(tmp_path / "marts [1]"))


@pytest.fixture
def bank(spark):
    return lambda operations: make_bank(spark, operations, ACCOUNTS, CLIENTS)


@pytest.fixture(scope="module")
def full_build(spark, tmp_path_factory):
    mart_store = MartStore(spark, str(tmp_path_factory.mktemp("full")))
    publish_marts(
        make_bank(spark, EARLY_OPERATIONS + LATE_OPERATIONS, ACCOUNTS, CLIENTS),
        mart_store,
    )
    return mart_store


def collect_marts(store):
    return {name: collect_row_counts(store[name].read()) for name in MARTS}


def snapshot_partition_files(store, *dates):
    return {
        path: stats
        for path, stats in snapshot_file_stats(store.folder).items()
        if any(str(d) in path for d in dates)
    }


def test_marts_are_partitioned_by_date_sorted_by_key_and_match_declared_schemas(
    spark, full_build
):
    for name, schema in MARTS.items():
        folder = Path(full_build[name].path)
        assert {path.name for path in folder.glob("C*")} == {
            f"CutoffDt={day(n)}" for n in (0, 1, 2, 5)
        }
        assert spark.read.parquet(str(folder)).schema == schema
        (file,) = folder.glob(f"CutoffDt={DAY}/*.parquet")
        keys = pq.ParquetFile(file).read().column(0).to_pylist()
        assert keys == sorted(keys) and len(keys) == 3
        assert schema.treeString() in full_build.describe()


def test_full_publish_overwrites_all_previous_output(spark, store, bank):
    refresh_marts(bank(EARLY_OPERATIONS + [op(1, 2, loaded=day(20))]), store)
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        publish_marts(bank([op(1, 2, on=day(9))]), store)
    assert all(
        set(collect_row_counts(store[name].read(), "CutoffDt")) == {(day(9),)}
        for name in MARTS
    )
    assert store.last_load_date() == day(9)
    assert not list(Path(get_shared_folder(spark)).glob("kopeck-publish-*"))


def test_refresh_after_full_build_is_noop(bank, full_build):
    stats_before = snapshot_file_stats(full_build.folder)
    assert refresh_marts(bank(EARLY_OPERATIONS + LATE_OPERATIONS), full_build) == []
    assert snapshot_file_stats(full_build.folder) == stats_before


def test_publish_date_overwrites_or_clears_single_partition(store, bank):
    publish_marts(bank(EARLY_OPERATIONS), store)
    unaffected_stats = snapshot_partition_files(store, day(0), day(2))

    publish_date(bank(EARLY_OPERATIONS + LATE_OPERATIONS), store, day(1))
    assert collect_row_counts(
        store[CLIENT_MART].read(day(1), day(1)), "ClientId", "TotalAmt"
    ) == Counter([(10, 20), (20, 20)])
    publish_date(bank([]), store, day(1))
    assert all(
        set(collect_row_counts(store[name].read(), "CutoffDt"))
        == {(day(0),), (day(2),)}
        for name in MARTS
    )
    assert snapshot_partition_files(store, day(0), day(2)) == unaffected_stats


def test_refresh_clears_affected_partition_with_no_remaining_rows(spark, store, bank):
    refresh_marts(
        bank([op(1, 9, on=day(0)), op(1, 9, on=day(1)), op(1, 9, on=day(2))]), store
    )
    late_operations = [
        op(1, 9, on=day(0), loaded=day(5)),
        op(2, 9, on=day(1), loaded=day(5)),
    ]
    refresh_marts(make_bank(spark, late_operations, ACCOUNTS[1:], CLIENTS), store)
    assert collect_row_counts(
        store[PAYMENTS_MART].read(), "AccountId", "CutoffDt"
    ) == Counter([(2, day(1)), (1, day(2))])


def test_refresh_rewrites_only_affected_partitions_and_matches_full_build(
    store, bank, full_build
):
    refresh_marts(bank(EARLY_OPERATIONS + LATE_OPERATIONS), store, up_to=day(3))
    assert store.last_load_date() == day(2)
    unaffected_stats = snapshot_partition_files(store, day(0), day(2))

    assert refresh_marts(bank(EARLY_OPERATIONS + LATE_OPERATIONS), store) == [
        day(1),
        day(5),
    ]
    assert collect_marts(store) == collect_marts(full_build)
    assert snapshot_partition_files(store, day(0), day(2)) == unaffected_stats
    assert store.last_load_date() == day(6)

    stats_before_rerun = snapshot_file_stats(store.folder)
    assert refresh_marts(bank(EARLY_OPERATIONS + LATE_OPERATIONS), store) == []
    assert snapshot_file_stats(store.folder) == stats_before_rerun


def test_refresh_handles_ancient_operation_dates(spark, store):
    mistyped_dates = [date(202, 3, 5), date(1582, 10, 10)]
    operations = [
        op(1, 2),
        *[op(1, 2, on=op_date, loaded=day(5)) for op_date in mistyped_dates],
    ]
    bank = make_bank(
        spark, operations, ACCOUNTS, CLIENTS, [("RUB", "1", date(1, 1, 1))]
    )
    refresh_marts(bank, store, up_to=DAY)
    assert refresh_marts(bank, store) == mistyped_dates
    assert set(collect_row_counts(store[CLIENT_MART].read(), "CutoffDt")) == {
        (op_date,) for op_date in [*mistyped_dates, DAY]
    }


@pytest.mark.parametrize("failing_write", ["replace_all", "replace_dates"])
def test_interrupted_refresh_recovers_on_next_run(
    store, bank, full_build, monkeypatch, failing_write
):
    original_write = getattr(DatePartitionedTable, failing_write)

    def fail_on_client_mart(mart, *args):
        if mart.path.endswith(CLIENT_MART):
            raise OSError("storage went away")
        original_write(mart, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DatePartitionedTable, failing_write, fail_on_client_mart)
        refresh_marts(bank(EARLY_OPERATIONS), store)
        refresh_marts(bank(EARLY_OPERATIONS + LATE_OPERATIONS), store)
    refresh_marts(bank(EARLY_OPERATIONS + LATE_OPERATIONS), store)
    assert collect_marts(store) == collect_marts(full_build)


def test_clean_inputs_reconcile_and_stale_marts_do_not(bank, full_build):
    def find_unbalanced_dates(operations):
        daily_rows = mart_reports.reconcile(bank(operations), full_build).collect()
        return [row.CutoffDt for row in daily_rows if not row.balanced]

    assert find_unbalanced_dates(EARLY_OPERATIONS + LATE_OPERATIONS) == []
    assert find_unbalanced_dates(
        [*EARLY_OPERATIONS, *LATE_OPERATIONS, op(1, 2, "0,01", day(2))]
    ) == [day(2)]


def test_reconcile_tolerates_double_precision_loss_but_detects_real_discrepancies(
    bank, store
):
    high_precision_ops = [
        op(1, 2, "900000000000000,01"),
        op(2, 3, "9999999999999999,99", day(1)),
        op(1, 3, "0,03", day(1)),
    ]
    normal_precision_op = op(1, 2, "30000000000000,01", day(2))
    publish_marts(bank([*high_precision_ops, normal_precision_op]), store)
    assert collect_row_counts(
        mart_reports.reconcile(bank([*high_precision_ops, normal_precision_op]), store),
        "balanced",
    ) == {(True,): 3}
    missing_ops = [op(1, 2, "1"), op(1, 2, "9", day(1)), op(1, None, "0,01", day(2))]
    assert collect_row_counts(
        mart_reports.reconcile(
            bank([*high_precision_ops, normal_precision_op, *missing_ops]), store
        ),
        "balanced",
    ) == {(False,): 3}


def get_input_partition_dates(df):
    return {
        date.fromisoformat(Path(file).parent.name.removeprefix("CutoffDt="))
        for file in df.inputFiles()
    }


def test_date_range_read_prunes_partitions(full_build):
    mart = full_build[PAYMENTS_MART]
    assert get_input_partition_dates(mart.read(day(1), day(1))) == {day(1)}
    assert get_input_partition_dates(mart.read(first=day(2))) == {day(2), day(5)}
    assert mart.read(day(3), day(3)).collect() == []


def test_period_report_prunes_partitions_and_registers_filtered_view(spark, full_build):
    report_df = mart_reports.build_period_report(full_build, day(1), day(2))
    assert get_input_partition_dates(report_df) == {day(1), day(2)}
    assert collect_row_counts(
        report_df, "AccountId", "active_days", "PaymentAmt"
    ) == Counter([(1, 1, 20), (2, 2, 8), (3, 1, None)])
    assert spark.table(PAYMENTS_MART).count() == 4
    full_build.register_views()
    assert spark.table(PAYMENTS_MART).count() == 9


def test_preview_returns_all_rows_of_small_mart_and_is_read_only(full_build):
    stats_before = snapshot_file_stats(full_build.folder)
    preview_df = mart_reports.preview_marts(full_build).where(f"mart = '{CLIENT_MART}'")
    assert (
        collect_row_counts(preview_df, *MARTS[CLIENT_MART].names)
        == collect_marts(full_build)[CLIENT_MART]
    )
    assert snapshot_file_stats(full_build.folder) == stats_before


def test_read_marts_returns_twenty_row_subset_of_each_mart(spark, awkward_dir):
    preview_rows = read_marts(spark, awkward_dir).collect()
    for name, schema in MARTS.items():
        rows = [row for row in preview_rows if row.mart == name]
        other_mart_columns = set(rows[0].asDict()) - {"mart", "row_no", *schema.names}
        assert sorted(row.row_no for row in rows) == list(range(1, 21))
        assert all(row[column] is None for row in rows for column in other_mart_columns)
        reference_counts = Counter(
            tuple(row.values()) for row in run_reference_sql(awkward_dir, name)
        )
        assert (
            Counter(tuple(row[column] for column in schema.names) for row in rows)
            <= reference_counts
        )
