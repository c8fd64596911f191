"""Tests that large inputs, even with a single row group, are aggregated across many small tasks with unchanged results."""

import pytest

from kopeck import read_bank
from kopeck.models.segments import segment_clients
from kopeck.operators import client_reports
from kopeck.operators.marts import count_account_owners, client_mart, owned_days
from kopeck.operators.metrics import TURNOVER_METRICS
from kopeck.operators.sizing import (
    TASK_BYTES_SETTING,
    repartition_if_large,
    estimate_partitions,
)
from kopeck.plans.catalog import all_queries
from kopeck.scratch import stage
from kopeck.session import overridden
from tests.support import (
    ROUBLE_RATE,
    account,
    assert_matches_reference_sql,
    client,
    day,
    op,
    recorded_tasks,
    collect_row_counts,
    write_tables,
)

OPERATIONS, ACCOUNTS = 6_000, 150
CLIENTS = 3_000

QUERIES_WITH_REFERENCE_SQL = [
    "marts_incremental_refresh",
    "stream_corporate_payments",
    "sql_drilldown",
    "mart_reconciliation",
    "client_monthly_profile",
    "mart_period_query",
    "corporate_payments",
    "turnover_by_owner_at_date",
    "segment_turnover_totals",
    "top_clients",
    "corporate_info",
    "corporate_account",
    "debit_side",
    "recurring_payments",
    "dq_column_profile",
]


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Write tables with one debit and one credit per account per day for 40 days. The ledger is about 5 kB."""
    return write_tables(
        tmp_path_factory.mktemp("large"),
        ledger_operations=[
            op(n % ACCOUNTS, (n + 1) % ACCOUNTS, on=day(-(n // ACCOUNTS)))
            for n in range(OPERATIONS)
        ],
        bank_accounts=[account(n, n) for n in range(ACCOUNTS)],
        bank_clients=[client(n, kind="Ю" if n % 2 else "Ф") for n in range(ACCOUNTS)],
        currency_rates=[ROUBLE_RATE],
    )


@pytest.fixture
def small_tasks(spark):
    """Configure too few shuffle partitions and a target task size low enough that a few kilobytes count as large."""
    settings = {
        TASK_BYTES_SETTING: "1000",
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.minPartitionNum": "8",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def wide_dir(spark, tmp_path_factory, small_tasks):
    """Write large tables: many single-account clients, with one debit and one credit in each of two consecutive months."""
    with overridden(spark, {TASK_BYTES_SETTING: "4000"}):
        yield write_tables(
            tmp_path_factory.mktemp("wide"),
            ledger_operations=[
                op(n, (n + 1) % CLIENTS, on=day(offset))
                for offset in (-1, 0)
                for n in range(CLIENTS)
            ],
            bank_accounts=[account(n, n) for n in range(CLIENTS)],
            bank_clients=[
                client(n, kind="Ю" if n % 2 else "Ф") for n in range(CLIENTS)
            ],
            currency_rates=[ROUBLE_RATE],
        )


def test_partition_estimate_scales_with_input_size(spark, small_tasks):
    """Spark estimates 8 bytes per row for a range and has no size statistics for an RDD."""
    assert [
        estimate_partitions(spark.range(num_rows))
        for num_rows in (0, 125, 1_250, 12_500)
    ] == [None, None, 10, 100]
    assert estimate_partitions(spark.range(1_250).join(spark.range(1_250), "id")) == 10
    assert (
        estimate_partitions(spark.sparkContext.parallelize([(1,)]).toDF("id long"))
        is None
    )


def test_preview_splits_ledger_aggregation_across_tasks(
    spark, large_dir, tmp_path, small_tasks
):
    with recorded_tasks(spark, tmp_path) as tasks:
        rows_per_mart = collect_row_counts(
            all_queries()["read_marts"](spark, large_dir), "mart"
        )
    assert list(rows_per_mart.values()) == [20, 20, 20]
    assert 0 < max(task.grouped for task in tasks) < OPERATIONS / 2


@pytest.mark.parametrize(
    "name", ["corporate_payments", "corporate_account", "corporate_info"]
)
def test_marts_match_reference_sql_on_edge_case_tables_with_small_tasks(
    spark, awkward_dir, without_broadcasts, name
):
    with overridden(
        spark, {TASK_BYTES_SETTING: "3000", "spark.sql.shuffle.partitions": "2"}
    ):
        assert_matches_reference_sql(
            all_queries()[name](spark, awkward_dir), awkward_dir, name
        )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_splits_ledger_aggregation_across_tasks(
    spark, large_dir, tmp_path, small_tasks, name
):
    with recorded_tasks(spark, tmp_path) as tasks:
        assert_matches_reference_sql(
            all_queries()[name](spark, large_dir), large_dir, name
        )
    assert 0 < max(task.grouped for task in tasks) < OPERATIONS / 2


def test_segmentation_splits_ledger_aggregation_across_tasks(
    spark, large_dir, tmp_path, small_tasks
):
    with recorded_tasks(spark, tmp_path) as tasks:
        segment_sizes = collect_row_counts(
            all_queries()["client_segments"](spark, large_dir), "segment"
        )
    assert segment_sizes == {(0,): ACCOUNTS / 2, (1,): ACCOUNTS / 2}
    assert 0 < max(task.grouped for task in tasks) < OPERATIONS / 2


def test_refresh_keeps_tasks_small_when_person_lookup_exceeds_broadcast_threshold(
    spark, large_dir, tmp_path, small_tasks, without_broadcasts
):
    name = "marts_incremental_refresh"
    with recorded_tasks(spark, tmp_path) as tasks:
        assert_matches_reference_sql(
            all_queries()[name](spark, large_dir), large_dir, name
        )
    assert 0 < max(task.grouped for task in tasks) < OPERATIONS / 2


def test_count_account_owners_splits_aggregation_across_tasks(
    spark, wide_dir, tmp_path
):
    with recorded_tasks(spark, tmp_path) as tasks:
        owner_counts = collect_row_counts(
            count_account_owners(read_bank(spark, wide_dir).accounts)
        )
    assert owner_counts == {(n, n, 1, 1): 1 for n in range(CLIENTS)}
    assert 0 < max(task.grouped for task in tasks) < CLIENTS / 2


def test_monthly_profile_splits_aggregation_across_tasks(spark, wide_dir, tmp_path):
    account_days_df = repartition_if_large(
        stage(owned_days(read_bank(spark, wide_dir)).repartition(1)), "AccountId"
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        profile_counts = collect_row_counts(
            client_reports.build_monthly_profile(account_days_df),
            "PaymentAmt",
            "fl_share",
            "payment_change",
        )
    assert profile_counts == {
        (100, share, change): CLIENTS / 2 for share in (0, 1) for change in (None, 0)
    }
    assert 0 < max(task.grouped for task in tasks) < CLIENTS


def test_segmentation_splits_feature_aggregation_across_tasks(
    spark, wide_dir, tmp_path
):
    account_days_df = repartition_if_large(
        stage(owned_days(read_bank(spark, wide_dir)).repartition(1)), "AccountId"
    )
    distinct_amounts_df = account_days_df.withColumn(
        "PaymentAmt", account_days_df.PaymentAmt + account_days_df.ClientId / 100
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        segment_sizes = collect_row_counts(
            segment_clients(distinct_amounts_df, segments=2).rows, "segment"
        )
    assert segment_sizes == {(0,): CLIENTS / 2, (1,): CLIENTS / 2}
    assert 0 < max(task.grouped for task in tasks) < CLIENTS / 2


def test_payments_mart_splits_duplicate_row_writes_across_tasks(
    spark, tmp_path, small_tasks, without_broadcasts
):
    data_dir = write_tables(
        tmp_path,
        ledger_operations=[op(n % 20, n % 20, on=day(n // 20)) for n in range(60)],
        bank_accounts=[account(n, n) for n in range(20)] * 11,
        currency_rates=[ROUBLE_RATE],
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        assert_matches_reference_sql(
            all_queries()["corporate_payments"](spark, data_dir),
            data_dir,
            "corporate_payments",
        )
    assert (
        2 * max(task.written for task in tasks)
        < 60 * 11 * 11
        <= sum(task.written for task in tasks)
    )


def test_rollup_counts_clients_without_extra_shuffle(spark, wide_dir, tmp_path):
    bank = read_bank(spark, wide_dir)
    mart_df = repartition_if_large(
        stage(client_mart(owned_days(bank, TURNOVER_METRICS), bank).repartition(1)),
        "ClientId",
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        totals = collect_row_counts(
            client_reports.build_turnover_rollup(mart_df),
            "grain",
            "client_count",
            "TotalAmt",
        )
    assert totals == {
        ("all", CLIENTS, 400 * CLIENTS): 1,
        ("month", CLIENTS, 200 * CLIENTS): 2,
        ("type", CLIENTS / 2, 100 * CLIENTS): 4,
        ("form", CLIENTS / 2, 100 * CLIENTS): 4,
    }
    assert sum(task.shuffled for task in tasks) < 1.1 * mart_df.count()
    assert 0 < max(task.grouped for task in tasks) < CLIENTS


def test_top_clients_keeps_tasks_small_with_heavily_duplicated_client(
    spark, tmp_path, small_tasks
):
    data_dir = write_tables(
        tmp_path,
        ledger_operations=[
            op(n % ACCOUNTS, None, on=day(-(n // ACCOUNTS))) for n in range(OPERATIONS)
        ],
        bank_accounts=[account(n, n) for n in range(ACCOUNTS)],
        bank_clients=[client(n) for n in range(ACCOUNTS)] + [client(7)] * 40,
        currency_rates=[ROUBLE_RATE],
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        assert_matches_reference_sql(
            all_queries()["top_clients"](spark, data_dir), data_dir, "top_clients"
        )
    assert 0 < max(task.grouped for task in tasks) < OPERATIONS / 2


def test_client_mart_splits_client_aggregation_across_tasks(
    spark, wide_dir, tmp_path, without_broadcasts
):
    with recorded_tasks(spark, tmp_path) as tasks:
        assert_matches_reference_sql(
            all_queries()["corporate_info"](spark, wide_dir), wide_dir, "corporate_info"
        )
    assert 0 < max(task.grouped for task in tasks) < CLIENTS / 2


def test_account_mart_splits_account_aggregation_across_tasks(
    spark, wide_dir, tmp_path, without_broadcasts
):
    with recorded_tasks(spark, tmp_path) as tasks:
        assert_matches_reference_sql(
            all_queries()["corporate_account"](spark, wide_dir),
            wide_dir,
            "corporate_account",
        )
    assert 0 < max(task.grouped for task in tasks) < CLIENTS / 2


def test_person_lookup_splits_account_aggregation_across_tasks(
    spark, wide_dir, tmp_path
):
    with recorded_tasks(spark, tmp_path) as tasks:
        assert_matches_reference_sql(
            all_queries()["debit_side"](spark, wide_dir), wide_dir, "debit_side"
        )
    assert 0 < max(task.grouped for task in tasks) < CLIENTS / 2
