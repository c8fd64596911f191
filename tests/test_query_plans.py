"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from kopeck import read_bank
from kopeck.operators.marts import owned_days, payments_mart
from kopeck.plans.catalog import all_queries
from kopeck.session import overridden
from tests.support import get_executed_plan

SINGLE_SCAN_QUERIES = [
    "account_prefix_metrics",
    "account_rolling_turnover",
    "account_running_balance",
    "approx_active_accounts",
    "client_external_turnover",
    "client_monthly_profile",
    "configured_metrics",
    "dq_column_profile",
    "dq_date_order",
    "dq_orphan_references",
    "dropped_operations",
    "fx_revaluation",
    "mask_hit_counts",
    "payment_amt_float32",
    "purpose_list_turnover",
    "purpose_word_coverage",
    "rate_restatement",
    "segment_turnover_totals",
    "top_clients",
    "transit_accounts",
    "turnover_by_owner_at_date",
]

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, tiny_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_executed_plan(all_queries()[name](spark, tiny_dir))


def find_ledger_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "ledger_operations" in line
    ]


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_ledger_is_scanned_once_without_nested_loop_joins_or_row_udfs(plan_of, name):
    plan = plan_of(name)
    assert len(find_ledger_scans(plan)) == 1
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


def test_all_seven_metrics_share_one_scan_and_one_mask_udf_evaluation(
    spark, tiny_dir, plan_of
):
    plan = get_executed_plan(payments_mart(owned_days(read_bank(spark, tiny_dir))))
    assert len(find_ledger_scans(plan)) == 1
    assert plan.count("ArrowEvalPython") == 1
    assert "FullOuter" not in plan and "SortAggregate" not in plan


def test_payments_mart_respects_broadcast_threshold(
    spark, tiny_dir, without_broadcasts
):
    assert "Broadcast" not in get_executed_plan(
        payments_mart(owned_days(read_bank(spark, tiny_dir)))
    )


def test_payments_mart_codegen_stays_below_jit_limit(spark, tiny_dir, capsys):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        payments_mart(owned_days(read_bank(spark, tiny_dir))).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_JIT_METHOD_BYTES
    )


def test_single_metric_pushes_down_filter_and_prunes_purpose_column(plan_of):
    (scan,) = find_ledger_scans(plan_of("tax_amt"))
    assert "EqualTo(account_cr,40702)" in scan and "comment_text" not in scan


@pytest.mark.parametrize(
    "name",
    ["cars_amt", "credit_side", "purpose_metrics_normalized", "configured_metrics"],
)
def test_purpose_matching_udf_is_evaluated_once(plan_of, name):
    assert plan_of(name).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("name", ["operations_rub", "operations_rub_asof"])
def test_currency_conversion_does_not_shuffle_ledger(plan_of, name):
    plan = plan_of(name)
    assert "Exchange" not in plan[: plan.index(find_ledger_scans(plan)[0])]
