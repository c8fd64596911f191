"""Tests that the data quality checks account for every input row."""

from collections import Counter

from kopeck import read_bank
from kopeck.jobs.checks import quarantine_operations
from kopeck.operators import quality
from tests.support import (
    account,
    make_bank,
    client,
    day,
    make_ledger,
    op,
    collect_row_counts,
    table,
)


def test_accepted_and_quarantined_rows_add_up_to_ledger_after_rerun(
    spark, awkward_dir, tmp_path
):
    operations_df = read_bank(spark, awkward_dir).operations
    quarantine_operations(operations_df, str(tmp_path))
    accepted_df, quarantined_df = quarantine_operations(operations_df, str(tmp_path))
    assert collect_row_counts(accepted_df) + collect_row_counts(
        quarantined_df.drop("reasons")
    ) == collect_row_counts(operations_df)
    assert accepted_df.count() == accepted_df.dropna().count() > 0


def test_all_validation_errors_are_listed_in_order(spark):
    operations = [
        op(1, None, "0,001", purpose=None),
        op(2, 9, None, None),
        op(3, 9, ""),
        op(4, 9, "-5", purpose=" "),
    ]
    assert dict(
        quality.with_validation_errors(make_ledger(spark, operations))
        .select("account_db", "reasons")
        .collect()
    ) == {
        1: "no_account_cr,no_comment_text,zero_amount",
        2: "no_date_op,no_amount",
        3: "unreadable_amount",
        4: "",
    }


def test_find_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = (
        [client(1)] * 3
        + [client(2), client(2, form=None), client(3)]
        + [client(None)] * 2
    )
    clients_df = table(spark, "bank_clients", rows)
    assert collect_row_counts(
        quality.find_duplicate_keys(clients_df, "client_id")
    ) == Counter([(1, 3, 1), (2, 2, 2), (None, 2, 1)])


def test_dropped_operation_is_counted_under_first_matching_reason(spark):
    operations = [
        op(None, 1, None, on=None, currency="GBP"),
        op(None, 1, None, currency="GBP"),
        op(None, 1, None, day(-9000)),
        op(99, 1, None),
        op(2, 1, None),
        op(1, 1, None),
        op(1, 1),
    ]
    bank = make_bank(
        spark,
        operations,
        [account(1, 10), account(1, None), account(2, 20)],
        [client(10)] * 2,
    )
    outcomes = [
        "no_date",
        "no_rate",
        "before_newest_rate",
        "no_account",
        "no_client",
        "no_value",
        "kept",
    ]
    debit_outcomes_df = quality.count_operation_outcomes(bank).where("side = 'debit'")
    assert collect_row_counts(debit_outcomes_df, "outcome", "op_count") == Counter(
        (outcome, 1) for outcome in outcomes
    )
