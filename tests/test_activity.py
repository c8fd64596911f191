"""Check the threshold and date-window boundaries of the account activity reports."""

from collections import Counter
from datetime import date

from kopeck.operators import account_activity, payment_patterns
from kopeck.operators.marts import account_mart, owned_days
from kopeck.operators.metrics import TURNOVER_METRICS, compute_daily_metrics
from tests.support import (
    DAY,
    account,
    make_bank,
    client,
    day,
    make_ledger,
    op,
    collect_row_counts,
)


def test_spike_requires_exceeding_factor_and_enough_lookback_days(spark):
    current_amounts = {1: "50,01", 2: "50", 3: "1000"}
    prior_day_offsets = {
        1: [-30, -4, -3, -2, -1],
        2: [-5, -4, -3, -2, -1],
        3: [-31, -4, -3, -2, -1],
    }
    operations = [
        op(payer, 0, "10", day(n))
        for payer, offsets in prior_day_offsets.items()
        for n in offsets
    ]
    operations += [op(payer, 0, amount) for payer, amount in current_amounts.items()]
    bank = make_bank(
        spark, operations, [account(n, 10) for n in current_amounts], [client(10)]
    )
    spikes_df = account_activity.detect_turnover_spikes(
        account_mart(owned_days(bank, TURNOVER_METRICS), bank)
    )
    assert collect_row_counts(
        spikes_df.where(f"CutoffDt = '{DAY}'"),
        "AccountId",
        "prior_days",
        "prior_amt",
        "is_spike",
    ) == Counter([(1, 5, 50, True), (2, 5, 50, False), (3, 4, 40, False)])


def test_pass_through_day_requires_debits_and_credits_within_tolerance(spark):
    daily_amounts = [
        ("95", "100"),
        ("100", "95"),
        ("94,99", "100"),
        ("-5", "-5"),
        ("н/д", "1"),
    ]
    operations = [
        op(1, None, paid, day(n)) for n, (paid, _) in enumerate(daily_amounts)
    ]
    operations += [
        op(None, 1, received, day(n)) for n, (_, received) in enumerate(daily_amounts)
    ]
    pass_through_df = account_activity.find_pass_through_accounts(
        compute_daily_metrics(make_bank(spark, operations), TURNOVER_METRICS),
        min_days=2,
    )
    assert collect_row_counts(pass_through_df) == Counter([(1, 2, 5, 190)])


def test_idle_days_count_from_last_activity_or_open_date_and_ignore_future_operations(
    spark,
):
    accounts = [
        account(1, 0),
        account(2, 0),
        account(3, 0, opened=day(-59)),
        account(4, 0, opened=None),
    ]
    bank = make_bank(
        spark,
        [op(1, 3, on=day(-60)), op(9, 2, on=day(-59)), op(1, 4, on=day(1))],
        accounts,
    )
    idle_df = account_activity.find_idle_accounts(bank.operations, bank.accounts, DAY)
    assert collect_row_counts(idle_df, "account_id", "idle_days") == Counter(
        [(1, 60), (4, None)]
    )


def test_reversals_match_payments_within_inclusive_lookback_window(spark):
    originals = [op(1, 2, "5,0", day(n)) for n in (-31, -30, -30, 0, 1)] + [
        op(2, 1, "5"),
        op(None, 2, "5"),
    ]
    reversals = [op(1, 2, "-5")] * 2 + [op(None, 2, "-5"), op(1, 2, "5E-1")]
    matched_df = payment_patterns.match_reversals(
        make_ledger(spark, originals + reversals)
    )
    assert collect_row_counts(
        matched_df, "account_db", "candidate_count", "original_date"
    ) == {(1, 3, DAY): 2, (None, 0, None): 1}


def test_recurring_payments_span_year_boundary_but_not_missing_months(spark):
    months = [(2023, 8), (2023, 9), (2023, 11), (2023, 12), (2023, 12), (2024, 1)]
    recurring_df = payment_patterns.find_recurring_payments(
        make_ledger(spark, [op(1, 2, on=date(*month, 9)) for month in months])
    )
    assert collect_row_counts(
        recurring_df, "first_date", "last_date", "month_count", "op_count"
    ) == Counter([(date(2023, 11, 9), date(2024, 1, 9), 3, 4)])
