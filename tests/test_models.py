"""Tests for model quality on held-out data, data leakage and handling of insufficient training data."""

import logging
import math
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from kopeck import read_bank
from kopeck.models.anomalies import score_operations
from kopeck.models.client_types import score_persons
from kopeck.models.forecast import forecast_payments
from kopeck.models.purposes import classify_purposes
from kopeck.models.segments import FEATURES, segment_clients
from kopeck.operators.marts import owned_days
from kopeck.operators.metrics import compute_daily_metrics
from kopeck.operators.rates import convert_at_asof_rate
from kopeck.plans.models import queries
from kopeck.sources.schemas import POSTING_COLUMNS
from tests.support import (
    DAY,
    account,
    make_bank,
    client,
    day,
    make_ledger,
    op,
    collect_row_counts,
    run_sql,
    run_reference_sql,
    table,
)

REGISTERED_LATE = date(2021, 1, 1)


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_purpose_labels(spark, examples):
    return table(
        spark,
        "purpose_labels",
        [(label_id, *example) for label_id, example in enumerate(examples)],
    )


def run_forecast(bank):
    return forecast_payments(compute_daily_metrics(bank, ["PaymentAmt"]), DAY)


def test_purpose_classifier_is_accurate_and_logs_accuracy(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, logger="kopeck"):
        rows = queries.purpose_classifier(spark, small_dir).collect()
    labels = run_sql(small_dir, "FROM purpose_labels").to_pylist()
    counts = Counter(
        row["comment_text"] for row in run_reference_sql(small_dir, "operations_clean")
    )
    texts = (set(counts) | {label["comment_text"] for label in labels}) - {None}
    assert Counter((row.comment_text, row.op_count) for row in rows) == Counter(
        (text, counts[text]) for text in texts
    )

    predicted = {row.comment_text: row.category for row in rows}
    held_out = [
        label for label in labels if label["category"] and label["review_date"] >= DAY
    ]
    accuracy = np.mean(
        [predicted[label["comment_text"]] == label["category"] for label in held_out]
    )
    assert accuracy > 0.8
    assert f"accuracy = {accuracy}" in caplog.text


def test_purpose_classifier_ignores_case_and_held_out_labels_and_handles_blank_text(
    spark,
):
    examples = [
        ("за молоко", "food", day(-1)),
        ("за аренду", "rent", day(-1)),
        ("за молоко", None, day(-1)),
    ]
    labels = make_purpose_labels(spark, examples + [("за молоко", "fuel", DAY)] * 5)
    operations = make_ledger(
        spark,
        [
            op(1, 2, purpose=text)
            for text in ("МОЛОКО 3,2%", "Аренду", " ", "нечто", None)
        ],
    )
    result = classify_purposes(labels, operations, DAY)
    predicted = dict(result.rows.select("comment_text", "category").collect())
    assert (predicted["МОЛОКО 3,2%"], predicted["за молоко"], predicted["Аренду"]) == (
        "food",
        "food",
        "rent",
    )
    assert set(predicted.values()) == {"food", "rent"} and len(predicted) == 6
    assert result.quality == {"held_out_rows": 5, "accuracy": 0}


@pytest.mark.parametrize(
    "examples, category",
    [([("а", "food", DAY)], None), ([("1", "food", day(-1))], "food")],
)
def test_purpose_classifier_handles_zero_or_one_training_class(
    spark, examples, category
):
    predictions = classify_purposes(
        make_purpose_labels(spark, examples), make_ledger(spark, [op(1, 2)]), DAY
    ).rows
    assert collect_row_counts(predictions, "category") == {(category,): 2}


def test_every_client_with_operations_gets_a_person_score(spark, data_dir):
    active_accounts = {
        row[side]
        for row in run_reference_sql(data_dir, "operations_rub")
        for side in ("account_db", "account_cr")
    }
    expected = set()
    for row in run_reference_sql(data_dir, "account_directory"):
        if row["account_id"] in active_accounts and row["client_id"] is not None:
            is_person = {"Ф": True, "Ю": False}.get(row["client_type"])
            is_before_cutoff = (
                row["register_date"] or REGISTERED_LATE
            ) < REGISTERED_LATE
            expected.add(
                (
                    row["client_id"],
                    is_person,
                    is_person is not None and is_before_cutoff,
                )
            )
    rows = queries.client_type_model(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert all(0 <= row.person_score <= 1 for row in rows)


def test_person_scores_have_high_held_out_auc_without_label_leakage(spark, data_root):
    bank = read_bank(spark, str(data_root / "sf0.1"))
    result = score_persons(bank, REGISTERED_LATE)
    rows = result.rows.collect()
    held_out = [row for row in rows if not row.in_training]
    person_scores, company_scores = (
        [row.person_score for row in held_out if row.is_person is label]
        for label in (True, False)
    )
    auc = np.mean(np.subtract.outer(person_scores, company_scores) > 0)
    assert auc > 0.85
    assert result.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)

    masked_type = F.when(F.col("register_date") < REGISTERED_LATE, F.col("client_type"))
    masked_result = score_persons(
        replace(bank, clients=bank.clients.withColumn("client_type", masked_type)),
        REGISTERED_LATE,
    )
    scores = {row.client_id: row.person_score for row in rows}
    assert dict(
        masked_result.rows.select("client_id", "person_score").collect()
    ) == pytest.approx(scores, abs=1e-9)


def test_person_scores_default_to_one_half_with_single_training_class(spark):
    bank = make_bank(
        spark, [op(1, 2, "н/д")], [account(1, 10), account(2, 20)], [client(10)]
    )
    result = score_persons(bank, REGISTERED_LATE)
    assert collect_row_counts(result.rows) == Counter(
        [(10, False, True, 0.5), (20, None, False, 0.5)]
    )
    assert result.quality == {"area_under_roc": None}


def test_segments_are_compact_clusters_of_mart_totals(spark, data_dir):
    totals = defaultdict(Counter)
    for row in run_reference_sql(data_dir, "exact_payments_mart"):
        totals[row["ClientId"]].update(
            {metric: row[metric] or 0 for metric in FEATURES.values()}
        )
    rows = queries.client_segments(spark, data_dir).collect()
    assert sorted(row.ClientId for row in rows) == sorted(set(totals) - {None})
    points = np.array([row[1:-1] for row in rows])
    segments = np.array([row.segment for row in rows])
    expected = [
        [
            math.log1p(max(totals[row.ClientId][metric], 0))
            for metric in FEATURES.values()
        ]
        for row in rows
    ]
    assert points == pytest.approx(np.array(expected))

    assert set(segments) <= set(range(8))
    sq_distances = {
        s: ((points - points[segments == s].mean(axis=0)) ** 2).sum(axis=1)
        for s in set(segments)
    }
    assigned_sq_distances = np.array(
        [sq_distances[segment][n] for n, segment in enumerate(segments)]
    )
    assert (
        np.mean(assigned_sq_distances <= np.min(list(sq_distances.values()), axis=0))
        > 0.99
    )
    assert (
        assigned_sq_distances.sum() < 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "amounts, segments", [(["5", "5"], [0, 0]), (["900", "5", "900"], [1, 0, 1])]
)
def test_segment_clients_handles_fewer_distinct_points_than_clusters(
    spark, amounts, segments
):
    bank = make_bank(
        spark,
        [op(n, None, amount) for n, amount in enumerate(amounts)],
        [account(n, n) for n in range(3)],
    )
    assert collect_row_counts(
        segment_clients(owned_days(bank)).rows, "ClientId", "segment"
    ) == Counter(enumerate(segments))


def test_forecast_output_includes_actual_monthly_payments(spark, data_dir):
    totals_by_account = defaultdict(Counter)
    for row in run_reference_sql(data_dir, "debit_metrics"):
        totals_by_account[row["account"]][row["CutoffDt"].replace(day=1)] += (
            row["PaymentAmt"] or 0
        )
    expected = [
        (
            payer,
            float(max(monthly_totals[date(2024, 2, 1)], 0)),
            float(max(monthly_totals[DAY], 0)),
        )
        for payer, monthly_totals in totals_by_account.items()
        if payer is not None and min(monthly_totals) < DAY
    ]
    rows = queries.payment_forecast(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert all(0 <= row.forecast_amt < math.inf for row in rows)


def test_forecast_beats_previous_month_baseline_without_data_leakage(spark, small_dir):
    bank = read_bank(spark, small_dir)
    result = run_forecast(bank)
    accounts, previous, actual, forecast = np.array(result.rows.collect()).T
    errors = [
        np.sqrt(np.mean((np.log1p(predicted) - np.log1p(actual)) ** 2))
        for predicted in (forecast, previous)
    ]
    assert errors[0] < 0.9 * errors[1]
    assert list(result.quality.values()) == pytest.approx(errors)

    history_only_forecast = run_forecast(
        bank.where(F.col("date_op") < DAY)
    ).rows.select("AccountDB", "forecast_amt")
    assert dict(history_only_forecast.collect()) == pytest.approx(
        dict(zip(accounts, forecast)), abs=0.011
    )


def test_forecast_falls_back_to_previous_month_with_one_month_of_history(spark):
    bank = make_bank(
        spark,
        [op(1, 2, "70", day(-3)), op(1, 2, "5"), op(2, 1, "-9", day(-3)), op(3, 1)],
    )
    assert collect_row_counts(run_forecast(bank).rows) == Counter(
        [(1, 70, 5, 70), (2, 0, 0, 0)]
    )


def test_forecast_handles_single_account(spark):
    bank = make_bank(spark, [op(1, 2, "70", day(-3)), op(1, 2, "70", day(-40))])
    assert collect_row_counts(run_forecast(bank).rows) == Counter([(1, 70, 0, 70)])


def test_each_anomaly_type_increases_its_component_score(spark):
    baseline_ops = [
        op(1, 2 + n % 2, str(1000 + 7 * n), purpose=f"аренда офиса, счёт № {n}")
        for n in range(60)
    ]
    anomalies = {
        "amount_score": op(1, 2, "5000000", purpose="аренда офиса, счёт № 70"),
        "payee_score": op(1, 99, "1100,01", purpose="АРЕНДА ОФИСА, СЧЁТ № 71"),
        "purpose_score": op(1, 3, "1100,02", purpose="слитки золота"),
        "anomaly_score": op(1, 98, "4000000", purpose="возврат займа"),
    }
    distinct_payee_ops = [
        op(5, 100 + n, "5000000", purpose="возврат займа") for n in range(60)
    ]
    zero_amount_op = op(1, 2, "0", purpose="аренда офиса, счёт № 72")
    bank = make_bank(
        spark, [*baseline_ops, *anomalies.values(), *distinct_payee_ops, zero_amount_op]
    )
    scored = (
        score_operations(convert_at_asof_rate(bank.operations, bank.rates))
        .orderBy(F.desc("anomaly_score"))
        .collect()
    )

    by_purpose = {row.comment_text: row for row in scored[:4]}
    assert scored[0].account_cr == 98
    for score_column in ("amount_score", "payee_score", "purpose_score"):
        row = by_purpose[anomalies[score_column][5]]
        assert row[score_column] > 3 and row[score_column] > 0.9 * row.anomaly_score
    assert scored[4].anomaly_score < 0.5


def test_every_operation_gets_a_finite_score(spark, awkward_dir, without_broadcasts):
    scored = queries.operation_anomaly_scores(spark, awkward_dir).collect()
    cleaned = run_reference_sql(awkward_dir, "operations_clean")
    expected = Counter(tuple(row[name] for name in POSTING_COLUMNS) for row in cleaned)
    assert Counter(row[:6] for row in scored) == expected
    assert all(0 <= row.anomaly_score < math.inf for row in scored)
