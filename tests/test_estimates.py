"""Check that estimates stay within their error bounds and that sampling is uniform and reproducible."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kopeck.operators import estimates
from kopeck.operators.sampling import stratified_sample
from kopeck.plans.estimates import queries
from kopeck.sources.tables import read_ledger
from tests.support import DAY, collect_row_counts, run_reference_sql


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_accounts_are_within_tolerance_at_every_grain(spark, data_dir):
    accounts_by_period = defaultdict(list)
    for row in run_reference_sql(data_dir, "operations_clean"):
        if operation_date := row["date_op"]:
            for period in (
                ("day", operation_date),
                ("month", operation_date.replace(day=1)),
                ("all", None),
            ):
                accounts_by_period[period].append(
                    (row["account_db"], row["account_cr"])
                )

    estimated = queries.approx_active_accounts(spark, data_dir).collect()
    assert Counter((row.grain, row.period_start) for row in estimated) == Counter(
        accounts_by_period.keys()
    )
    for row in estimated:
        payers, payees = zip(*accounts_by_period[row.grain, row.period_start])
        assert row.op_count == len(payers)
        assert row.payers == pytest.approx(len(set(payers) - {None}), rel=0.03, abs=1)
        assert row.payees == pytest.approx(len(set(payees) - {None}), rel=0.03, abs=1)


def test_sketches_handle_high_cardinality_and_all_null_columns(spark):
    operations_df = spark.range(300_000).select(
        F.col("id").alias("account_db"),
        F.lit(None).cast("long").alias("account_cr"),
        F.lit(DAY).alias("date_op"),
    )
    for row in estimates.estimate_active_accounts(operations_df).collect():
        assert (row.payers, row.payees) == (pytest.approx(300_000, rel=0.03), 0)


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for row in run_reference_sql(data_dir, "operations_clean"):
        if row["date_op"] and row["currency"] is not None and (row["amount"] or 0) > 0:
            amounts_by_group[row["date_op"].replace(day=1), row["currency"]].append(
                float(row["amount"])
            )

    estimated = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimated) == len(amounts_by_group)
    for row in estimated:
        amounts = amounts_by_group[row.month_start, row.currency]
        assert row.op_count == len(amounts)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in amounts
            assert (
                sum(amount < value for amount in amounts)
                <= (quantile + 0.001) * len(amounts) + 1
            )
            assert (
                sum(amount <= value for amount in amounts)
                >= (quantile - 0.001) * len(amounts) - 1
            )


def test_quantiles_stay_accurate_when_group_far_exceeds_sketch_size(spark):
    amount = (F.col("id") + 1).cast("string").alias("amount")
    operations_df = spark.range(1_000_000).select(
        amount, F.lit(DAY).alias("date_op"), F.lit("RUB").alias("currency")
    )
    (row,) = estimates.estimate_amount_quantiles(operations_df).collect()
    assert row.op_count == 1_000_000
    assert (row.p50, row.p90, row.p99) == pytest.approx(
        (500_000, 900_000, 990_000), abs=1_000
    )


def test_finds_borderline_heavy_hitter_among_many_rare_accounts(spark):
    payer = (
        F.when(F.col("id") % 500 == 0, -1)
        .when(F.col("id") % 600 == 1, -2)
        .otherwise(F.col("id"))
    )
    operations_df = spark.range(100_000).select(
        payer.alias("account_db"), F.lit(None).cast("long").alias("account_cr")
    )
    assert collect_row_counts(estimates.find_heavy_hitters(operations_df)) == Counter(
        [("debit", -1, 200, 100_000)]
    )


def test_audit_sample_contains_ledger_rows_from_every_stratum(spark, data_dir):
    ledger_row_counts = collect_row_counts(read_ledger(spark, data_dir))
    stratum_sizes = Counter(
        (row[2] and row[2].replace(day=1), row[4])
        for row in ledger_row_counts.elements()
    )
    sample_df = queries.audit_sample(spark, data_dir)
    assert (
        collect_row_counts(sample_df.drop("month_start", "stratum_rows"))
        <= ledger_row_counts
    )
    assert collect_row_counts(sample_df, "month_start", "currency", "stratum_rows") == {
        (*stratum, size): min(size, 25) for stratum, size in stratum_sizes.items()
    }


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(2000).select(
        (F.col("id") % 2).alias("kind"), (F.col("id") % 700).alias("value")
    )
    baseline = collect_row_counts(stratified_sample(df, ["kind"], 30, seed=1))
    assert (
        collect_row_counts(
            stratified_sample(
                df.orderBy(F.desc("value")).repartition(3), ["kind"], 30, seed=1
            )
        )
        == baseline
    )
    assert collect_row_counts(stratified_sample(df, ["kind"], 30, seed=2)) != baseline


def test_duplicates_are_sampled_as_separate_rows(spark):
    df = spark.range(400 * 90).selectExpr(
        "id % 400 AS kind", "greatest(id div 400, 29) AS value"
    )
    sample_df = stratified_sample(df, ["kind"], 12, seed=0)
    duplicate_counts_df = sample_df.groupBy("kind").agg(
        F.count_if(F.col("value") == 29).alias("n")
    )
    mean, variance = duplicate_counts_df.agg(F.avg("n"), F.variance("n")).first()
    # Expect the hypergeometric mean and variance for 12 draws from 90 rows, 30 of which are identical.
    assert mean == pytest.approx(4, abs=0.25)
    assert variance == pytest.approx(12 * (1 / 3) * (2 / 3) * 78 / 89, rel=0.2)
