"""Variants of the daily metrics using alternative rates, numeric precision or rule interpretations."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.bank import Bank
from kopeck.functions.arithmetic import FLOAT32
from kopeck.functions.money import round_to_kopecks
from kopeck.operators.daily_sums import (
    Metric,
    compute_daily_sums,
    presence,
    join_latest_rates,
)
from kopeck.operators.joins import lookup_join
from kopeck.operators.ledger import CREDIT, DEBIT, clean_operations
from kopeck.operators.metrics import DEFAULT_RULES, MartRules, compute_daily_metrics
from kopeck.operators.rates import (
    join_rates,
    get_latest_rates_with_counts,
    get_latest_rates,
)


def restated_payments(
    operations: DataFrame, rates: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the daily payment totals that differ between using rates up to ``as_of_date`` and using all rates.

    A newer rate revalues a currency's later operations and drops its earlier ones, so a total can be
    ``changed``, ``removed`` or, with a currency's first rate, ``added``. Both versions are aggregated in one scan.
    """
    old_rates = get_latest_rates_with_counts(
        rates.where(F.col("rate_date") <= as_of_date)
    ).withColumn("is_old", F.lit(True))
    versioned_rates = old_rates.unionByName(
        get_latest_rates_with_counts(rates).withColumn("is_old", F.lit(False))
    )
    ops_with_rates = join_rates(
        clean_operations(operations.dropna(subset="account_db")), versioned_rates
    )
    metrics = [
        Metric("old_amt", DEBIT, when=F.col("is_old")),
        Metric("new_amt", DEBIT, when=~F.col("is_old")),
    ]
    change_kind = (
        F.when(~F.col(presence("new_amt")), "removed")
        .when(~F.col(presence("old_amt")), "added")
        .when(~F.col("old_amt").eqNullSafe(F.col("new_amt")), "changed")
    )
    changes = (
        compute_daily_sums(ops_with_rates, metrics)
        .withColumn("change_kind", change_kind)
        .dropna(subset="change_kind")
    )
    return _select_output_columns(
        changes, "AccountDB", ["change_kind", "old_amt", "new_amt"]
    )


def compare_payment_precision(operations: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute exact daily payment totals and their 32-bit float equivalent, ``float_amt``, in one scan."""
    latest_rates = (
        get_latest_rates(rates.withColumn("float_rate", FLOAT32.rate(F.col("rate"))))
        .groupBy("currency", "rate_date", "rate", "float_rate")
        .agg(F.count("*").alias("rate_copies"))
    )
    cleaned_ops = clean_operations(
        operations.withColumn("float_amount", FLOAT32.amount(F.col("amount")))
    )
    float_product = (F.col("float_amount") * F.col("float_rate")).cast("double")
    return (
        join_rates(cleaned_ops, latest_rates, source=rates)
        .groupBy(
            F.col("account_db").alias("AccountDB"),
            F.col("date_op").alias("CutoffDt"),
            "currency",
            "rate",
        )
        .agg(
            F.sum(F.col("amount") * F.col("rate_copies")).alias("amount"),
            F.sum(float_product * F.col("rate_copies")).alias("float_amt"),
        )
        .groupBy("AccountDB", "CutoffDt")
        .agg(
            F.sum(round_to_kopecks(F.col("amount") * F.col("rate"))).alias(
                "PaymentAmt"
            ),
            round_to_kopecks(F.sum(round_to_kopecks(F.col("float_amt")))).alias(
                "float_amt"
            ),
        )
    )


def metrics_by_account_class(
    bank: Bank, tax_prefix: str = "40702", clearing_prefix: str = "40802"
) -> DataFrame:
    """Compute TaxAmt and ClearAmt, matching the counterparty account by number prefix instead of by id.

    Each operation is counted once, even if several rows of the counterparty account match.
    """
    enriched_ops = join_latest_rates(bank.operations, bank.rates)
    for join_key, prefix, flag in (
        ("account_cr", tax_prefix, "to_tax"),
        ("account_db", clearing_prefix, "cleared"),
    ):
        matching_accounts = bank.accounts.where(F.col("account_num").startswith(prefix))
        account_flags = matching_accounts.select(
            F.col("account_id").alias(join_key), F.lit(True).alias(flag)
        ).distinct()
        enriched_ops = lookup_join(
            enriched_ops,
            account_flags,
            join_key,
            source=bank.accounts,
            census=bank.operations,
        )
    metrics = [
        Metric("TaxAmt", DEBIT, when=F.col("to_tax")),
        Metric("ClearAmt", CREDIT, when=F.col("cleared")),
    ]
    return _select_output_columns(
        compute_daily_sums(enriched_ops, metrics), "AccountId", ["TaxAmt", "ClearAmt"]
    )


def metrics_with_normalized_masks(
    bank: Bank, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Compute CarsAmt and FoodAmt with repaired masks, normalizing case and homoglyphs when matching."""
    metric_names = ["CarsAmt", "FoodAmt"]
    loose_rules = replace(rules.with_repaired_masks(), loose_masks=True)
    return _select_output_columns(
        compute_daily_metrics(bank, metric_names, loose_rules),
        "AccountId",
        metric_names,
    )


def _select_output_columns(
    daily_metrics: DataFrame, account_alias: str, value_columns: Sequence[str]
) -> DataFrame:
    return daily_metrics.dropna(subset="account_id").select(
        F.col("account_id").alias(account_alias),
        F.col("date_op").alias("CutoffDt"),
        *value_columns
    )
