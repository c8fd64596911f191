"""Queries for the daily account metrics, before accounts are joined to their owners."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kopeck.bank import CLEARING_ACCOUNT, TAX_ACCOUNT
from kopeck.functions.money import cast_totals_to_double
from kopeck.operators import metric_variants
from kopeck.operators.ledger import CREDIT, DEBIT
from kopeck.operators.metrics import (
    DEFAULT_RULES,
    MartRules,
    compute_side_metrics,
    compute_metric,
)
from kopeck.sources.tables import read_bank, read_ledger, read_rates


def payment_amt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each account's daily payments, in roubles."""
    return _run_metric_query(spark, data_dir, "PaymentAmt")


def enrollement_amt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each account's daily receipts, in roubles."""
    return _run_metric_query(spark, data_dir, "EnrollementAmt")


def tax_amt(
    spark: SparkSession, data_dir: str, tax_account: int = TAX_ACCOUNT
) -> DataFrame:
    """Sum each account's daily payments to the tax account."""
    return _run_metric_query(
        spark, data_dir, "TaxAmt", MartRules(tax_account=tax_account)
    )


def clear_amt(
    spark: SparkSession, data_dir: str, clearing_account: int = CLEARING_ACCOUNT
) -> DataFrame:
    """Sum each account's daily receipts from the clearing account."""
    return _run_metric_query(
        spark, data_dir, "ClearAmt", MartRules(clearing_account=clearing_account)
    )


def cars_amt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each account's daily payments whose purpose does not mention cars."""
    return _run_metric_query(spark, data_dir, "CarsAmt")


def food_amt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each account's daily receipts whose purpose mentions food."""
    return _run_metric_query(spark, data_dir, "FoodAmt")


def fl_amt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each account's daily payments to individuals."""
    return _run_metric_query(spark, data_dir, "FLAmt")


def debit_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four payment metrics, including for accounts that are absent from the marts."""
    return cast_totals_to_double(
        compute_side_metrics(read_bank(spark, data_dir), DEBIT)
    )


def credit_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all three receipt metrics, including for accounts that are absent from the marts."""
    return cast_totals_to_double(
        compute_side_metrics(read_bank(spark, data_dir), CREDIT)
    )


def rate_restatement(
    spark: SparkSession, data_dir: str, baseline_date: date = date(2023, 11, 30)
) -> DataFrame:
    """Return the daily payments changed, removed or added by rates published after ``baseline_date``."""
    ledger_df = read_ledger(spark, data_dir)
    rates_df = read_rates(spark, data_dir)
    return cast_totals_to_double(
        metric_variants.restated_payments(ledger_df, rates_df, baseline_date)
    )


def payment_amt_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact and float32 daily payment totals to explain discrepancies with legacy marts."""
    ledger_df = read_ledger(spark, data_dir)
    rates_df = read_rates(spark, data_dir)
    return cast_totals_to_double(
        metric_variants.compare_payment_precision(ledger_df, rates_df)
    )


def account_prefix_metrics(
    spark: SparkSession,
    data_dir: str,
    tax_prefix: str = "40702",
    clearing_prefix: str = "40802",
) -> DataFrame:
    """Compute TaxAmt and ClearAmt by the counterparty's account number prefix instead of its account id."""
    bank = read_bank(spark, data_dir)
    return cast_totals_to_double(
        metric_variants.metrics_by_account_class(bank, tax_prefix, clearing_prefix)
    )


def purpose_metrics_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CarsAmt and FoodAmt with corrected masks, normalising case and homoglyphs."""
    return cast_totals_to_double(
        metric_variants.metrics_with_normalized_masks(read_bank(spark, data_dir))
    )


def _run_metric_query(
    spark: SparkSession, data_dir: str, name: str, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    return cast_totals_to_double(
        compute_metric(read_bank(spark, data_dir), name, rules)
    )
