"""The seven metrics of the payments mart.

==============  ======  ==============================================================
PaymentAmt      debit   all outgoing payments
EnrollementAmt  credit  all receipts
TaxAmt          debit   payments to the tax account
ClearAmt        credit  receipts from the clearing account
CarsAmt         debit   payments whose purpose is non-null and matches *no* car mask
FoodAmt         credit  receipts whose purpose matches a food mask
FLAmt           debit   payments to accounts of natural persons
==============  ======  ==============================================================
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.bank import CLEARING_ACCOUNT, PERSON, TAX_ACCOUNT, Bank
from kopeck.functions.arithmetic import EXACT, MoneyArithmetic
from kopeck.functions.columns import any_of
from kopeck.functions.mask_lists import CAR_MASKS, FOOD_MASKS, repair_masks
from kopeck.functions.masks import matches_any, matches_none
from kopeck.operators.daily_sums import (
    Metric,
    compute_daily_sums,
    merge_sums,
    multiply_sums,
    presence,
    join_latest_rates,
    finalise_sums,
    compute_sums_per_rate,
)
from kopeck.operators.joins import fits_broadcast, lookup_join, skew_join
from kopeck.operators.ledger import CREDIT, DEBIT
from kopeck.operators.rows import filter_without_pushdown
from kopeck.operators.screening import BloomFilter, build_bloom_filter
from kopeck.operators.sizing import count_by, repartition_by_keys, repartition_if_large
from kopeck.scratch import Store, stage
from kopeck.sources.schemas import METRICS

METRIC_SIDES = {
    "PaymentAmt": DEBIT,
    "EnrollementAmt": CREDIT,
    "TaxAmt": DEBIT,
    "ClearAmt": CREDIT,
    "CarsAmt": DEBIT,
    "FoodAmt": CREDIT,
    "FLAmt": DEBIT,
}

# The metrics that make up an account's turnover. They need neither purpose matching nor a payee owner lookup.
TURNOVER_METRICS = ("PaymentAmt", "EnrollementAmt")

_ACCOUNT_COLUMN_BY_SIDE = {DEBIT: "AccountDB", CREDIT: "AccountCR"}


@dataclass(frozen=True)
class MartRules:
    """Configurable business rules for the seven metrics.

    The tax and clearing accounts are matched against account *ids*. ``loose_masks`` normalizes case
    and homoglyphs when matching masks.
    """

    tax_account: int = TAX_ACCOUNT
    clearing_account: int = CLEARING_ACCOUNT
    person_type: str = PERSON
    car_masks: Sequence[str] = CAR_MASKS
    food_masks: Sequence[str] = FOOD_MASKS
    loose_masks: bool = False
    money: MoneyArithmetic = EXACT

    def with_repaired_masks(self) -> "MartRules":
        """Return a copy with the backslash abbreviations restored and the concatenated car mask split."""
        return replace(
            self,
            car_masks=repair_masks(self.car_masks),
            food_masks=repair_masks(self.food_masks),
        )


DEFAULT_RULES = MartRules()


@dataclass(frozen=True)
class PersonAccounts:
    """FLAmt multipliers per ``account_cr``, with a Bloom filter (``screen``) if they are too large to broadcast."""

    links: DataFrame
    screen: BloomFilter | None = None


def compute_daily_metrics(
    bank: Bank, metric_names: Sequence[str] = METRICS, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the requested metrics per ``account_id`` and ``date_op``, covering both ledger sides in one scan."""
    return finalise_sums(
        aggregate_metric_sums(bank, metric_names, rules), metric_names, rules.money
    )


def aggregate_metric_sums(
    bank: Bank,
    metric_names: Sequence[str] = METRICS,
    rules: MartRules = DEFAULT_RULES,
    person_accounts: PersonAccounts | None = None,
) -> DataFrame:
    """Compute additive partial sums for :func:`compute_daily_metrics`. Pass ``person_accounts`` to reuse that lookup."""
    metrics = [_build_metric_definitions(rules)[name] for name in metric_names]
    enriched_ops = _classify_operations(bank, metric_names, rules)
    if "FLAmt" not in metric_names:
        return compute_sums_per_rate(enriched_ops, metrics, rules.money)
    if person_accounts is None:
        match_counts = _count_person_matches(bank, rules.person_type)
        person_accounts = (
            PersonAccounts(match_counts)
            if fits_broadcast(match_counts, bank.accounts)
            else find_person_accounts(bank, rules)
        )
    if person_accounts.screen is None:
        return compute_sums_per_rate(
            enriched_ops.join(F.broadcast(person_accounts.links), "account_cr", "left"),
            metrics,
            rules.money,
        )
    return _aggregate_with_deferred_join(
        enriched_ops, metrics, rules.money, person_accounts
    )


def find_person_accounts(
    bank: Bank, rules: MartRules = DEFAULT_RULES, materialize: Store = stage
) -> PersonAccounts:
    """Materialize the lookup of natural persons' accounts and use its own size to decide whether to broadcast it."""
    match_counts = materialize(_count_person_matches(bank, rules.person_type))
    return PersonAccounts(
        match_counts,
        (
            None
            if fits_broadcast(match_counts)
            else build_bloom_filter(match_counts, "account_cr", materialize)
        ),
    )


def compute_metric(
    bank: Bank, metric_name: str, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Compute a single metric for the accounts and days that have a qualifying operation.

    A condition on the operation alone becomes a filter; the tax and clearing filters are pushed down to the scan.
    """
    metric = _build_metric_definitions(rules)[metric_name]
    if metric.when is None or metric.times:
        return _select_output_columns(
            compute_daily_metrics(bank, [metric_name], rules),
            metric.side,
            [metric_name],
        )
    qualifying_ops = _classify_operations(bank, [metric_name], rules).where(metric.when)
    return _select_output_columns(
        compute_daily_sums(qualifying_ops, [replace(metric, when=None)], rules.money),
        metric.side,
        [metric_name],
    )


def compute_side_metrics(
    bank: Bank, side: str, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Compute all debit or all credit metrics for every account in the ledger, including unknown accounts."""
    metric_names = [name for name in METRICS if METRIC_SIDES[name] == side]
    return _select_output_columns(
        compute_daily_metrics(bank, metric_names, rules), side, metric_names
    )


def _build_metric_definitions(rules: MartRules) -> dict[str, Metric]:
    conditions = {
        "TaxAmt": F.col("account_cr") == rules.tax_account,
        "ClearAmt": F.col("account_db") == rules.clearing_account,
        "CarsAmt": F.col("not_for_cars"),
        "FoodAmt": F.col("for_food"),
        "FLAmt": F.isnotnull("person_links"),
    }
    multipliers = {"FLAmt": "person_links"}
    return {
        name: Metric(name, side, conditions.get(name), multipliers.get(name))
        for name, side in METRIC_SIDES.items()
    }


def _classify_operations(
    bank: Bank, metric_names: Sequence[str], rules: MartRules
) -> DataFrame:
    """Join operations to the latest rates and add the purpose flags that the requested metrics need."""
    enriched_ops = join_latest_rates(bank.operations, bank.rates, rules.money)
    purpose = F.col("comment_text")
    if "CarsAmt" in metric_names:
        enriched_ops = enriched_ops.withColumn(
            "not_for_cars", matches_none(purpose, rules.car_masks, rules.loose_masks)
        )
    if "FoodAmt" in metric_names:
        enriched_ops = enriched_ops.withColumn(
            "for_food", matches_any(purpose, rules.food_masks, rules.loose_masks)
        )
    return enriched_ops


def _aggregate_with_deferred_join(
    enriched_ops: DataFrame,
    metrics: list[Metric],
    arithmetic: MoneyArithmetic,
    person_accounts: PersonAccounts,
) -> DataFrame:
    """Compute partial sums in one scan, without shuffling operations, when the lookup is too large to broadcast.

    Payments that pass the Bloom filter are pre-aggregated per payee with a provisional multiplier of 1. Only that
    small subset of the sums is joined to the person accounts; both branches reuse the same shuffle output.
    """
    metric_names = [metric.name for metric in metrics]
    flagged_ops = enriched_ops.withColumn(
        "person_links", F.when(person_accounts.screen.may_hold(F.col("account_cr")), 1)
    )
    payee = F.when(F.col(presence("FLAmt")), F.col("account_cr")).alias("payee")
    partial_sums = compute_sums_per_rate(
        flagged_ops,
        metrics,
        arithmetic,
        by=[payee, F.col(presence("FLAmt")).alias("provisional")],
    )
    provisional_sums = filter_without_pushdown(partial_sums, F.col("provisional"))
    match_counts = person_accounts.links.toDF("payee", "links")
    adjusted_sums = multiply_sums(
        skew_join(provisional_sums, match_counts, ["payee"], "left"),
        "FLAmt",
        "links",
        arithmetic,
    )
    combined_sums = filter_without_pushdown(
        partial_sums, ~F.col("provisional")
    ).unionByName(adjusted_sums)
    qualifying_sums = filter_without_pushdown(
        combined_sums, any_of(F.col(presence(name)) for name in metric_names)
    )
    return merge_sums(
        repartition_by_keys(qualifying_sums, "account_id"), metric_names, arithmetic
    )


def _count_person_matches(bank: Bank, person_type: str) -> DataFrame:
    """Count the joined (account, natural person owner) row pairs per account. This is the FLAmt multiplier."""
    person_counts = count_by(
        bank.clients.where(F.col("client_type") == person_type), "client_id"
    )
    return (
        repartition_if_large(
            lookup_join(
                bank.accounts, person_counts, "client_id", "inner", source=bank.clients
            ),
            "account_id",
        )
        .groupBy(F.col("account_id").alias("account_cr"))
        .agg(F.sum("count").alias("person_links"))
    )


def _select_output_columns(
    daily_metrics: DataFrame, side: str, metric_names: Sequence[str]
) -> DataFrame:
    account_col = F.col("account_id").alias(_ACCOUNT_COLUMN_BY_SIDE[side])
    return daily_metrics.select(
        account_col, F.col("date_op").alias("CutoffDt"), *metric_names
    )
