"""Turnover and metrics by payment purpose, plus statistics for maintaining the mask lists."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kopeck.bank import Bank
from kopeck.functions.columns import all_of, month_start
from kopeck.functions.masks import matches_any, matching_mask_positions
from kopeck.functions.money import round_to_kopecks
from kopeck.functions.text import distinct_words
from kopeck.operators.daily_sums import Metric, compute_daily_sums, join_latest_rates
from kopeck.operators.joins import lookup_join
from kopeck.operators.ledger import COUNTER_ACCOUNT, DEBIT, OWN_ACCOUNT
from kopeck.operators.rates import convert_at_latest_rate

MaskLists = Mapping[str, Sequence[str]]


def collect_mask_lists(purpose_masks: DataFrame) -> dict[str, list[str]]:
    """Collect the manually maintained ``purpose_masks`` by list name, dropping duplicates and incomplete rows."""
    mask_lists: dict[str, list[str]] = {}
    for name, mask in sorted(
        set(purpose_masks.select("list_name", "mask_text").dropna().collect())
    ):
        mask_lists.setdefault(name, []).append(mask)
    return mask_lists


def count_mask_hits(operations: DataFrame, mask_lists: MaskLists) -> DataFrame:
    """Count the operations each mask matches (``hits``) and those it alone matches within its list (``sole_hits``).

    A mask with no ``hits`` is unused, and one with no ``sole_hits`` is redundant. Only purposes that match a list
    are tested against its individual masks.
    """
    purpose = F.col("comment_text")
    list_name = F.col("list_name")
    matched_lists = F.array(
        *[
            F.when(matches_any(purpose, masks), name)
            for name, masks in mask_lists.items()
        ]
    )
    positions = [
        matching_mask_positions(F.when(list_name == name, purpose), masks)
        for name, masks in mask_lists.items()
    ]
    hits = (
        operations.select("comment_text", F.explode(matched_lists).alias("list_name"))
        .dropna(subset="list_name")
        .select("list_name", F.concat(*positions).alias("matched"))
        .withColumn("mask_no", F.explode_outer("matched"))
        .groupBy("list_name", "mask_no")
        .agg(
            F.count("*").alias("hits"),
            F.count_if(F.size("matched") == 1).alias("sole_hits"),
        )
    )
    all_masks = operations.sparkSession.createDataFrame(
        [
            (name, mask_no, mask)
            for name, masks in mask_lists.items()
            for mask_no, mask in enumerate(masks, start=1)
        ],
        "list_name string, mask_no int, mask_text string",
    )
    return all_masks.join(hits, ["list_name", "mask_no"], "left").fillna(
        0, ["hits", "sole_hits"]
    )


def turnover_by_list(
    operations: DataFrame, rates: DataFrame, mask_lists: MaskLists
) -> DataFrame:
    """Compute operation counts and rouble totals per month and mask list; ``list_name`` is null if no list matches.

    An operation counts towards every list it matches. The ledger is pre-aggregated per combination of lists, so
    only that small result is exploded by list.
    """
    matched_lists = [
        F.when(matches_any(F.col("comment_text"), masks), name)
        for name, masks in mask_lists.items()
    ]
    return (
        convert_at_latest_rate(operations, rates)
        .withColumn("lists", F.array(*matched_lists).cast("array<string>"))
        .groupBy(month_start("date_op").alias("month_start"), "lists")
        .agg(F.count("*").alias("op_count"), F.sum("rub_amount").alias("rub_total"))
        .withColumn("list_name", F.explode_outer(F.array_compact("lists")))
        .groupBy("month_start", "list_name")
        .agg(
            F.sum("op_count").alias("op_count"),
            round_to_kopecks(F.sum("rub_total")).alias("rub_total"),
        )
    )


def word_coverage(
    operations: DataFrame, mask_lists: MaskLists, min_length: int = 3
) -> DataFrame:
    """For each word in the payment purposes, count operations, operations matching no list, and distinct payers.

    A word with many payers and low mask coverage is a candidate for a new mask.
    """
    purpose = F.col("comment_text")
    is_covered = matches_any(
        purpose, sorted({mask for masks in mask_lists.values() for mask in masks})
    )
    return (
        operations.dropna(subset="comment_text")
        .withColumn("covered", is_covered)
        .withColumn("word", F.explode(distinct_words(purpose, min_length)))
        .groupBy("word")
        .agg(
            F.count("*").alias("op_count"),
            F.count_if(~F.col("covered")).alias("uncovered_count"),
            F.count_distinct("account_db").alias("payer_count"),
        )
    )


def metrics_from_rules(
    bank: Bank, mask_lists: MaskLists, metric_rules: DataFrame
) -> DataFrame:
    """Compute the daily account metrics defined in ``metric_rules`` in one scan of the ledger.

    A rule specifies a ``side`` and optional filters: a counterparty account, its owner's client type, and mask lists
    to include and exclude. An unknown list is treated as empty. Unlike FLAmt, each operation is
    counted once per rule, even if account or client rows are duplicated.
    """
    rules = [rule for rule in metric_rules.collect() if rule.side in OWN_ACCOUNT]
    list_flags = _build_flag_column_names(
        "in_list",
        [name for rule in rules for name in (rule.include_list, rule.exclude_list)],
    )
    enriched_ops = join_latest_rates(bank.operations, bank.rates).withColumns(
        {
            flag: matches_any(F.col("comment_text"), mask_lists.get(name, ()))
            for name, flag in list_flags.items()
        }
    )
    type_flags = {
        side: _build_flag_column_names(
            f"{side}_counter_type",
            [rule.counter_type for rule in rules if rule.side == side],
        )
        for side in OWN_ACCOUNT
    }
    for side, flags in type_flags.items():
        if flags:
            owner_types = _build_owner_type_flags(bank, flags).withColumnRenamed(
                "account_id", COUNTER_ACCOUNT[side]
            )
            enriched_ops = lookup_join(
                enriched_ops,
                owner_types,
                COUNTER_ACCOUNT[side],
                source=bank.accounts,
                census=bank.operations,
            )

    # Explode each operation into one row per matching rule, then aggregate it as a debit of the rule-side account.
    account_cols = [
        F.when(
            _rule_condition(rule, list_flags, type_flags), F.col(OWN_ACCOUNT[rule.side])
        )
        for rule in rules
    ]
    matched_ops = (
        enriched_ops.select(
            "*",
            F.posexplode(F.array(*account_cols).cast("array<bigint>")).alias(
                "rule_no", "own_account"
            ),
        )
        .dropna(subset="own_account")
        .withColumn(OWN_ACCOUNT[DEBIT], F.col("own_account"))
    )
    metric_names = F.lit([rule.metric_name for rule in rules]).cast("array<string>")
    return compute_daily_sums(
        matched_ops, [Metric("metric_amt", DEBIT)], by=["rule_no"]
    ).select(
        metric_names[F.col("rule_no")].alias("metric_name"),
        F.col("account_id").alias("AccountId"),
        F.col("date_op").alias("CutoffDt"),
        "metric_amt",
    )


def _build_flag_column_names(
    prefix: str, values: Sequence[str | None]
) -> dict[str, str]:
    """Map each distinct non-null value to a safe column name, since the values are free text."""
    distinct_values = sorted({value for value in values if value is not None})
    return {value: f"{prefix}_{index}" for index, value in enumerate(distinct_values)}


def _build_owner_type_flags(bank: Bank, flags: Mapping[str, str]) -> DataFrame:
    """Build one flag per account and client type, true if any of the account's owners has a row of that type."""
    client_types = bank.clients.groupBy("client_id").agg(
        *[
            F.bool_or(F.col("client_type") == client_type).alias(flag)
            for client_type, flag in flags.items()
        ]
    )
    flagged_accounts = lookup_join(
        bank.accounts, client_types, "client_id", "inner", source=bank.clients
    )
    return flagged_accounts.groupBy("account_id").agg(
        *[F.bool_or(flag).alias(flag) for flag in flags.values()]
    )


def _rule_condition(
    rule: Row,
    list_flags: Mapping[str, str],
    type_flags: Mapping[str, Mapping[str, str]],
) -> Column:
    conditions = []
    if rule.counter_account is not None:
        conditions.append(F.col(COUNTER_ACCOUNT[rule.side]) == rule.counter_account)
    if rule.counter_type is not None:
        conditions.append(F.col(type_flags[rule.side][rule.counter_type]))
    if rule.include_list is not None:
        conditions.append(F.col(list_flags[rule.include_list]))
    if rule.exclude_list is not None:
        conditions.append(~F.col(list_flags[rule.exclude_list]))
    return all_of(conditions)
