"""Queries on payment purposes and the mask lists used to classify them."""

from pyspark.sql import DataFrame, SparkSession

from kopeck.functions.mask_lists import CAR_MASKS, FOOD_MASKS
from kopeck.functions.money import cast_totals_to_double
from kopeck.operators import purposes
from kopeck.sources.tables import read_bank, read_ledger, read_rates, read_table


def mask_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the operations matching each built-in car and food mask, in total and exclusively within its list."""
    return purposes.count_mask_hits(
        read_ledger(spark, data_dir), {"cars": CAR_MASKS, "food": FOOD_MASKS}
    )


def purpose_list_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly counts and rouble turnover per analyst-defined mask list and for unmatched operations."""
    ledger_df = read_ledger(spark, data_dir)
    rates_df = read_rates(spark, data_dir)
    return cast_totals_to_double(
        purposes.turnover_by_list(
            ledger_df, rates_df, _read_mask_lists(spark, data_dir)
        )
    )


def purpose_word_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words in payment purposes and how often each goes unmatched by the analyst-defined mask lists."""
    return purposes.word_coverage(
        read_ledger(spark, data_dir), _read_mask_lists(spark, data_dir)
    )


def configured_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily account metrics that analysts have defined in the ``metric_rules`` table."""
    bank = read_bank(spark, data_dir)
    rules_df = read_table(spark, data_dir, "metric_rules")
    return cast_totals_to_double(
        purposes.metrics_from_rules(bank, _read_mask_lists(spark, data_dir), rules_df)
    )


def _read_mask_lists(spark: SparkSession, data_dir: str) -> purposes.MaskLists:
    return purposes.collect_mask_lists(read_table(spark, data_dir, "purpose_masks"))
