"""Anomaly scoring of operations against each payer's history.

The anomaly score is the sum of three components. Each is on a natural log-likelihood scale, where 0 means typical.

* ``amount_score``: how far the log rouble amount deviates from the payer's other operations. Zero amounts have no
  logarithm and score 0: they are left to the data quality checks and would otherwise top the review queue.
* ``payee_score``: how much rarer this payee is for the payer than the payee of its average operation.
* ``purpose_score``: the same measure for the payment purpose's ``key_word``, its least frequent word across the
  ledger. That word tends to identify what is paid for, while the rest is boilerplate about invoices and VAT.

Per-payer baselines stop accounts that routinely pay new payees from flooding the review queue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.functions.money import or_zero
from kopeck.functions.text import distinct_words
from kopeck.operators.joins import lookup_join
from kopeck.operators.rows import first_row_per_group
from kopeck.scratch import Store, stage, workspace
from kopeck.sources.schemas import POSTING_COLUMNS

_PAYER_COLUMN = "account_db"
_SCORE_COLUMNS = ("amount_score", "payee_score", "purpose_score")

# Prior variance of a payer's log amounts, and its weight as a number of pseudo-observations.
_PRIOR_VARIANCE, _PRIOR_OPERATIONS = 1.0, 3
_DEGREES_OF_FREEDOM = 8


def score_operations(converted_operations: DataFrame) -> DataFrame:
    """Return every operation with its three component scores and ``anomaly_score``. Requires ``rub_amount``.

    The input is materialized once and scored on a narrow projection; a final join attaches the scores to the full
    rows and their text columns. Payer history is aggregated and joined back rather than computed over a window. A
    score is 0 when there is no baseline to compare with, e.g. for a null payer.
    """
    # Use hashes as join keys so that a null payee or purpose matches like any other value.
    operations = stage(
        converted_operations.select(
            *POSTING_COLUMNS,
            F.col("rub_amount").cast("double"),
            F.monotonically_increasing_id().alias("row_id"),
            F.xxhash64(_normalised_purpose()).alias("wording"),
        ),
        "operations",
    )
    with workspace(converted_operations.sparkSession, "anomalies") as materialize:
        scores = stage(_compute_scores(operations, materialize), "scores")
    scored = lookup_join(operations, scores, "row_id", "inner")
    return scored.select(
        *POSTING_COLUMNS, "rub_amount", "key_word", *_SCORE_COLUMNS
    ).withColumn("anomaly_score", sum(map(F.col, _SCORE_COLUMNS)))


def _compute_scores(operations: DataFrame, materialize: Store) -> DataFrame:
    history = materialize(
        lookup_join(
            operations,
            _extract_keywords(operations, materialize),
            "wording",
            census=operations,
        ).select(
            "row_id",
            _PAYER_COLUMN,
            "key_word",
            F.xxhash64("account_cr").alias("payee"),
            F.xxhash64("key_word").alias("purpose"),
            F.log(F.abs("rub_amount")).alias("size"),
        )
    )
    payer_stats = history.groupBy(_PAYER_COLUMN).agg(
        F.count("size").alias("sizes"),
        F.sum("size").alias("size_sum"),
        F.sum(F.pow("size", 2)).alias("squares"),
    )
    payee_counts, purpose_counts = (
        materialize(_uses(history, feature)) for feature in ("payee", "purpose")
    )
    payer_stats = payer_stats.join(
        _compute_mean_log_frequency(payee_counts, "payee"), _PAYER_COLUMN
    ).join(_compute_mean_log_frequency(purpose_counts, "purpose"), _PAYER_COLUMN)
    # Join the payer statistics to the payee counts first to avoid another shuffle of all rows.
    payees_with_stats = lookup_join(
        payee_counts,
        payer_stats,
        _PAYER_COLUMN,
        source=payee_counts,
        census=payee_counts,
    )
    enriched = lookup_join(
        history, purpose_counts, [_PAYER_COLUMN, "purpose"], census=history
    )
    enriched = lookup_join(
        enriched,
        payees_with_stats,
        [_PAYER_COLUMN, "payee"],
        source=payee_counts,
        census=history,
    )
    rarity_scores = [
        F.col(f"usual_{feature}") - F.log(f"{feature}_uses")
        for feature in ("payee", "purpose")
    ]
    scores = [
        F.greatest(score, F.lit(0.0)).alias(name)
        for name, score in zip(_SCORE_COLUMNS, [_amount_score(), *rarity_scores])
    ]
    return enriched.select("row_id", "key_word", *scores)


def _normalised_purpose() -> Column:
    """Replace numbers in the payment purpose with spaces, leaving far fewer distinct texts to tokenize."""
    return F.regexp_replace("comment_text", "[0-9]+", " ")


def _extract_keywords(operations: DataFrame, materialize: Store) -> DataFrame:
    purpose_counts = operations.groupBy(_normalised_purpose().alias("text")).count()
    words = F.explode(distinct_words(F.col("text"), min_length=3)).alias("key_word")
    purpose_words = materialize(
        purpose_counts.select(F.xxhash64("text").alias("wording"), "count", words)
    )
    frequencies = purpose_words.groupBy("key_word").agg(
        F.sum("count").alias("frequency")
    )
    rarest_words = first_row_per_group(
        lookup_join(purpose_words, frequencies, "key_word", census=purpose_words),
        ["wording"],
        ["frequency", "key_word"],
    )
    return materialize(rarest_words.select("wording", "key_word"))


def _uses(history: DataFrame, feature: str) -> DataFrame:
    return history.groupBy(_PAYER_COLUMN, feature).agg(
        F.count("*").alias(f"{feature}_uses")
    )


def _compute_mean_log_frequency(value_counts: DataFrame, feature: str) -> DataFrame:
    """Average, over each payer's operations, the log of how often the payer uses the operation's ``feature`` value."""
    count = F.col(f"{feature}_uses")
    return value_counts.groupBy(_PAYER_COLUMN).agg(
        (F.sum(count * F.log(count)) / F.sum(count)).alias(f"usual_{feature}")
    )


def _amount_score() -> Column:
    """Score the log amount under Student's t-distribution, whose heavy tails stop an extreme amount from dominating.

    Uses the leave-one-out mean and variance so that an outlier cannot mask itself.
    """
    log_amount = F.col("size")
    n_others = F.col("sizes") - 1
    mean = F.try_divide(F.col("size_sum") - log_amount, n_others)
    sum_squared_deviations = F.greatest(
        F.col("squares") - log_amount * log_amount - n_others * mean * mean, F.lit(0.0)
    )
    variance = (sum_squared_deviations + _PRIOR_OPERATIONS * _PRIOR_VARIANCE) / (
        n_others - 1 + _PRIOR_OPERATIONS
    )
    t_squared = (
        (log_amount - mean) ** 2 / variance * F.try_divide(n_others, n_others + 1)
    )
    return or_zero(
        (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(t_squared / _DEGREES_OF_FREEDOM)
    )
