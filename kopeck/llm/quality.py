"""Document quality filters with adaptive thresholds per language and source.

Text statistics differ between, say, German prose and source code, so each document is compared with its own
(language, source) group. Statistics are computed once per text. Quantile sketches then give each group's median and
spread, which are joined back to the documents. Everything runs as native Spark expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.functions.columns import concat_matching_labels
from kopeck.llm.corpus import (
    WORD_CHARACTER,
    doc_id,
    null_safe_key,
    text_or_empty,
    extract_words,
)
from kopeck.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from kopeck.operators.joins import lookup_join
from kopeck.operators.rows import first_row_per_group
from kopeck.scratch import stage, workspace

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 5
_POSITION_BITS = 31


class _Signal(NamedTuple):
    """A ratio of two counts. ``least_spread`` floors the spread so low-variance groups tolerate small deviations."""

    part: str
    whole: str
    least_spread: float
    low_is_bad: bool = False


_SIGNALS = {
    "word_length": _Signal("word_chars", "n_words", 0.3, low_is_bad=True),
    "symbols": _Signal("n_symbols", "word_chars", 0.005),
    "capitals": _Signal("n_capitals", "word_chars", 0.02),
    "doubled_words": _Signal("n_doubled", "n_words", 0.015),
    "duplicate_lines": _Signal("n_dup_lines", "n_lines", 0.1),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    ``min_words`` and ``max_repeat_percent`` define the base rules, which apply to every group. ``spreads`` is the
    maximum deviation of a signal from its group median, in multiples of the spread. A (language, source) group with
    fewer than ``min_group_docs`` documents falls back to the merged sketches of its language, or of the whole corpus
    if the language is also too small.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    spreads: float = 4.0
    min_group_docs: int = 100


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, :data:`COUNT_COLUMNS`, ``base_failed``, ``kept`` and rejection ``reasons`` for each row.

    ``word_chars`` counts code points in words, ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_dup_lines``
    counts lines that contain a word and duplicate an earlier line, and ``n_repeat_words`` counts words covered by
    5-grams that occur more than once.

    Null or empty texts have no words and fail the base rules. Texts are never truncated. A null ``lang`` or
    ``source`` is grouped like any other value, and null ids are passed through. Duplicate rows are counted and
    evaluated individually. A signal equal to its threshold passes. Empty input returns no rows, and extra columns
    are ignored.
    """
    return _apply_quality_rules(docs, F.struct(doc_id()), rules).select(
        "row.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "reasons"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    return (
        _apply_quality_rules(docs, F.struct("*"), rules).where("kept").select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame, row: Column, rules: QualityRules
) -> DataFrame:
    text_stats = stage(_compute_text_stats(docs, row), "quality")
    joined = lookup_join(
        text_stats,
        _compute_group_quartiles(text_stats, rules),
        "group",
        census=text_stats,
    )
    # Ratios are noisy for short texts, so widen the thresholds for documents below the median length.
    length_factor = F.greatest(
        F.lit(1.0), F.sqrt(F.try_divide("n_words_median", "n_words"))
    )
    base_failures = {
        "too_short": F.col("n_words") < rules.min_words,
        "repetition": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * F.col("n_words"),
    }
    adaptive_failures = {
        name: _deviation(name) > rules.spreads * length_factor for name in _SIGNALS
    }
    reasons = concat_matching_labels(base_failures | adaptive_failures)
    return joined.withColumns(
        {
            "base_failed": base_failures["too_short"] | base_failures["repetition"],
            "kept": reasons == "",
            "reasons": reasons,
        }
    )


def _deviation(name: str) -> Column:
    """Return a signal's deviation from its group median in multiples of the spread. Higher is worse."""
    signal = _SIGNALS[name]
    q1, median, q3 = (
        F.col(f"{name}_{quartile}") for quartile in ("low", "median", "high")
    )
    # Low-quality documents skew only one side of the distribution, so estimate the spread from the narrower side.
    spread = F.greatest(
        2 * F.least(median - q1, q3 - median), F.lit(signal.least_spread)
    )
    deviation = F.try_divide(signal.part, signal.whole) - median
    return (F.abs(deviation) if signal.low_is_bad else deviation) / spread


def _compute_group_quartiles(text_stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute signal and ``n_words`` quartiles per group, using the narrowest scope with enough documents."""
    metrics = {
        name: F.try_divide(signal.part, signal.whole)
        for name, signal in _SIGNALS.items()
    }
    metrics["n_words"] = F.col("n_words").cast("double")
    unpivoted = text_stats.where("n_words > 0").unpivot(
        ["language", "group"],
        [metric.alias(name) for name, metric in metrics.items()],
        "signal",
        "value",
    )
    scopes = F.posexplode(F.array("group", "language", F.lit("corpus"))).alias(
        "breadth", "scope"
    )
    probabilities = {"low": 0.25, "median": 0.5, "high": 0.75}
    with workspace(text_stats.sparkSession, "sketches") as materialize:
        scoped_sketches = materialize(
            build_sketches(unpivoted, ["language", "group", "signal"], "value")
        ).select("*", scopes)
        quartiles = materialize(
            estimate_quantiles(
                merge_sketches(scoped_sketches, ["scope", "signal"]),
                ["scope", "signal"],
                probabilities,
            )
            .groupBy("scope", "n")
            .pivot("signal", list(metrics))
            .agg(*[F.first(quartile).alias(quartile) for quartile in probabilities])
        )
        candidates = lookup_join(
            scoped_sketches.select("group", "breadth", "scope").distinct(),
            quartiles,
            "scope",
            "inner",
        )
        eligible = candidates.where(
            (F.col("n") >= rules.min_group_docs) | (F.col("scope") == "corpus")
        )
        return stage(
            first_row_per_group(eligible, ["group"], ["breadth"]).drop(
                "scope", "breadth", "n"
            ),
            "norms",
        )


def _compute_text_stats(docs: DataFrame, row: Column) -> DataFrame:
    """Return ``row``, the language and group keys, and the text statistics for each document."""
    text = F.col("text")
    tokenized = docs.select(
        row.alias("row"),
        null_safe_key("lang").alias("language"),
        null_safe_key("lang", "source").alias("group"),
        text_or_empty().alias("text"),
    ).withColumns(
        {
            "words": extract_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_doubled": F.size(
            F.filter("words", lambda word, i: word == F.get("words", i - 1))
        ),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeat_starts")),
    }
    return _add_repeat_starts(tokenized).select(
        "row",
        "language",
        "group",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


def _add_repeat_starts(rows: DataFrame) -> DataFrame:
    """Add ``repeat_starts``, the sorted start positions of the n-grams in ``words`` that occur more than once.

    Each n-gram is packed into one integer, with its hash in the high bits and its position in the low bits, because
    integers sort much faster than strings. Only n-grams with matching hashes are compared as text, so a hash
    collision costs an extra comparison but never changes the count.

    Each step gets its own column because an expression inside a lambda would be re-evaluated for every element.
    """
    words, hashes = F.col("words"), F.col("hashes")
    ngram_count = F.greatest(F.size(hashes) - _WINDOW_WORDS + 1, F.lit(0))
    ngrams = F.arrays_zip(
        *[F.slice(hashes, offset + 1, ngram_count) for offset in range(_WINDOW_WORDS)]
    )

    def pack_key(ngram: Column, start: Column) -> Column:
        return F.shiftleft(_window_hash(ngram), _POSITION_BITS).bitwiseOR(
            start.cast("long")
        )

    def key_to_ngram(key: Column) -> Column:
        start = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, _WINDOW_WORDS)).alias("text"),
            start.alias("start"),
        )

    candidate_keys = _adjacent_duplicates(
        F.col("keys"), lambda key: F.shiftright(key, _POSITION_BITS)
    )
    return (
        rows.withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn("keys", F.sort_array(F.transform(ngrams, pack_key)))
        .withColumn("suspects", F.sort_array(F.transform(candidate_keys, key_to_ngram)))
        .withColumn(
            "repeat_starts",
            F.sort_array(
                _adjacent_duplicates(F.col("suspects"), lambda ngram: ngram["text"])[
                    "start"
                ]
            ),
        )
    )


def _window_hash(ngram: Column) -> Column:
    """Hash an n-gram to find candidate duplicates. The choice of hash function does not affect the final result."""
    return F.xxhash64(ngram)


def _adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same ``key`` as an adjacent element."""

    def is_duplicate(item: Column, i: Column) -> Column:
        return (key(item) == key(F.get(sorted_array, i - 1))) | (
            key(item) == key(F.get(sorted_array, i + 1))
        )

    return F.filter(sorted_array, is_duplicate)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted positions ``starts``, or 0 if ``starts`` is null."""
    non_overlapping_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS)),
    )
    return F.coalesce(
        F.aggregate(non_overlapping_counts, F.lit(0), lambda acc, x: acc + x), F.lit(0)
    )
