"""Check that quality counts are exact and thresholds adapt to each language and source."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kopeck.llm import quality, queries
from kopeck.llm.quality import (
    COUNT_COLUMNS,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)
from kopeck.llm.quantile_sketch import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    corpus,
    doc,
    make_edge_case_corpus,
    check_and_strip_extra_columns,
    generate_text,
    with_colliding_columns,
    words,
)
from tests.support import collect_row_counts


def reference_quality_stats(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(doc_words[i : i + 5]) for i in range(len(doc_words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(doc_words) < 10 or 100 * repeated_word_count > 20 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_counts_and_base_rule_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A ", "\n", "\r\n", "\t", "#", "é😀", " ", "<a> "]
    rows = EDGE_CASE_DOCS + [
        doc(100 + n, "".join(rng.choices(fragments, k=rng.randint(0, 70))))
        for n in range(300)
    ]
    boundary_text = "a b c d e " + generate_text(1, 40) + " a b c d e"
    rows += [
        doc(500, boundary_text),
        doc(501, boundary_text.replace(" " + words(boundary_text)[7], "", 1)),
    ]
    quality_df = evaluate_quality(with_colliding_columns(corpus(spark, rows)))
    assert collect_row_counts(
        quality_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == Counter((row[0], *reference_quality_stats(row[1])) for row in rows)
    assert collect_row_counts(
        quality_df.where("doc_id IN (500, 501) AND base_failed"), "doc_id"
    ) == Counter([(501,)])
    assert quality_df.where("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_ngram_hash_collisions_do_not_affect_counts(spark, monkeypatch):
    monkeypatch.setattr(quality, "_window_hash", lambda ngram: F.xxhash64(ngram) % 2)
    rng = random.Random(2)
    rows = [doc(n, " ".join(rng.choices("abc", k=n))) for n in range(80)]
    quality_df = evaluate_quality(corpus(spark, rows))
    assert collect_row_counts(
        quality_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == Counter((row[0], *reference_quality_stats(row[1])) for row in rows)


def test_million_word_document_is_evaluated_without_truncation(spark):
    quality_df = evaluate_quality(
        corpus(
            spark, [doc(1, generate_text(1, 996_000) + "\n" + generate_text(1, 3996))]
        )
    )
    assert collect_row_counts(
        quality_df, "n_words", "n_dup_lines", "n_repeat_words"
    ) == Counter([(999_996, 333, 7992)])


def test_thresholds_apply_per_language_and_source(spark, without_broadcasts):
    def generate_code(seed):
        return generate_text(seed, 120).replace(" ", " && ", 40)

    def generate_compound_words(seed):
        return generate_text(
            seed,
            120,
            ("schaft", "lichk", "brauch", "strom", "pflicht", "zwerg", "kranz"),
        )

    rows = [doc(n, generate_text(n, 120)) for n in range(60)]
    rows += [doc(100 + n, generate_code(n), source="code") for n in range(25)]
    rows += [doc(200 + n, generate_compound_words(n), lang="de") for n in range(25)]
    rows += [doc(300 + n, generate_code(n), lang=None, source=None) for n in range(20)]
    rows += [
        doc(400, generate_compound_words(90), "de", "rare"),
        doc(401, generate_text(91, 120), "xx", "rare"),
    ]
    outliers = {
        doc(-1, generate_code(92)): "symbols",
        doc(-2, generate_compound_words(93)): "word_length",
        doc(-3, generate_text(94, 120).upper()): "capitals",
        doc(
            -4, " ".join(f"{word} {word}" for word in words(generate_text(95, 60)))
        ): "doubled_words",
        doc(-5, "\nkalomi\n".join(words(generate_text(96, 60)))): "duplicate_lines",
        doc(-6, generate_text(97, 120), "de", "rare"): "word_length",
        doc(-7, generate_compound_words(98), "xx", "rare"): "word_length",
    }
    quality_df = evaluate_quality(
        corpus(spark, [*rows, *outliers]), QualityRules(min_group_docs=20)
    )
    rejection_reasons = dict(
        quality_df.where("NOT kept").select("doc_id", "reasons").collect()
    )
    assert rejection_reasons == {row[0]: reason for row, reason in outliers.items()}


def test_quality_rules_agree_with_sample_corpus_labels(spark, small_dir):
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    labelled_df = queries.quality_verdicts(spark, small_dir).join(labels_df, "doc_id")
    pass_rates = dict(
        labelled_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_filter_preserves_all_columns_and_duplicate_rows(spark):
    filtered_rows = check_and_strip_extra_columns(
        filter_by_quality(make_edge_case_corpus(spark)).collect()
    )
    assert Counter(filtered_rows) == Counter(
        row for row in EDGE_CASE_DOCS if len(words(row[1])) >= 10
    )


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    rng = random.Random(1)
    values = [0.0] * 300 + [math.exp(rng.uniform(-9, 9)) for _ in range(1700)]
    df = spark.createDataFrame(
        [(i % 5, value) for i, value in enumerate([*values, None])],
        "part int, v double",
    )
    quantiles = {"a": 0.1, "b": 0.25, "c": 0.5, "d": 1.0}
    estimates = estimate_quantiles(
        merge_sketches(build_sketches(df, ["part"], "v"), []), [], quantiles
    ).first()
    assert estimates.n == len(values)
    for name, quantile in quantiles.items():
        assert estimates[name] == pytest.approx(
            sorted(values)[math.ceil(quantile * 2000) - 1], rel=RELATIVE_ERROR * 1.001
        )
