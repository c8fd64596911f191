"""Tests for language identification: word scoring, n-gram backoff for unknown words and held-out accuracy."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
import regex

from kopeck.llm import queries
from kopeck.llm.corpus import read_documents
from kopeck.llm.language_id import identify_languages, train_language_model
from tests.llm.support import (
    EDGE_CASE_DOCS,
    corpus,
    doc,
    make_edge_case_corpus,
    generate_text,
    words,
)
from tests.support import collect_row_counts

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ra"),
    "bb": ("ka", "lo", "sü", "te"),
    "cc": ("жи", "ра", "mi", "𐐨"),
}


def features(word, size):
    padded = f" {word} "
    return (
        [padded[start : start + size] for start in range(len(padded) - size + 1)]
        if size
        else [word]
    )


def tokenize_words(text):
    return regex.findall(r"\p{L}+", text.lower())


def reference_predictions(train_rows, texts, min_share):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in train_rows:
        for size in range(6):
            counts[lang, size].update(
                feature
                for word in tokenize_words(text)
                for feature in features(word, size)
            )
    frequencies = {
        key: {
            feature: n / counter.total()
            for feature, n in counter.items()
            if n / counter.total() >= min_share
        }
        for key, counter in counts.items()
    }

    def score_word(word, lang):
        for size in (0, 5, 4, 3, 2, 1):
            in_vocab = [
                f
                for f in features(word, size)
                if f != " "
                and any(f in frequencies[candidate, size] for candidate in SYLLABLES)
            ]
            if in_vocab:
                return sum(
                    math.log(frequencies[lang, size].get(f, min_share / 10))
                    for f in in_vocab
                ) / len(in_vocab)
        return 0

    for text in texts:
        scores = {
            lang: sum(score_word(word, lang) for word in tokenize_words(text))
            for lang in SYLLABLES
        }
        best_lang = max(scores, key=scores.get)
        yield best_lang, pytest.approx(
            1 / sum(math.exp(score - scores[best_lang]) for score in scores.values()),
            abs=1e-4,
        )


def test_predictions_and_scores_match_brute_force(spark):
    word_counts = {"aa": 300, "bb": 200, "cc": 100}
    train_rows = [
        doc(n, generate_text(n, word_counts[lang], syllables), lang)
        for n, (lang, syllables) in enumerate(SYLLABLES.items())
    ]
    texts = [
        "kalo",
        "LOKA, kaka!",
        "kalokalokalo",
        "xxsüxx",
        "ж",
        "q𐐨",
        "qqq",
        "mi2ra",
        "te kami",
        "lolo kalo",
    ]
    texts += [generate_text(n, 2, ("ka", "lo", "mi", "te", "zz")) for n in range(40)]
    model = train_language_model(
        corpus(spark, [*train_rows, doc(9, "qqq", lang=None)]), min_share=0.008
    )
    predictions = identify_languages(
        corpus(spark, [doc(n, text, "cc") for n, text in enumerate(texts)]), model
    )
    assert [row[1:] for row in sorted(predictions.collect())] == list(
        reference_predictions(train_rows, texts, 0.008)
    )
    assert all(len(vocab) <= 3 / 0.008 for vocab in model.features.values())


def test_model_stays_sparse_with_many_languages(spark):
    alphabets = [
        [chr(0x4E00 + 4 * n + offset) for offset in range(4)] for n in range(120)
    ]
    model = train_language_model(
        corpus(
            spark,
            [
                doc(n, generate_text(n, 30, alphabet), f"l{n}")
                for n, alphabet in enumerate(alphabets)
            ],
        )
    )
    assert all(
        len(model.scores[kind].flatten()) <= len(vocab) + 120
        for kind, vocab in model.features.items()
    )
    unseen_docs = corpus(
        spark, [doc(n, "".join(alphabet) * 2) for n, alphabet in enumerate(alphabets)]
    )
    predictions = identify_languages(unseen_docs, model)
    assert collect_row_counts(predictions, "doc_id", "lang_pred") == Counter(
        (n, f"l{n}") for n in range(120)
    )


def test_handles_edge_case_rows_and_texts_without_letters(spark):
    non_alphabetic_docs = corpus(spark, [doc(20, "12 + 3 = 15 😀"), doc(21, "́")])
    docs = make_edge_case_corpus(spark).unionByName(
        non_alphabetic_docs, allowMissingColumns=True
    )
    expected = [
        (row[0], "en", 1.0) if words(row[1]) else (row[0], "und", 0.0)
        for row in EDGE_CASE_DOCS
    ]
    predictions = identify_languages(docs, train_language_model(docs))
    assert collect_row_counts(predictions) == Counter(
        [*expected, (20, "und", 0.0), (21, "und", 0.0)]
    )


def test_model_without_labelled_examples_predicts_undetermined(spark):
    docs = corpus(spark, [doc(1, "words", lang=None)])
    assert collect_row_counts(
        identify_languages(docs, train_language_model(docs))
    ) == Counter([(1, "und", 0.0)])


def test_accuracy_on_held_out_sample_documents(spark, small_dir):
    rows = (
        queries.predicted_languages(spark, small_dir)
        .join(read_documents(spark, small_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 200


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        doc(n, "same words", "xx" if zlib.crc32(str(n).encode()) % 4 == 2 else "yy")
        for n in range(40)
    ]
    rows = [
        doc(n, "secret" if lang == "xx" else text, lang) for n, text, lang, *_ in rows
    ]
    corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert set(
        collect_row_counts(
            queries.predicted_languages(spark, str(tmp_path)), "lang_pred"
        )
    ) == {("yy",)}
