"""Check per-word encoding against the reference tokenizer, and histogram statistics against per-document counts."""

from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kopeck.llm import tokenizing
from kopeck.llm.queries import TOKENIZER
from kopeck.llm.token_counts import (
    build_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from kopeck.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCS,
    corpus,
    doc,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_row_counts

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0 ́̌JΣİ1.'",
    "'s",
    "word",
    "<|endoftext|>",
]


@cache
def tokenizers(name):
    path = resolve_tokenizer_path(name)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def assert_token_ids_match(name, texts):
    encoder, reference_tokenizer = tokenizers(name)
    actual = [
        ids
        for batch in encoder.encode(pa.array(texts, pa.string()))
        for ids in batch.to_pylist()
    ]
    assert actual == [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=5,
    )
)
def test_encoder_matches_full_text_tokenization(name, by_word, texts):
    assert tokenizers(name)[0].by_word == by_word
    assert_token_ids_match(name, texts)


def test_encoder_handles_batching_and_word_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "_BYTES_PER_STEP", 500)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 10_000)
    assert_token_ids_match(
        TOKENIZER, [generate_text(seed, 5 * seed) for seed in range(60)]
    )


def test_tokenizer_path_requires_directory_argument_or_env_var(monkeypatch):
    monkeypatch.delenv(tokenizing.TOKENIZER_DIR_ENV_VAR)
    assert resolve_tokenizer_path("a.json", "models") == str(Path("models/a.json"))
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("a.json")


def test_histogram_totals_quantiles_and_truncation_are_exact(spark):
    rows = EDGE_CASE_DOCS + [
        doc(100 + n, generate_text(n % 50, 9 * (n % 50)))
        for n in range(100 - len(EDGE_CASE_DOCS))
    ]
    reference_tokenizer = tokenizers(TOKENIZER)[1]
    lengths = sorted(
        len(reference_tokenizer.encode(row[1] or "", add_special_tokens=False).ids)
        for row in rows
    )
    histogram_df = build_length_histogram(
        with_colliding_columns(corpus(spark, rows)), resolve_tokenizer_path(TOKENIZER)
    )

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(n):
        tail_lengths = [length for length in lengths if length >= n]
        cumulative_share = sum(length <= n for length in lengths) / 100
        return (
            n,
            lengths.count(n),
            len(tail_lengths),
            sum(tail_lengths),
            cumulative_share,
            count_retained_tokens(n),
            100,
            sum(lengths),
        )

    assert collect_row_counts(histogram_df) == Counter(
        map(build_expected_row, set(lengths))
    )
    limits = [0, 1, lengths[50], 700, 4096, 10**9]
    percentiles = [0, 7, 50, 99, 100]
    assert collect_row_counts(
        compute_truncation_totals(histogram_df, limits)
    ) == Counter(
        (
            limit,
            count_retained_tokens(limit),
            sum(lengths) - count_retained_tokens(limit),
            sum(length > limit for length in lengths),
        )
        for limit in limits
    )
    assert collect_row_counts(
        compute_length_quantiles(
            histogram_df, [percentile / 100 for percentile in percentiles]
        )
    ) == Counter(
        (percentile / 100, lengths[max(percentile - 1, 0)])
        for percentile in percentiles
    )
