"""Word-based language identification with character n-gram backoff (Jauhiainen et al., "HeLI", 2016).

In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary words are scored by the mean
log frequency of their longest known n-grams, from five characters down to one. Words are lowercased sequences of
letters. Training is a Spark aggregation over the full training set; prediction needs no shuffle.
"""

import math
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.llm.batches import lengths_to_offsets, slices, split_words, sum_segments
from kopeck.llm.corpus import doc_id, text_or_empty
from kopeck.operators.joins import lookup_join
from kopeck.scratch import workspace

UNDETERMINED = "und"
MIN_SHARE = 1e-6

_WHOLE_WORD = 0
_GRAM_SIZES = (5, 4, 3, 2, 1)
_BYTES_PER_STEP = 8 << 20
# Scoring holds one value per word and language in memory, so these cap text bytes times languages for each chunk.
_CELLS_PER_STEP = 32 << 20
_CELLS_PER_BACKOFF = 1 << 20


class LanguageModel(NamedTuple):
    """Sparse per-language log frequencies of words and character n-grams.

    ``features[n]`` is the n-gram vocabulary (whole words for ``n = 0``), and ``scores[n]`` holds its log frequencies.
    A feature has a ``score`` only for each ``language`` whose vocabulary contains it, so each language adds only its
    own entries; in all other languages the score defaults to ``unseen``. ``language`` is an index into ``languages``,
    which is sorted by amount of training text, descending.
    """

    languages: list[str]
    features: dict[int, pa.Array]
    scores: dict[int, pa.LargeListArray]
    unseen: float


def train_language_model(
    docs: DataFrame, min_share: float = MIN_SHARE
) -> LanguageModel:
    """Train a model by counting the words and n-grams in ``text`` per ``lang``. Rows missing either are ignored.

    Each language keeps the features with a relative frequency of at least ``min_share`` within their kind, which caps
    each kind at ``1 / min_share`` features regardless of corpus size. Rarer words fall back to n-grams. A feature found
    only in other languages is given a frequency of ``min_share / 10``. Duplicate rows are each counted.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    labelled = docs.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    padded = F.concat(F.lit(" "), "feature", F.lit(" "))
    ngrams = F.concat(
        *[
            F.regexp_extract_all(padded, F.lit(f"(?=(.{{{size}}}))."))
            for size in _GRAM_SIZES
        ]
    )
    with workspace(docs.sparkSession, "languages") as store:
        partial_counts = labelled.mapInArrow(
            _count_words, "lang string, feature string, n long"
        )
        word_counts = store(
            partial_counts.groupBy("lang", "feature").agg(
                F.sum("n").alias("n"), F.lit(_WHOLE_WORD).alias("kind")
            )
        )
        ngram_counts = (
            word_counts.withColumn("feature", F.explode(ngrams))
            .groupBy("lang", "feature")
            .agg(F.sum("n").alias("n"))
        )
        counts = word_counts.unionByName(
            store(ngram_counts.withColumn("kind", F.length("feature")))
        )
        totals = store(counts.groupBy("lang", "kind").agg(F.sum("n").alias("total")))
        shares = lookup_join(counts, totals, ["lang", "kind"], "inner").withColumn(
            "share", F.col("n") / F.col("total")
        )
        frequent_features = (
            shares.where(F.col("share") >= min_share)
            .select("kind", "feature", "lang", "share")
            .toArrow()
        )
        languages_by_size = totals.where(F.col("kind") == _WHOLE_WORD).orderBy(
            F.desc("total"), "lang"
        )
        return _model(
            [row.lang for row in languages_by_size.collect()],
            frequent_features,
            math.log(min_share / 10),
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language (``lang_pred``) and its probability (``score``).

    Predictions use the full text and no other columns. Null text, text without letters, or a model without languages
    produces ``und`` with a score of 0. Ties go to the language with more training text. Null ids are passed through,
    duplicate rows get the same prediction, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(LanguageModel(*broadcast_model.value))
        for texts in batches:
            yield pa.concat_arrays(
                [
                    scorer.verdicts(chunk)
                    for chunk in scorer.steps(texts, _CELLS_PER_STEP)
                ]
            )

    return docs.select(doc_id(), identify(text_or_empty()).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _extract_letter_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words in whitespace-delimited ``tokens`` and the word count of each token."""
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    is_word = pc.match_substring_regex(parts.flatten(), r"\pL")
    parent_indices = parts.value_parent_indices().filter(is_word).to_numpy()
    return parts.flatten().filter(is_word), np.bincount(
        parent_indices, minlength=len(tokens)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in slices(
                batch["text"].filter(pc.equal(batch["lang"], lang)), _BYTES_PER_STEP
            ):
                tokens, token_ids, _ = split_words(texts)
                words, words_per_token = _extract_letter_words(tokens)
                counts = np.repeat(
                    np.bincount(token_ids, minlength=len(tokens)), words_per_token
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(words)), "feature": words, "n": counts}
                )
    # Release unused memory so that this worker does not hold it while idle and starve the prediction workers.
    pa.default_memory_pool().release_unused()


def _model(
    languages: list[str], frequent_features: pa.Table, unseen_score: float
) -> LanguageModel:
    features, scores = {}, {}
    for kind in (_WHOLE_WORD, *_GRAM_SIZES):
        kind_features = frequent_features.filter(
            pc.equal(frequent_features["kind"], kind)
        )
        encoded = kind_features["feature"].combine_chunks().dictionary_encode()
        language_ids = pc.index_in(
            kind_features["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        log_freqs = np.log(kind_features["share"].to_numpy()).astype(np.float32)
        feature_ids = encoded.indices.to_numpy()
        entries = pa.StructArray.from_arrays(
            [language_ids, log_freqs], ["language", "score"]
        ).take(np.argsort(feature_ids))
        features[kind] = encoded.dictionary
        scores[kind] = pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.bincount(feature_ids)), entries
        )
    return LanguageModel(languages, features, scores, unseen_score)


class _Scorer:
    """Applies a model to Arrow arrays, scoring each distinct word of an array once."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._gram_rows = {
            size: {ngram: i for i, ngram in enumerate(model.features[size].to_pylist())}
            for size in _GRAM_SIZES
        }

    def steps(self, texts: pa.Array, max_cells: int) -> Iterator[pa.Array]:
        """Split ``texts`` into chunks whose size decreases as the number of languages grows."""
        return slices(
            texts,
            min(
                math.ceil(max_cells / max(len(self._model.languages), 1)),
                _BYTES_PER_STEP,
            ),
        )

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        labels = pa.array([*self._model.languages, UNDETERMINED])
        label_ids = np.full(len(texts), len(labels) - 1)
        probabilities = np.zeros(len(texts))
        if self._model.languages:
            tokens, token_ids, offsets = split_words(texts)
            words, words_per_token = _extract_letter_words(tokens)
            token_scores = sum_segments(
                self._word_scores(words), lengths_to_offsets(words_per_token)
            )
            totals = np.stack(
                [
                    sum_segments(lang_scores[token_ids], offsets)
                    for lang_scores in token_scores.T
                ],
                axis=1,
            )
            has_words = sum_segments(words_per_token[token_ids], offsets) > 0
            label_ids[has_words] = totals[has_words].argmax(axis=1)
            probabilities[has_words] = 1 / np.exp(
                totals - totals.max(axis=1, keepdims=True)
            )[has_words].sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), pa.array(probabilities)], ["lang_pred", "score"]
        )

    def _feature_scores(self, kind: int, feature_ids: np.ndarray) -> np.ndarray:
        """Return a dense feature-by-language score matrix for the in-vocabulary ``feature_ids``."""
        scores = np.full(
            (len(feature_ids), len(self._model.languages)), self._model.unseen
        )
        entries = self._model.scores[kind].take(feature_ids)
        language_ids, log_freqs = (
            field.to_numpy() for field in entries.flatten().flatten()
        )
        scores[entries.value_parent_indices().to_numpy(), language_ids] = log_freqs
        return scores

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        encoded = words.dictionary_encode()
        feature_ids = (
            pc.index_in(encoded.dictionary, self._model.features[_WHOLE_WORD])
            .fill_null(-1)
            .to_numpy()
        )
        scores = np.empty((len(feature_ids), len(self._model.languages)))
        scores[feature_ids >= 0] = self._feature_scores(
            _WHOLE_WORD, feature_ids[feature_ids >= 0]
        )
        oov_chunks = self.steps(
            encoded.dictionary.filter(feature_ids < 0), _CELLS_PER_BACKOFF
        )
        scores[feature_ids < 0] = np.concatenate(
            [self._backoff_scores(chunk.to_pylist()) for chunk in oov_chunks]
        )
        return scores[encoded.indices.to_numpy()]

    def _backoff_scores(self, words: list[str]) -> np.ndarray:
        scores, pending = np.zeros((len(words), len(self._model.languages))), np.arange(
            len(words)
        )
        for size in _GRAM_SIZES:
            # Skip padding for unigrams: the space would appear in every word and carry no signal.
            padded = [
                f" {words[i]} " if size > 1 else words[i] for i in pending.tolist()
            ]
            ngrams = (
                word[start : start + size]
                for word in padded
                for start in range(len(word) - size + 1)
            )
            feature_ids = np.fromiter(
                map(self._gram_rows[size].get, ngrams, repeat(-1)), np.int64
            )
            ngrams_per_word = np.maximum(
                np.fromiter(map(len, padded), np.int64) - size + 1, 0
            )
            known_counts = sum_segments(
                (feature_ids >= 0).astype(np.int64), lengths_to_offsets(ngrams_per_word)
            )
            score_sums = sum_segments(
                self._feature_scores(size, feature_ids[feature_ids >= 0]),
                lengths_to_offsets(known_counts),
            )
            scores[pending] = score_sums / np.maximum(known_counts, 1)[:, None]
            pending = pending[known_counts == 0]
        return scores
