"""Tokenization on executors with a pretrained ``tokenizers`` vocabulary.

If a tokenizer discards whitespace, a text's token ids are the concatenation of its words' ids. In that case each
worker tokenizes every distinct word once, caches the ids and assembles the results with Arrow, which is about ten
times faster than encoding full texts. Other tokenizers fall back to full-text encoding. Both paths give the same ids.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kopeck.llm.batches import slices, split_words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_BYTES_PER_STEP = 8 << 20
_BYTES_PER_CALL = 64 << 10
_REMEMBERED_BYTES = 128 << 20
# Covers every ASCII whitespace character, placed between letters, digits and punctuation.
_PROBE_TEXT = " It's  1 2\t3\n\nof .\r\n. the\x0bÉté\x0cend "


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"give the folder of the tokenizer files, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(tokenizer_dir, name))


def make_encoder_factory(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Return a getter for the per-worker encoder. The driver broadcasts the file, so executors need no local copy."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Encodes texts as token ids without adding special tokens, padding or truncation."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = pa.array([_PROBE_TEXT, *added_tokens], pa.large_string())
        self.by_word = self._encode_by_word(probe_texts).equals(
            self._encode_whole(probe_texts)
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        """Encode ``texts`` in size-limited batches, preserving order. A null text produces no token ids."""
        encode_batch = self._encode_by_word if self.by_word else self._encode_whole
        return map(encode_batch, slices(texts, _BYTES_PER_STEP))

    def _encode_whole(self, texts: pa.Array) -> pa.LargeListArray:
        encoded_batches = []
        for batch in slices(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(encoded_batches)

    def _encode_by_word(self, texts: pa.Array) -> pa.LargeListArray:
        unique_words, word_indices, text_offsets = split_words(texts)
        ids = self._ids_of(unique_words.cast(pa.large_string())).take(word_indices)
        return pa.LargeListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids for distinct ``words``, encoding only cache misses."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_whole(uncached_words)])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )
