"""Helpers for processing Arrow batches in tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts`` exceeding ``max_bytes`` by at most one text; nulls become empty strings."""
    filled = texts.fill_null("")
    lengths = pc.binary_length(filled).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // max_bytes
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(filled)]
    ):
        yield filled.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of ``texts``, the vocabulary index of each word occurrence, and the offsets of each text.

    Words repeat often, so processing each distinct word is much cheaper than processing every occurrence.
    Leading or trailing whitespace, or an empty text, counts as an empty word.
    """
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` between consecutive ``offsets``; empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    return sums
