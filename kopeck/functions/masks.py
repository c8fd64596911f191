"""Match payment purposes against lists of masks (``LIKE``-style patterns).

A mask must match the entire string. ``%`` matches any sequence of characters and ``_`` matches exactly one,
including line breaks. All other characters, including backslashes, are literal.

Chained ``LIKE`` predicates scan the text once per mask, and a JVM regex tries every mask at every position.
Arrow's regex engine compiles a list into one automaton that scans the text once, in linear time regardless of
the masks. For the built-in lists this is over ten times faster even with data transfer, which justifies using
a Python UDF. The UDFs depend only on PyArrow and NumPy.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kopeck.functions.text import lower

# Character equivalences for loose matching: Latin homoglyphs of Cyrillic letters, plus й and ё.
_HOMOGLYPHS = dict(zip("abcehkmnoptйё", "авсенкмнортие"))

# Keeps each automaton well within the regex engine's memory limit.
_MASKS_PER_AUTOMATON = 256


def matches_any(text: Column, masks: Sequence[str], loosely: bool = False) -> Column:
    """Check whether ``text`` matches any of ``masks``; return null for null text.

    If ``loosely`` is set, matching is case-insensitive and treats homoglyphs as equal.
    """
    if not masks:
        return F.when(text.isNotNull(), False)
    patterns = [mask_to_regex(mask, loosely) for mask in masks]
    combined_patterns = [
        "|".join(patterns[start : start + _MASKS_PER_AUTOMATON])
        for start in range(0, len(patterns), _MASKS_PER_AUTOMATON)
    ]

    @F.arrow_udf("boolean")
    def match_masks(texts: pa.Array) -> pa.Array:
        matches = pc.match_substring_regex(texts, combined_patterns[0])
        for pattern in combined_patterns[1:]:
            matches = pc.or_(matches, pc.match_substring_regex(texts, pattern))
        return matches

    return match_masks(lower(text) if loosely else text)


def matches_none(text: Column, masks: Sequence[str], loosely: bool = False) -> Column:
    """Check whether ``text`` matches none of ``masks``. As in :func:`matches_any`, null text yields null, not true."""
    return ~matches_any(text, masks, loosely)


def matching_mask_positions(text: Column, masks: Sequence[str]) -> Column:
    """Return the 1-based positions of the ``masks`` that match ``text``, or an empty array for null text.

    This scans the text once per mask, so filter with :func:`matches_any` first.
    """
    patterns = [mask_to_regex(mask) for mask in masks]

    @F.arrow_udf("array<int>")
    def list_masks(texts: pa.Array) -> pa.Array:
        matches = np.zeros((len(texts), len(patterns)), dtype=bool)
        non_null_texts = texts.drop_null()
        row_indices = np.flatnonzero(texts.is_valid())
        for mask_index, pattern in enumerate(patterns):
            matches[row_indices, mask_index] = pc.match_substring_regex(
                non_null_texts, pattern
            )
        offsets = np.concatenate([[0], matches.sum(axis=1).cumsum()])
        return pa.ListArray.from_arrays(
            offsets, pa.array(matches.nonzero()[1] + 1, pa.int32())
        )

    return list_masks(text)


def mask_to_regex(mask: str, loosely: bool = False) -> str:
    """Convert ``mask`` to an equivalent regular expression for use in a substring search."""
    if loosely:
        mask = mask.lower()
    wildcards = {"%": ".*", "_": "."}
    char_to_regex = _homoglyph_pattern if loosely else _escape_char
    body = "".join(
        wildcards.get(char) or char_to_regex(char)
        for char in re.sub("%+", "%", mask).strip("%")
    )
    start = "" if mask.startswith("%") else r"\A"
    end = "" if mask.endswith("%") else r"\z"
    return f"(?s:{start}{body}{end})"


def _escape_char(char: str) -> str:
    return char if char.isalnum() else rf"\x{{{ord(char):x}}}"


def _homoglyph_pattern(char: str) -> str:
    canonical = _HOMOGLYPHS.get(char, char)
    variants = "".join(
        variant for variant, letter in _HOMOGLYPHS.items() if letter == canonical
    )
    return f"[{canonical}{variants}]" if variants else _escape_char(canonical)
