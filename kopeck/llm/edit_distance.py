"""Bounded Levenshtein distance check for pairs of strings."""

from os.path import commonprefix


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings, in code points, is at most ``max_edits``.

    Uses the bit-parallel algorithm of Myers (1999) with the banding of Hyyrö (2003). Only diagonals within
    ``max_edits`` of the main diagonal can affect the result. Each column of that band is stored as bit vectors of
    positive and negative deltas and updated in a few bitwise operations. The distance never decreases along a
    diagonal, so the scan exits early once the final diagonal exceeds ``max_edits``.
    """
    shorter, longer = sorted(_strip_common_affixes(left, right), key=len)
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return False
    band_mask = (2 << 2 * max_edits) - 1
    final_diagonal = 1 << max_edits - distance
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    for column, char in enumerate(longer):
        band_chars = enumerate(
            shorter[max(column - max_edits, 0) : column + max_edits + 1],
            max(max_edits - column, 0),
        )
        match_mask = sum(1 << row for row, candidate in band_chars if candidate == char)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        distance += not diag_zero & final_diagonal
        if distance > max_edits:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix and return both strings reversed. Neither step changes the edit distance."""
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:][::-1]
    right = right[prefix_length:][::-1]
    suffix_length = len(commonprefix([left, right]))
    return left[suffix_length:], right[suffix_length:]
