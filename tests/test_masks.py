"""Tests for mask matching, checked against a recursive reference implementation."""

from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kopeck.functions.mask_lists import CAR_MASKS, FOOD_MASKS, repair_masks
from kopeck.functions.masks import mask_to_regex, matches_any, matches_none
from kopeck.operators.purposes import count_mask_hits
from tests.support import make_ledger, op, collect_row_counts

ALPHABET = "аб%_\\.\n(😀"


@cache
def covers(mask, text):
    if not mask:
        return not text
    if mask[0] == "%":
        return covers(mask[1:], text) or bool(text) and covers(mask, text[1:])
    return bool(text) and mask[0] in ("_", text[0]) and covers(mask[1:], text[1:])


def like_any(text, masks):
    return F.exists(F.lit(list(masks)), lambda mask: F.like(text, mask))


def verdicts(spark, texts, predicate, *args):
    operations = make_ledger(spark, [op(1, 2, purpose=text) for text in texts])
    return dict(
        operations.select(
            "comment_text", predicate(F.col("comment_text"), *args)
        ).collect()
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text(ALPHABET, max_size=5), st.lists(st.text(ALPHABET, max_size=6), min_size=1)
)
def test_mask_to_regex_matches_reference_implementation(mask, texts):
    texts = [*texts, mask, mask.replace("%", "").replace("_", "\n"), mask + "\n"]
    actual = pc.match_substring_regex(pa.array(texts), mask_to_regex(mask)).to_pylist()
    assert actual == [covers(mask, text) for text in texts]


def test_matches_any_agrees_with_sql_like_for_every_builtin_mask(spark):
    texts = [mask.replace("%", "~") for mask in CAR_MASKS + FOOD_MASKS]
    assert (len(CAR_MASKS), len(FOOD_MASKS)) == (50, 62)
    for masks in (CAR_MASKS, FOOD_MASKS):
        expected = verdicts(spark, texts, like_any, masks)
        assert verdicts(spark, texts, matches_any, masks) == expected
        assert sum(expected.values()) >= len(masks)


def test_car_masks_retain_known_defects_unless_repaired(spark):
    texts = ["форд", "ФОРД", "ford", "рама", "а\\м", "киа", None]
    assert list(map(verdicts(spark, texts, matches_none, CAR_MASKS).get, texts)) == [
        False,
        True,
        True,
        False,
        True,
        True,
        None,
    ]
    assert list(
        map(verdicts(spark, texts, matches_none, repair_masks(CAR_MASKS)).get, texts)
    ) == [
        False,
        True,
        True,
        True,
        False,
        False,
        None,
    ]


def test_loose_matching_normalizes_only_case_and_homoglyphs(spark):
    matching = ["Ford", "TOYOTA", "Mitsubishi", "ХЕНДАИ", "BMW", "КИА"]
    non_matching = ["f ord", "фо́рд", "рама"]
    actual = verdicts(
        spark, matching + non_matching, matches_any, repair_masks(CAR_MASKS), True
    )
    assert actual == dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False)


def test_empty_mask_list_matches_nothing_and_propagates_null(spark):
    assert verdicts(spark, ["", "текст", None], matches_any, []) == {
        "": False,
        "текст": False,
        None: None,
    }


def test_matches_any_applies_every_mask_in_large_list(spark):
    masks = [f"%код {number};%" for number in range(1000)]
    actual = verdicts(spark, ["код 0;", "и код 999;", "код 1000;"], matches_any, masks)
    assert actual == {"код 0;": True, "и код 999;": True, "код 1000;": False}


def test_long_texts_are_fully_scanned_without_backtracking(spark):
    near_match = "а" * 20_000
    assert verdicts(
        spark, [near_match, near_match + "б"], matches_any, ["%а%а%а%а%а%б"]
    ) == {near_match: False, near_match + "б": True}


def test_sole_hits_exclude_rows_matched_by_another_mask_in_same_list(spark):
    operations = make_ledger(
        spark, [op(1, 2, purpose=text) for text in ("аб", "а", "а", "в", None)]
    )
    counts = count_mask_hits(operations, {"one": ["%а%", "%б%", "%я%"], "two": ["%б%"]})
    assert set(collect_row_counts(counts)) == {
        ("one", 1, "%а%", 3, 2),
        ("one", 2, "%б%", 1, 0),
        ("one", 3, "%я%", 0, 0),
        ("two", 1, "%б%", 1, 1),
    }
