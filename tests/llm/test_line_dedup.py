"""Tests that the edit-distance join finds the same near-duplicate lines as a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kopeck.llm.edit_distance import is_within_edit_distance
from kopeck.llm.edit_join import EditLimit
from kopeck.llm.line_dedup import dedup_lines
from tests.llm.support import (
    components,
    corpus,
    doc,
    make_edge_case_corpus,
    generate_text,
    words,
)
from tests.support import recorded_tasks, collect_row_counts


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def apply_random_edits(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", "a", "😀"]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def reference_deduplicate(rows, limit):
    def is_near_duplicate(left, right):
        max_edits = limit.for_length(min(len(left), len(right)))
        return (
            abs(len(left) - len(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    lines = {line for row in rows for line in row[1].split("\n") if words(line)}
    cluster_ids = {
        line: i
        for i, cluster in enumerate(components(lines, is_near_duplicate))
        for line in cluster
    }
    seen, expected = set(), Counter()
    for doc_id, text, *_ in sorted(rows):
        doc_lines, retained_lines = text.split("\n"), []
        for line in doc_lines:
            if cluster_ids.get(line, "blank") not in seen:
                retained_lines.append(line)
                seen.add(cluster_ids.get(line))
        expected[
            doc_id,
            "\n".join(retained_lines),
            sum(line in cluster_ids for line in doc_lines),
            len(doc_lines) - len(retained_lines),
        ] += 1
    return expected


@settings(max_examples=1500, deadline=None)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_full_matrix(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize(
    "limit, lines_per_block", [(EditLimit(), 512), (EditLimit(3, 5), 2)]
)
def test_removed_lines_match_brute_force(
    spark, without_broadcasts, limit, lines_per_block
):
    rng = random.Random(limit.max_edits)
    originals = [
        "".join(rng.choices("abcé ", k=rng.randint(1, 34))) for _ in range(110)
    ]
    lines = [
        apply_random_edits(rng, line, num_edits)
        for line in originals
        for num_edits in (0, rng.randint(0, 3), rng.randint(2, 5))
    ]
    lines += [f"A template line number {rng.randint(0, 10**5)}" for _ in range(25)] + [
        "",
        " ",
    ] * 5
    rng.shuffle(lines)
    rows = [doc(i, "\n".join(lines[i::60])) for i in range(60)]
    assert collect_row_counts(
        dedup_lines(corpus(spark, rows), limit, lines_per_block)
    ) == reference_deduplicate(rows, limit)


def test_finds_all_near_duplicates_in_templated_lines_without_comparing_all_pairs(
    spark, tmp_path
):
    def generate_templated_line():
        name, code = (
            "".join(rng.choices("bcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(2)
        )
        return f"This long notice was posted by {name} and has been filed by us under the code {code} for good"

    rng = random.Random(7)
    originals = [generate_templated_line() for _ in range(4000)]
    near_duplicates = [apply_random_edits(rng, line, 2) for line in originals[:40]]
    rows = [
        doc(doc_id, line) for doc_id, line in enumerate(originals + near_duplicates)
    ]
    with recorded_tasks(spark, tmp_path) as tasks:
        removed = collect_row_counts(
            dedup_lines(corpus(spark, rows), lines_per_block=4).where("n_removed = 1"),
            "doc_id",
        )
    assert removed == Counter((doc_id,) for doc_id in range(4000, 4040))
    assert sum(task.shuffled for task in tasks) < 4000 * 4000 / 4 / 5


def test_handles_edge_case_rows_and_very_long_lines(spark):
    similar_docs = corpus(
        spark, [doc(10, "y" + "x" * 199_998 + "z"), doc(11, "abc" + "x" * 199_997)]
    )
    result = dedup_lines(
        make_edge_case_corpus(spark).unionByName(similar_docs, allowMissingColumns=True)
    )
    assert collect_row_counts(
        result.where("doc_id IS NULL OR doc_id IN (1, 2, 3, 4, 7, 8, 10)")
    ) == {
        (1, "", 0, 0): 1,
        (2, "", 0, 0): 1,
        (3, " \t\r\n\x0b\x0c ", 0, 0): 1,
        (4, generate_text(1, 40), 4, 0): 1,
        (None, "", 4, 4): 1,
        (None, "", 0, 0): 1,
        (7, generate_text(4, 40), 4, 0): 3,
        (8, generate_text(5, 40), 4, 0): 1,
        (8, generate_text(6, 40), 4, 0): 1,
        (10, "", 1, 1): 1,
    }
    assert collect_row_counts(
        result.where("doc_id = 9 OR doc_id > 10"), "n_lines", "n_removed"
    ) == {(1, 0): 2, (5000, 0): 1}
