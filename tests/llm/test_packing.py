"""Check that sequence packing preserves all tokens in order and minimizes unused capacity."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kopeck.llm import queries
from kopeck.llm.corpus import read_documents
from kopeck.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_minimum_slack_bins,
    pack_pieces,
)
from kopeck.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCS,
    corpus,
    doc,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_row_counts


def split_into_token_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_ids), np.array(
                piece_ids, "<u4"
            ).tobytes()


def check_contiguous_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        *offsets, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and end <= capacity
    return sequences


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_bin_starts_with_longest_remaining_piece_and_minimizes_slack(lengths):
    remaining = sorted(lengths)
    for longest, *others in pack_minimum_slack_bins(Counter(lengths), 30):
        assert longest == remaining.pop()
        sums = {
            longest + sum(subset)
            for size in range(len(remaining) + 1)
            for subset in combinations(remaining, size)
        }
        assert longest + sum(others) == max(total for total in sums if total <= 30)
        for length in others:
            remaining.remove(length)
    assert not remaining


def test_minimum_slack_packs_tighter_than_first_fit_decreasing():
    assert sorted(
        map(sorted, pack_minimum_slack_bins(Counter([5, 4, 4, 3, 2, 2]), 10))
    ) == [[2, 3, 5], [2, 4, 4]]


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_out_of_range_piece_length(length):
    with pytest.raises(ValueError, match="1 to 10"):
        list(pack_minimum_slack_bins(Counter([length]), 10))


def test_documents_round_trip_through_assembled_sequences(spark, without_broadcasts):
    rng = random.Random(3)
    rows = EDGE_CASE_DOCS + [
        doc(100 + n, generate_text(n, rng.randint(1, 120))) for n in range(200)
    ]
    rows += [doc(400 + n, "a " * n) for n in (254, 255, 256, 511)]
    pieces_df = tokenize_into_pieces(
        with_colliding_columns(corpus(spark, rows)),
        resolve_tokenizer_path(queries.TOKENIZER),
        256,
        end_id=1,
    )
    packed_df = pack_pieces(pieces_df, 256, pieces_per_group=400)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    recovered = [
        (*row[:4], sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    ]
    assert Counter(recovered) == Counter(split_into_token_chunks(rows, 256))
    for sequence_id, sequence_pieces in check_contiguous_sequences(
        packed_rows, 256
    ).items():
        assert sequences[sequence_id].doc_ids == [
            piece.doc_id for piece in sequence_pieces
        ]
    assert len(sequences) <= sum(row.length for row in packed_rows) / 256 + 8


def test_packed_pieces_query_has_correct_checksums_and_near_minimal_sequence_count(
    spark, tiny_dir
):
    packed_df = queries.packed_pieces(spark, tiny_dir)
    pieces = split_into_token_chunks(read_documents(spark, tiny_dir).collect(), 4096)
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert collect_row_counts(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter(expected)
    assert (
        len(check_contiguous_sequences(packed_df.collect(), 4096))
        <= sum(piece[3] for piece in expected) // 4096 + 2
    )
