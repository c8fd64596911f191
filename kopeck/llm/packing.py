"""Pack documents into training sequences using minimum-slack bin packing.

Only documents longer than a sequence are split. Pieces are hash-partitioned into groups of limited size, so each group
reflects the corpus's length distribution, and one task packs each group using only the lengths. Partitioning adds at
most about one partly filled sequence per group. Token ids move only when :func:`assemble_sequences` concatenates them.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.llm.batches import lengths_to_offsets
from kopeck.llm.corpus import doc_id, text_or_empty
from kopeck.llm.tokenizing import make_encoder_factory
from kopeck.operators.joins import row_count, skew_join
from kopeck.scratch import stage

PIECES_PER_GROUP = 50_000
_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    The tokenizer is loaded from ``tokenizer_path``. Each row has ``doc_id``, a zero-based ``piece`` index, its token
    offset ``start`` in the document, its ``length``, and its ``ids`` as unsigned little-endian 32-bit integers.

    Null or empty text yields one piece containing ``end_id``; long text is not truncated. Null ids are preserved, and
    duplicate rows each yield their own pieces. Empty input returns no rows, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for token_ids in get_encoder().encode(batch["text"]):
                yield _build_piece_batch(
                    batch["doc_id"].slice(row_offset, len(token_ids)),
                    token_ids,
                    capacity,
                    end_id,
                )
                row_offset += len(token_ids)

    texts_df = docs.select(doc_id(), text_or_empty().alias("text"))
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` so that sequences are contiguous and as full as possible.

    Every ``length`` must be between 1 and ``capacity``. Pieces of equal length are placed in hash order, which keeps
    copies of a document apart. All columns are preserved, except that existing ``sequence_id`` and ``offset`` columns
    are overwritten.
    """
    indexed_df = stage(
        pieces_df.select(
            F.struct("*").alias("row"),
            "length",
            F.monotonically_increasing_id().alias("piece_id"),
        ),
        "pieces",
    )
    num_groups = max(1, math.ceil(row_count(indexed_df) / pieces_per_group))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        ordered = group.sort_by("lot")
        bin_ids, offsets = _assign_bins(ordered["length"].to_pylist(), capacity)
        return pa.table(
            {
                "piece_id": ordered["piece_id"],
                "sequence_id": bin_ids * num_groups + key[0].as_py(),
                "offset": offsets,
            }
        )

    assignments_df = (
        indexed_df.select("piece_id", "length", F.xxhash64("piece_id").alias("lot"))
        .withColumn("group", F.pmod("lot", num_groups))
        .repartition(num_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, "piece_id long, sequence_id long, offset long")
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        skew_join(indexed_df, stage(assignments_df, "places"), ["piece_id"])
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids``, ``length``, ``doc_ids`` and ``offsets``."""
    parts = F.col("parts")
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.aggregate(
                parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            "length",
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
        )
    )


def pack_minimum_slack_bins(
    length_counts: Counter[int], capacity: int
) -> Iterator[list[int]]:
    """Yield the piece lengths in each bin, given ``length_counts[length]`` pieces of each length.

    Each bin takes the longest remaining piece, then the combination of others that minimizes slack (Gupta and Ho,
    1999, with the first piece fixed as in Fleszar and Hindi, 2002). The pattern is reused while enough pieces remain.
    """
    length_counts, available_lengths = length_counts.copy(), sorted(length_counts)
    if (
        available_lengths
        and not 1 <= available_lengths[0] <= available_lengths[-1] <= capacity
    ):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    while available_lengths:
        longest = available_lengths[-1]
        length_counts[longest] -= 1
        pattern = [
            longest,
            *_solve_subset_sum(length_counts, available_lengths, capacity - longest),
        ]
        length_counts[longest] += 1
        pattern_counts = Counter(pattern)
        repeats = min(
            length_counts[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            length_counts[length] -= count * repeats
            if not length_counts[length]:
                del available_lengths[bisect_right(available_lengths, length) - 1]
        yield from [pattern] * repeats


def _solve_subset_sum(
    length_counts: Counter[int], available_lengths: list[int], capacity: int
) -> list[int]:
    """Return the piece lengths with the largest sum not exceeding ``capacity``.

    Bit ``s`` of the ``reachable`` bitset is set if a subset of the pieces tried so far sums to ``s``. Long pieces are
    tried first and the search stops at an exact fit, which saves short pieces for the bins that need them.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for i in reversed(range(bisect_right(available_lengths, capacity))):
        length = available_lengths[i]
        for _ in range(min(length_counts[length], capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    selected = []
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected[::-1]


def _assign_bins(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin id and its offset within that bin."""
    indices_by_length = defaultdict(list)
    for i in reversed(range(len(lengths))):
        indices_by_length[lengths[i]].append(i)
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for bin_id, pattern in enumerate(
        pack_minimum_slack_bins(Counter(lengths), capacity)
    ):
        offset = 0
        for length in pattern:
            i = indices_by_length[length].pop()
            bin_ids[i], offsets[i] = bin_id, offset
            offset += length
    return bin_ids, offsets


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.LargeListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    doc_lengths = token_ids.value_lengths().to_numpy()
    flat_ids = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(doc_lengths), end_id
    ).astype(_TOKEN_ID_DTYPE, copy=False)
    piece_counts = doc_lengths // capacity + 1
    doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] + 1 - piece_indices * capacity, capacity
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(piece_lengths) * _TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(flat_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
