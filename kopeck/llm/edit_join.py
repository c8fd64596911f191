"""Edit-distance self-join of lines using segment partitioning (Li et al., "Pass-Join", 2011).

A line that allows ``t`` edits is split into ``t + 1`` segments, so at least one segment must be unchanged in any match.
Segments are indexed by line length and segment number. Each line probes the indexes for its own and slightly shorter
lengths with the few substrings that could be an unchanged segment. Candidate generation shuffles only hashes; the text
is fetched and compared only for lines that share a bucket with another line.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.llm.edit_distance import is_within_edit_distance
from kopeck.operators.joins import lookup_join
from kopeck.operators.rows import union_all
from kopeck.scratch import Store

Probe = Mapping[str, int]

LINES_PER_BLOCK = 512
_CHARACTERS_PER_LINE = 8192
_HISTOGRAM_BINS = 64
# Greater than 1 so that a sub-bucket that matched constant text, and is as large as its parent, can be split again.
_MAX_GROWTH_FACTOR = 1.1
_TILE_KEYS = ["key", "first_block", "second_block"]


@dataclass(frozen=True)
class EditLimit:
    """Match threshold: one edit per ``characters_per_edit`` characters of the shorter line, up to ``max_edits``."""

    max_edits: int = 2
    characters_per_edit: int = 10

    def __post_init__(self) -> None:
        if self.max_edits < 0 or self.characters_per_edit < 2:
            raise ValueError(
                "max_edits must not be negative, and characters_per_edit must be at least 2"
            )

    def for_length(self, length: int) -> int:
        return min(self.max_edits, length // self.characters_per_edit)

    def for_column(self, length: Column) -> Column:
        return F.least(
            F.lit(self.max_edits),
            F.call_function("div", length, F.lit(self.characters_per_edit)),
        )


def segment_keys(line: Column, length: Column, limit: EditLimit) -> Column:
    """Return the bucket key of ``line`` for each probe, with null for probes that do not apply to its length."""
    return _probe_keys(
        F.lit(0),
        line,
        length,
        limit,
        lambda probe: limit.for_column(length - probe["surplus"]),
    )


def assign_candidate_buckets(
    lines: DataFrame, limit: EditLimit, lines_per_block: int, store: Store
) -> DataFrame:
    """Return one row per line and candidate bucket, with the bucket's ``size`` and number of ``blocks``.

    A candidate bucket has at least two entries, at least one of which is indexed. ``lines`` must be distinct and have
    the columns ``line_id``, ``length`` and ``keys`` (from :func:`segment_keys`).
    """
    probe = _current_probe(limit)
    entries = (
        lines.select("*", F.posexplode("keys").alias("probe", "key"))
        .drop("keys")
        .where(F.isnotnull("key"))
        .withColumn("indexed", (probe["surplus"] == 0) & (probe["shift"] == 0))
    )
    weighted_size = F.sum(1 + F.floor(F.col("length") / _CHARACTERS_PER_LINE))
    buckets = (
        entries.groupBy("key")
        .agg(
            F.count("*").alias("size"),
            F.bool_or("indexed").alias("indexed"),
            weighted_size.alias("load"),
        )
        .where("size > 1 and indexed")
        .select(
            "key",
            "size",
            F.least(F.ceil(F.col("load") / lines_per_block), F.col("size")).alias(
                "blocks"
            ),
        )
    )
    return store(lookup_join(entries, store(buckets), "key", "inner", census=entries))


def split_large_buckets(
    members: DataFrame, limit: EditLimit, lines_per_block: int, store: Store
) -> DataFrame:
    """Repeatedly split buckets that span more than one block.

    ``members`` is the output of :func:`assign_candidate_buckets` with the ``line`` column added.

    Lines generated from the same template share whole segments, which skews bucket sizes. Removing the matched segment
    and the bucket's common prefix and suffix keeps matching lines within the same edit limit, so the same join applies
    to the remainder. A bucket is left unsplit if its sub-buckets would need more comparisons than it does.
    """
    pending, finalized = store(members).withColumn("rest", F.col("line")), []
    while not (oversized := pending.where("blocks > 1")).isEmpty():
        sub_buckets = assign_candidate_buckets(
            store(_rekey_bucket_members(oversized, limit, store)),
            limit,
            lines_per_block,
            store,
        )
        increases_cost = F.sum(
            F.col("size").cast("double")
        ) > _MAX_GROWTH_FACTOR * F.pow(F.max("parent_size"), 2)
        split_checks = sub_buckets.groupBy("parent").agg(
            (increases_cost | F.bool_or("exhausted")).alias("futile")
        )
        unsplit_keys = store(split_checks.where("futile").select("parent"))
        unsplit = lookup_join(
            oversized,
            unsplit_keys.toDF("key"),
            "key",
            "left_semi",
            source=unsplit_keys,
            census=oversized,
        )
        finalized += [pending.where("blocks = 1"), unsplit]
        pending = store(
            lookup_join(
                sub_buckets, unsplit_keys, "parent", "left_anti", census=sub_buckets
            )
        )
    return union_all(
        df.select("key", "blocks", "line_id", "indexed", "line")
        for df in [*finalized, pending]
    )


def verify_candidate_links(members: DataFrame, limit: EditLimit) -> DataFrame:
    """Return line id pairs (``low``, ``high``) that link all matching lines in a bucket, directly or transitively.

    ``members`` is the output of :func:`split_large_buckets`. Buckets that are still large are divided into blocks, and
    each pair of blocks is compared in its own tile, so a task never holds more than two blocks at a time.
    """
    own_block = F.pmod(F.xxhash64("line_id"), "blocks")
    other_block = F.col("other_block")
    tiled = members.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        "key",
        F.least(own_block, other_block).alias("first_block"),
        F.greatest(own_block, other_block).alias("second_block"),
        "line_id",
        "indexed",
        "line",
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        links = []
        for _, tile in groupby(rows, itemgetter(*_TILE_KEYS)):
            links.extend(_find_spanning_links(list(tile), limit))
            if len(links) >= 10_000:
                yield _links_to_batch(links)
                links = []
        yield _links_to_batch(links)

    return (
        tiled.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "line_id")
        .mapInArrow(verify, "low long, high long")
    )


def _build_probes(limit: EditLimit) -> list[Probe]:
    """Enumerate the valid combinations of length difference (``surplus``), unchanged ``segment`` and its ``shift``.

    ``surplus`` is how much longer the probing line is than the indexed line. The shift is bounded because there is
    always an unchanged segment with no more edits than segments on each side of it.
    """
    max_edits = limit.max_edits
    return [
        {"surplus": length_diff, "segment": segment, "shift": shift}
        for length_diff, segment, shift in product(
            range(max_edits + 1), range(max_edits + 1), range(-max_edits, max_edits + 1)
        )
        if abs(shift) <= segment and segment + abs(length_diff - shift) <= max_edits
    ]


def _current_probe(limit: EditLimit) -> Column:
    """Look up the probe struct for the index in the ``probe`` column."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in probe.items()])
        for probe in _build_probes(limit)
    ]
    return F.array(*structs)[F.col("probe")]


def _probe_span(
    probe: Probe | Column, length: Column, max_edits: Column
) -> tuple[Column, Column]:
    """Return the 1-based start and the width of the probe's substring in a text of the given ``length``."""
    indexed_length = length.cast("long") - probe["surplus"]
    start, end = (
        F.call_function(
            "div", indexed_length * (probe["segment"] + offset), max_edits + 1
        )
        for offset in (0, 1)
    )
    return start + probe["shift"] + 1, end - start


def _probe_keys(
    parent_key: Column,
    text: Column,
    length: Column,
    limit: EditLimit,
    get_max_edits: Callable[[Probe], Column],
) -> Column:
    """Build one bucket key per probe of ``text``. ``get_max_edits`` gives the edit limit of a probe's indexed line."""
    keys = []
    for probe in _build_probes(limit):
        start, width = _probe_span(probe, length, get_max_edits(probe))
        edits_needed = max(probe["segment"] + abs(probe["surplus"] - probe["shift"]), 1)
        key = F.xxhash64(
            parent_key,
            length - probe["surplus"],
            F.lit(probe["segment"]),
            F.substring(text, start, width),
        )
        keys.append(F.when((get_max_edits(probe) >= edits_needed) & (start > 0), key))
    return F.array(*keys)


def _rekey_bucket_members(
    members: DataFrame, limit: EditLimit, store: Store
) -> DataFrame:
    """Strip the matched segment and each bucket's common prefix and suffix from ``rest``, then recompute ``keys``."""
    matched_probe = _current_probe(limit)
    remainder = F.col("rest")
    max_edits = limit.for_column(F.col("length") - matched_probe["surplus"])
    stripped = store(
        members.withColumn(
            "rest",
            F.overlay(
                remainder,
                F.lit(""),
                *_probe_span(matched_probe, F.length(remainder), max_edits),
            ),
        )
    )
    prefix_length, suffix_length = (
        _common_prefix_length(F.min(text), F.max(text))
        for text in (remainder, F.reverse(remainder))
    )
    affix_lengths = stripped.groupBy("key").agg(
        prefix_length.alias("head"),
        F.least(prefix_length + suffix_length, F.min(F.length(remainder))).alias(
            "ends"
        ),
    )

    def get_max_edits_if_same_length(probe: Probe) -> Column:
        return F.when(matched_probe["surplus"] == probe["surplus"], max_edits)

    return (
        lookup_join(stripped, store(affix_lengths), "key", "inner", census=stripped)
        .withColumn(
            "rest",
            F.substring(
                remainder, F.col("head") + 1, F.length(remainder) - F.col("ends")
            ),
        )
        .select(
            "line_id",
            "line",
            "length",
            remainder,
            F.col("key").alias("parent"),
            F.col("size").alias("parent_size"),
            (F.length(remainder) - matched_probe["surplus"] <= max_edits).alias(
                "exhausted"
            ),
            _probe_keys(
                F.col("key"),
                remainder,
                F.length(remainder),
                limit,
                get_max_edits_if_same_length,
            ).alias("keys"),
        )
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the common prefix length of two strings. Every string that sorts between them shares that prefix."""
    first_difference = F.array_position(
        F.zip_with(F.split(left, ""), F.split(right, ""), F.equal_null), False
    )
    return F.when(first_difference > 0, first_difference - 1).otherwise(F.length(left))


def _find_spanning_links(tile: list[dict], limit: EditLimit) -> Iterator[list[int]]:
    """Yield the links of a spanning forest over a tile's matching lines, skipping pairs that are already connected.

    One edit changes a line's character histogram by at most two, which prunes most candidates before the edit
    distance check.
    """
    if len(tile) < 2:
        return
    lines = [member["line"] for member in tile]
    lengths = np.array([len(line) for line in lines])
    char_bins = (
        np.frombuffer(line.encode("utf-32-le"), "<u4") % _HISTOGRAM_BINS
        for line in lines
    )
    histograms = np.array(
        [np.bincount(bins, minlength=_HISTOGRAM_BINS) for bins in char_bins], np.int32
    )
    component_ids = np.arange(len(tile))
    for i, member in enumerate(tile):
        if not member["indexed"]:
            continue
        max_edits = limit.for_length(len(lines[i]))
        length_diffs = lengths - lengths[i]
        candidates = np.flatnonzero(
            (length_diffs >= 0)
            & (length_diffs <= max_edits)
            & (component_ids != component_ids[i])
        )
        for j in candidates[
            np.abs(histograms[candidates] - histograms[i]).sum(axis=1) <= 2 * max_edits
        ]:
            if component_ids[j] != component_ids[i] and is_within_edit_distance(
                lines[i], lines[j], max_edits
            ):
                component_ids[component_ids == component_ids[j]] = component_ids[i]
                yield sorted([member["line_id"], tile[j]["line_id"]])


def _links_to_batch(links: list[list[int]]) -> pa.RecordBatch:
    low, high = np.array(links, np.int64).reshape(-1, 2).T
    return pa.record_batch({"low": low, "high": high})
