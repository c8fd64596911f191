"""Near-duplicate detection with SimHash fingerprints.

The 64-bit fingerprints are computed map-side, so the search never shuffles text. Fingerprints are deduplicated,
linked by Hamming distance using :mod:`kopeck.llm.pigeonring`, and grouped into connected components.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.graph.groups import connected_components
from kopeck.llm.corpus import doc_id, text_or_empty
from kopeck.llm.pigeonring import FINGERPRINT_BITS, find_hamming_links
from kopeck.operators.joins import lookup_join
from kopeck.scratch import stage, workspace

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_HASH_SEED = 42
_HASHES_PER_STEP = 65_535


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (see :func:`simhash`), ``component_id`` and ``kept`` for each row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, and only the row with that id is marked ``kept``.

    Null and empty texts have fingerprint 0 and are linked like any other. Texts are never truncated. Null ids sort
    last, and if several rows share the smallest id (e.g. duplicate rows), only one is kept. Empty input returns no
    rows, and extra columns are ignored.
    """
    components = _assign_components(docs, [], shingle_words, max_distance)
    return components.select("doc_id", "fingerprint", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`find_near_duplicates`, preserving all input columns."""
    return (
        _assign_components(
            docs, [F.struct("*").alias("row")], shingle_words, max_distance
        )
        .where("kept")
        .select("row.*")
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text``: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Shingles are weighted by
    frequency. A text with fewer words forms a single shingle, and a text without words has none.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    shingle_count = 0
    while batch := b"".join(islice(digests, _HASHES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )


def _assign_components(
    docs: DataFrame,
    passthrough_cols: list[Column],
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    fingerprints = stage(
        docs.select(
            doc_id(),
            simhash(text_or_empty(), shingle_words).alias("fingerprint"),
            F.monotonically_increasing_id().alias("row_id"),
            *passthrough_cols,
        ),
        "fingerprints",
    )
    joined = lookup_join(
        fingerprints,
        _find_representatives(fingerprints, max_distance),
        "fingerprint",
        census=fingerprints,
    )
    is_singleton = F.isnull("leading_row")
    return joined.withColumns(
        {
            "component_id": F.when(is_singleton, F.col("doc_id")).otherwise(
                F.col("leading_id")
            ),
            "kept": is_singleton | (F.col("row_id") == F.col("leading_row")),
        }
    )


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each duplicated or linked fingerprint to its component's representative, the row with the smallest id."""
    first_row = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_id"))
    with workspace(fingerprints.sparkSession, "simhash") as materialize:
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(
                first_row.alias("first"), F.count("*").alias("rows")
            )
        )
        components = connected_components(
            find_hamming_links(distinct.select("fingerprint"), max_distance)
        )
        members = materialize(
            lookup_join(
                distinct, components.toDF("fingerprint", "label"), "fingerprint"
            )
            .where(F.isnotnull("label") | (F.col("rows") > 1))
            .select(
                "fingerprint",
                "first",
                F.coalesce("label", "fingerprint").alias("label"),
            )
        )
        representatives = (
            members.groupBy("label")
            .agg(F.min("first").alias("first"))
            .select(
                "label",
                F.col("first.doc_id").alias("leading_id"),
                F.col("first.row_id").alias("leading_row"),
            )
        )
        joined = lookup_join(
            members.drop("first"),
            representatives,
            "label",
            "inner",
            source=members,
            census=members,
        )
        return stage(joined.drop("label"), "leaders")
