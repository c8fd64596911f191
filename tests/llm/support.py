"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from kopeck.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import arrow_table

# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = (
    "row group kept words n_words content hash head keep_id group_size line lines line_no length fingerprint row_id "
    "component_id n_tokens size lot target taken copies shard feature n score verdict piece start ids offset "
    "sequence_id terms grams notices license count a.b"
).split()

# Use many partitions and tiny Arrow batches so that groups span partition and batch boundaries.
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ra", "te", "su", "no", "vi", "de", "pa", "go", "fe"),
):
    """Generate sentences of random words, one sentence per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def doc(doc_id, text, lang="en", source="web"):
    return (doc_id, text, lang, source, None if text is None else len(text))


EDGE_CASE_DOCS = [
    doc(1, None),
    doc(2, ""),
    doc(3, " \t\r\n\x0b\x0c "),
    doc(None, generate_text(1, 40)),
    doc(None, None, None, None),
    doc(4, generate_text(1, 40)),
    doc(5, generate_text(2, 40), lang=None),
    doc(6, generate_text(3, 40), source=None),
    *[doc(7, generate_text(4, 40))] * 3,
    doc(8, generate_text(5, 40)),
    doc(8, generate_text(6, 40)),
    doc(-(2**63), generate_text(7, 30) + " École İı ΣΑΣ 😀   é\x00"),
    doc(2**63 - 1, generate_text(8, 60_000)),
    doc(9, "x" * 200_000),
]


def corpus(spark, rows, partitions=3):
    return spark.createDataFrame(
        arrow_table(rows, DOCUMENTS_SCHEMA), DOCUMENTS_SCHEMA
    ).repartition(partitions)


def with_colliding_columns(df):
    return df.withColumns({name: F.lit(f"own {name}") for name in COLLIDING_COLUMNS})


def make_edge_case_corpus(spark):
    """Build a corpus of edge cases.

    Covers nulls in every column, empty and very long texts, duplicate IDs and rows, and colliding column names.
    """
    return with_colliding_columns(corpus(spark, EDGE_CASE_DOCS))


def check_and_strip_extra_columns(rows):
    """Assert that the extra columns in a filter's collected ``rows`` are unchanged and return the document fields."""
    assert all(
        tuple(row[5:]) == tuple(f"own {name}" for name in COLLIDING_COLUMNS)
        for row in rows
    )
    return [tuple(row[:5]) for row in rows]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def nulls_last(doc_id):
    return (doc_id is None, doc_id or 0)


def components(nodes, has_edge):
    """Return the connected components of ``nodes`` by brute-force pairwise comparison with ``has_edge``."""
    nodes = list(nodes)
    labels = list(range(len(nodes)))
    for i, left in enumerate(nodes):
        for j, right in enumerate(nodes[:i]):
            if labels[i] != labels[j] and has_edge(left, right):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    groups = defaultdict(set)
    for node, label in zip(nodes, labels):
        groups[label].add(node)
    return list(groups.values())
