"""Tests for sort-based exact deduplication, including across partition and batch boundaries."""

import random
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from kopeck.llm import exact_dedup, queries, statements
from kopeck.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from kopeck.session import overridden
from tests.llm.support import (
    SMALL_BATCH_CONF,
    EDGE_CASE_DOCS,
    corpus,
    doc,
    ascii_lower,
    make_edge_case_corpus,
    check_and_strip_extra_columns,
    with_colliding_columns,
)
from tests.support import collect_row_counts


def verdicts(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    expected = Counter()
    for ids in ids_by_text.values():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.update(
            (doc_id, keep_id, len(ids), i == ids.index(keep_id))
            for i, doc_id in enumerate(ids)
        )
    return expected


def make_shared_prefix_texts():
    """Build documents with a long common prefix, plus some unique documents.

    Those sharing the prefix differ at most in case, trailing characters or non-ASCII characters.
    """
    rng = random.Random(2)
    suffixes = [
        "",
        "a",
        "A",
        "b",
        "é",
        "É",
        " ",
        "\x00",
        "a" * 500 + "x",
        "A" * 500 + "y",
    ]
    rows = [
        doc(100 + n, "The same long opening words " + rng.choice(suffixes))
        for n in range(150)
    ]
    return rows + [doc(300 + n, f"alone {n}") for n in range(40)]


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_groups_match_brute_force_across_partitions_and_batches(
    spark, without_broadcasts, keep, choose
):
    rows = EDGE_CASE_DOCS + make_shared_prefix_texts()
    with overridden(spark, SMALL_BATCH_CONF):
        assert collect_row_counts(
            find_exact_duplicates(with_colliding_columns(corpus(spark, rows)), keep)
        ) == verdicts(rows, choose)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_tie_breaker", lambda content: F.length(content).cast("long") % 2
    )
    with overridden(spark, SMALL_BATCH_CONF):
        assert collect_row_counts(
            find_exact_duplicates(corpus(spark, make_shared_prefix_texts()))
        ) == verdicts(make_shared_prefix_texts(), min)


def test_drop_duplicates_keeps_one_complete_row_per_text(spark):
    deduplicated = check_and_strip_extra_columns(
        drop_exact_duplicates(make_edge_case_corpus(spark)).collect()
    )
    assert Counter(deduplicated) <= Counter(EDGE_CASE_DOCS)
    assert Counter(ascii_lower(row[1]) for row in deduplicated) == Counter(
        {ascii_lower(row[1]) for row in EDGE_CASE_DOCS}
    )
    assert Counter(row[0] for row in deduplicated) == Counter(
        row[0] for row in verdicts(EDGE_CASE_DOCS, min).elements() if row[3]
    )


def test_sort_distributes_identical_rows_across_tasks(spark):
    duplicates_df = spark.range(8000, numPartitions=8).select(
        F.lit(1).alias("doc_id"), F.lit("again").alias("text")
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = find_exact_duplicates(duplicates_df)
    assert collect_row_counts(result) == {
        (1, 1, 8000, True): 1,
        (1, 1, 8000, False): 7999,
    }
    assert (
        sum("-runs-" in path and "open" not in path for path in result.inputFiles())
        >= 4
    )


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statements.EXACT_DUPLICATES_SQL)
        result = queries.exact_copies(spark, small_dir)
        assert result.columns == expected.columns
        assert collect_row_counts(result) == Counter(expected.fetchall())


def test_rejects_unknown_keep_strategy(spark):
    with pytest.raises(ValueError, match="smallest"):
        find_exact_duplicates(corpus(spark, []), "newest")
