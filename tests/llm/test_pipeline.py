"""Check that pipeline stages chain correctly and that queries and stages handle empty and edge-case tables."""

import pickle
import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from kopeck.llm import queries
from kopeck.llm.__main__ import main
from kopeck.llm.corpus import DOCUMENTS_SCHEMA, PAGES_SCHEMA
from kopeck.llm.html_extraction import main_text
from tests.llm.support import (
    EDGE_CASE_DOCS,
    corpus,
    doc,
    make_edge_case_corpus,
    generate_text,
    words,
)
from tests.support import collect_row_counts


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("pages", PAGES_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_stages_filter_expected_documents_and_pipeline_packs_the_rest(spark, tmp_path):
    clean_docs = [doc(n, generate_text(n, 100), source="abc"[n % 3]) for n in range(90)]
    long_text = generate_text(100, 6000)
    # Synthetic documents designed to fail the quality filter.
    low_quality_docs = [
        doc(200, "too short"),
        doc(201, "again " * 100),
        doc(202, generate_text(101, 100).replace(" ", "### ")),
    ]
    duplicate = doc(-1, clean_docs[5][1].lower())
    original = doc(90, long_text, source="d")
    near_duplicate = doc(91, long_text + " Fin")
    corpus(
        spark, [*clean_docs, *low_quality_docs, duplicate, original, near_duplicate]
    ).write.parquet(str(tmp_path / "documents.parquet"))

    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    stage_outputs = []
    for _, apply in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = apply(spark, docs_df, str(tmp_path))
        assert docs_df.dtypes == corpus(spark, []).dtypes
        stage_outputs.append(collect_row_counts(docs_df))
    assert stage_outputs[:3] == [
        Counter([*clean_docs, original, *extra])
        for extra in ([duplicate, near_duplicate], [near_duplicate], [])
    ]

    words_by_source = Counter()
    for row in stage_outputs[3].elements():
        words_by_source[row[3]] += len(words(row[1]))
    # Of the 22,500-word budget, source a is capped at twice its 3,000 words; b, c and d split the rest 1:2:3.
    assert [words_by_source[source] for source in "abc"] == pytest.approx(
        [6000, 2750, 5500], abs=100
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_row_counts(packed_df.where("piece = 0"), "doc_id") == Counter(
        row[:1] for row in stage_outputs[3].elements()
    )


@pytest.mark.parametrize(
    "apply", [apply for _, apply in corpus_pipeline.PIPELINE_STAGES[:-1]]
)
def test_stage_drops_extra_columns_and_returns_subset_of_edge_case_rows(spark, apply):
    result_df = apply(spark, make_edge_case_corpus(spark), "")
    assert result_df.columns == DOCUMENTS_SCHEMA.names
    assert set() < set(collect_row_counts(result_df)) < set(EDGE_CASE_DOCS)


def test_final_stage_packs_all_edge_case_rows(spark):
    packed_df = corpus_pipeline.pack_sequences(spark, make_edge_case_corpus(spark), "")
    assert collect_row_counts(packed_df.where("piece = 0"), "doc_id") == Counter(
        row[:1] for row in EDGE_CASE_DOCS
    )


@pytest.mark.parametrize("query", [*queries.ALL_QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_cli_writes_query_result(spark, tmp_path):
    corpus(spark, [doc(1, "Same"), doc(2, "same")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["exact_copies", str(tmp_path), str(tmp_path / "out")])
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "out")), "doc_id", "keep_id"
    ) == Counter([(1, 2), (2, 2)])


def test_executor_code_deserializes_without_package_installed(tmp_path):
    load_script = "import pickle, sys; sys.modules['kopeck'] = None; pickle.load(sys.stdin.buffer)"
    serialized = cloudpickle.dumps(main_text, pickle.HIGHEST_PROTOCOL)
    subprocess.run(
        [sys.executable, "-c", load_script], input=serialized, cwd=tmp_path, check=True
    )
