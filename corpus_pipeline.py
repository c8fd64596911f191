"""Build packed training sequences from raw documents: quality filtering, exact and near deduplication, mixing, packing.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Outputs are checkpointed
as Parquet in the shared directory, so losing an executor never recomputes more than one stage's tasks.

All stages but the last return only the columns of ``documents``. See each stage for how it handles nulls, empty and
very long texts, ties and duplicate rows. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kopeck.llm.corpus import DOCUMENTS_SCHEMA, read_documents
from kopeck.llm.exact_dedup import drop_exact_duplicates
from kopeck.llm.mixing import mix_sources
from kopeck.llm.quality import filter_by_quality
from kopeck.llm.queries import DEDUP_KEEP_POLICY, TRAINING_MIX, packing_plan
from kopeck.llm.simhash import drop_near_duplicates
from kopeck.scratch import scratch_run, stage, workspace
from kopeck.session import get_or_create_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates pass or fail together."""
    return filter_by_quality(docs.select(DOCUMENTS_SCHEMA.names))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null texts count as empty, and null ids rank last."""
    return drop_exact_duplicates(docs.select(DOCUMENTS_SCHEMA.names), DEDUP_KEEP_POLICY)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENTS_SCHEMA.names), shingle_words=3, max_distance=2
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights. Texts without words are dropped; null is its own source."""
    return mix_sources(docs.select(DOCUMENTS_SCHEMA.names), TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a sequence, once per occurrence of the document. Null texts count as empty."""
    return packing_plan(docs)


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final output is retained in storage."""
    docs = read_documents(spark, sf_dir)
    with workspace(spark, "stages") as checkpoint:
        for _, transform in PIPELINE_STAGES:
            with scratch_run(spark):
                docs = checkpoint(transform(spark, docs, sf_dir))
        return stage(docs, "packed")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="a new folder for the placed pieces")
    args = parser.parse_args()
    spark = get_or_create_session("corpus-pipeline")
    with scratch_run(spark):
        run(spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
