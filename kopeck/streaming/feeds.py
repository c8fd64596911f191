"""Streaming sources for the ledger's Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession

from kopeck.sources import files, schemas
from kopeck.sources.tables import create_file_stream_reader, read_parquet


def stream_ledger(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream operations from ``path``, which may be a Parquet landing folder or a single file."""
    # The file source treats a plain path as a folder, but a glob pattern can also match a file.
    parent, separator, name = files.escape_glob(path).rstrip("/").rpartition("/")
    return create_file_stream_reader(
        spark, schemas.OPERATIONS, files_per_batch
    ).parquet(f"{parent}{separator}{{{name}}}")


def replay_ledger(spark: SparkSession, path: str, batches: int) -> DataFrame:
    """Replay a stored ledger in place, in up to ``batches`` micro-batches of whole files, to backfill a job."""
    return stream_ledger(
        spark,
        path,
        files_per_batch(read_parquet(spark, path, schemas.OPERATIONS), batches),
    )


def files_per_batch(df: DataFrame, batches: int) -> int:
    """Return the files per trigger needed to process the input files of ``df`` in up to ``batches`` micro-batches."""
    return math.ceil(len(df.inputFiles()) / batches)
