"""Sort-based exact deduplication.

Normalised texts are range-partitioned on sampled boundaries. Spark's external sort then makes duplicates adjacent, and
each text is compared in full with the previous one. Equality is never decided by a hash.

The partition key holds only a prefix of the text, with its hash and id as tie-breakers. This keeps the sample small
regardless of text length, distributes texts with a common prefix, and lets a very large duplicate group span many
partitions. The few runs that may continue in another batch (open runs) are merged afterwards on their full text.
"""

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kopeck.llm.corpus import doc_id
from kopeck.operators.joins import lookup_join, skew_join
from kopeck.scratch import stage

KeepPolicy = Literal["smallest", "largest"]

_SPLITTER_CHARACTERS = 24


def normalise(text: Column) -> Column:
    """Normalise text for comparison: lowercase ASCII letters only, and replace null with an empty string."""
    return F.translate(
        F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase
    )


def find_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", carry: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    Texts of any length are duplicates if they are identical after :func:`normalise`; null and empty texts form one
    group. Exactly one row per group is ``kept``: the one with the smallest or largest id, according to ``keep``. Null
    ids rank last, and if ids tie, as with repeated rows, only one row is kept. Empty input returns no rows. Columns
    listed in ``carry`` are passed through; other columns are ignored.
    """
    runs = _sort_and_mark_runs(docs, F.struct(doc_id(), *carry), keep, with_text=False)
    passthrough_cols = [F.col("row")[name].alias(name) for name in carry]
    return _merge_open_runs(stage(runs, "runs"), keep).select(
        "row.doc_id", "keep_id", "group_size", "kept", *passthrough_cols
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns. Texts are shuffled once."""
    representatives = _sort_and_mark_runs(
        docs, F.struct("*"), keep, with_text=True
    ).where("kept")
    return (
        _merge_open_runs(stage(representatives, "runs"), keep)
        .where("kept")
        .select("row.*")
    )


def _sort_and_mark_runs(
    docs: DataFrame, row: Column, keep: KeepPolicy, with_text: bool
) -> DataFrame:
    """Sort ``docs`` and flag duplicates within each run of equal texts. Set ``with_text`` if ``row`` holds the text."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    keyed = docs.select(
        row.alias("row"), doc_id(), normalise(F.col("text")).alias("content")
    ).withColumns(
        {
            "head": F.substring("content", 1, _SPLITTER_CHARACTERS),
            "hash": _tie_breaker(F.col("content")),
        }
    )
    # Salt with the source partition id, which distributes even identical rows and is stable across task retries.
    partitioned = keyed.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        "head", "hash", "doc_id", "origin"
    )
    if with_text:
        # Normalising again is cheaper than shuffling every text twice.
        partitioned = partitioned.withColumn("content", normalise(F.col("row.text")))
    schema = (
        StructType([keyed.schema["row"]])
        .add("keep_id", "long")
        .add("group_size", "long")
        .add("kept", "boolean")
        .add("open_run", "long")
        .add("content", "string")
    )
    return (
        partitioned.select("row", "doc_id", "head", "hash", "content")
        .sortWithinPartitions("head", "hash", "content", *_keep_order("doc_id", keep))
        .mapInArrow(_mark_runs, schema)
    )


def _tie_breaker(content: Column) -> Column:
    """Return a sort key for texts with the same prefix. Any function of the content would give the same result."""
    return F.xxhash64(content)


def _keep_order(name: str, keep: KeepPolicy) -> list[Column]:
    """Return ascending sort keys that put the id to keep first and nulls last."""
    return [F.isnull(name), F.col(name) if keep == "smallest" else F.bitwise_not(name)]


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark runs of adjacent duplicates. Runs with the hash of the batch's first or last row get an ``open_run`` id."""
    next_run_id = TaskContext.get().partitionId() << 40
    for batch in filter(len, batches):
        content = batch["content"]
        hashes = batch["hash"].to_numpy()
        is_run_start = np.concatenate(
            [
                [True],
                pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False),
            ]
        )
        run_starts = np.flatnonzero(is_run_start)
        run_indices = np.cumsum(is_run_start) - 1
        is_closed = (hashes != hashes[0]) & (hashes != hashes[-1])
        yield pa.record_batch(
            {
                "row": batch["row"],
                "keep_id": batch["doc_id"].take(run_starts[run_indices]),
                "group_size": np.diff(run_starts, append=len(batch))[run_indices],
                "kept": is_run_start,
                "open_run": pa.array(next_run_id + run_indices, mask=is_closed),
                "content": content.take(
                    pa.array(np.arange(len(batch)), mask=is_closed | ~is_run_start)
                ),
            }
        )
        next_run_id += len(run_starts)


def _merge_open_runs(runs: DataFrame, keep: KeepPolicy) -> DataFrame:
    """Merge open runs with the same content, recomputing ``keep_id``, ``group_size`` and ``kept`` for each group."""
    open_runs = runs.where(F.isnotnull("open_run"))
    representatives = open_runs.where("kept")
    best_run = F.min_by(
        F.struct("keep_id", "open_run"),
        F.struct(*_keep_order("keep_id", keep), "open_run"),
    )
    groups = representatives.groupBy("content").agg(
        best_run.alias("best"), F.sum("group_size").alias("group_size")
    )
    run_lookup = skew_join(
        representatives.select("content", "open_run"), groups, ["content"]
    ).select(
        "open_run",
        "best.keep_id",
        "group_size",
        (F.col("best.open_run") == F.col("open_run")).alias("wins"),
    )
    merged = lookup_join(
        open_runs.select("open_run", "row", "kept"),
        stage(run_lookup, "open-runs"),
        "open_run",
        "inner",
    )
    columns = ["row", "keep_id", "group_size", "kept"]
    return (
        runs.where(F.isnull("open_run"))
        .select(columns)
        .unionByName(
            merged.withColumn("kept", F.col("kept") & F.col("wins")).select(columns)
        )
    )
