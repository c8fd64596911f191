"""Convert between export files and a table of numbered lines (``file_name``, ``line_no``, ``line_text``).

The table archives the raw exports, and reports of malformed lines reference it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kopeck.functions.columns import any_of
from kopeck.operators.joins import lookup_join
from kopeck.scratch import Store, stage
from kopeck.sources import files
from kopeck.sources.exports import ALL_KINDS, ExportKind, file_pattern, source_file_name
from kopeck.sources.schemas import TEXT, schema
from kopeck.sources.tables import read_paths

LINES_PER_PART = 250_000


def read_lines(
    spark: SparkSession, folder: str, materialize: Store = stage
) -> DataFrame:
    """Read the export files in ``folder`` as numbered lines. Each part file is numbered separately.

    Large files are read in input splits as usual. Each split numbers its own lines, offset by the line count of
    the preceding splits. The lines are staged with ``materialize`` first, so that split boundaries cannot change
    between counting and numbering.
    """
    paths = files.glob_paths(spark, file_pattern(folder, *ALL_KINDS))
    if not paths:
        raise FileNotFoundError(f"no export file in {folder}")
    raw_lines = read_paths(
        spark, paths, schema(value=TEXT), "text", recursiveFileLookup="true"
    )
    staged_lines = materialize(
        raw_lines.select(
            source_file_name().alias("file_name"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("path").orderBy("split"))
    offsets = (
        staged_lines.groupBy("path", "split")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "path", "split", (cumulative_lines - F.col("last_position")).alias("shift")
        )
    )
    line_no = F.col("position") + F.col("shift")
    return lookup_join(staged_lines, offsets, ["path", "split"]).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )


def restore_files(
    lines: DataFrame,
    folder: str,
    kinds: Sequence[ExportKind] = ALL_KINDS,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Restore the archived files of ``kinds`` into a new ``folder`` that the export readers can load.

    Each file becomes a folder of part files, so that no single task has to write a huge file. Readers skip the first
    line of every part, so a header is added to each part after the one with the original header.
    """
    selected_lines = lines.where(any_of(is_of_kind(kind) for kind in kinds))
    parts = selected_lines.withColumn(
        "part", F.expr(f"line_no div {int(lines_per_part)}")
    )
    header = F.coalesce(
        *[F.when(is_of_kind(kind), ";".join(kind.headings)) for kind in kinds]
    )
    headers = (
        parts.where(~_is_blank())
        .select("file_name", "part")
        .distinct()
        .withColumn("first_part", F.min("part").over(Window.partitionBy("file_name")))
        .where(F.col("part") > F.col("first_part"))
        .select(
            "file_name",
            "part",
            F.lit(None).cast("long").alias("line_no"),
            header.alias("line_text"),
        )
    )
    (
        parts.unionByName(headers)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .text(folder)
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Return only the data lines, dropping blank lines and each file's header."""
    non_blank_lines = lines.where(~_is_blank())
    headers = stage(
        non_blank_lines.groupBy("file_name").agg(F.min("line_no").alias("header_no")),
        "headers",
    )
    with_header_no = lookup_join(non_blank_lines, headers, "file_name", "inner")
    return with_header_no.where(F.col("line_no") > F.col("header_no")).drop("header_no")


def is_of_kind(kind: ExportKind) -> Column:
    """Return a predicate that matches lines from files of ``kind``."""
    return F.col("file_name").startswith(kind.prefix)


def _is_blank() -> Column:
    text = F.col("line_text")
    is_bom_only = (F.col("line_no") == 1) & text.rlike(r"\A\x{FEFF}[\x00-\x20]*\z")
    return text.rlike(r"\A[\x00-\x20]*\z") | is_bom_only
