"""Remove exact and near-duplicate lines across the corpus, keeping the first occurrence.

Identical lines are first deduplicated by a 128-bit digest. This happens map-side before the shuffle, so a line shared
by most documents causes no skew. The distinct lines are then matched by :mod:`kopeck.llm.edit_join`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.graph.groups import connected_components
from kopeck.llm.corpus import WORD_CHARACTER, doc_id, text_or_empty
from kopeck.llm.edit_join import (
    LINES_PER_BLOCK,
    EditLimit,
    assign_candidate_buckets,
    segment_keys,
    split_large_buckets,
    verify_candidate_links,
)
from kopeck.operators.joins import lookup_join, skew_join
from kopeck.operators.rows import first_row_per_group
from kopeck.scratch import Store, stage, workspace
from kopeck.session import overridden

_DOCUMENT_KEYS = ["unnamed", "id_or_zero", "text_hash"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "line_no"]
_DIGEST_COLUMNS = ["digest_1", "digest_2"]
# Whole-stage codegen puts the segment keys in one method too large to JIT-compile; this limit makes Spark split it.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def dedup_lines(
    docs: DataFrame,
    limit: EditLimit = EditLimit(),
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` without duplicate lines, and the counts ``n_lines`` and ``n_removed``.

    Text is split on line feeds. Lines that match within ``limit``, directly or transitively, form a cluster. Only the
    first line of each cluster is kept, ordered by document id and then line number. Blank lines are always kept and
    are not counted.

    Null text is treated as empty, and neither texts nor lines are truncated. Null ids sort last, and ties on id are
    broken by text hash. Duplicate rows are treated as one document and get the same result. Empty input returns no
    rows, and other columns are ignored.
    """
    # Add the hash through explode; otherwise the generated code recomputes it for every line of the text.
    keyed_df = (
        docs.select(doc_id(), text_or_empty().alias("text"))
        .withColumns(
            {
                "unnamed": F.isnull("doc_id"),
                "id_or_zero": F.coalesce("doc_id", F.lit(0)),
            }
        )
        .withColumn("text_hash", F.explode(F.array(F.xxhash64("text"))))
    )
    with workspace(docs.sparkSession, "lines") as materialize, overridden(
        docs.sparkSession, _CODEGEN_CONF
    ):
        first_occurrences_df = _get_first_occurrences(
            _explode_lines(keyed_df), limit, lines_per_block, materialize
        )
        retained_df = stage(
            first_occurrences_df.groupBy(_DOCUMENT_KEYS).agg(
                F.collect_list("line_no").alias("staying")
            ),
            "lines",
        )
    lines = F.col("lines")
    retained_indices = F.coalesce("staying", F.array())
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(~_has_word(line), i))
    )
    n_lines = (F.size(lines) - F.size("blank")).cast("long")
    return (
        lookup_join(keyed_df, retained_df, _DOCUMENT_KEYS)
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("blank", blank_indices)
        .select(
            "doc_id",
            F.array_join(
                F.transform(
                    F.sort_array(F.concat(retained_indices, "blank")),
                    lambda i: lines[i],
                ),
                "\n",
            ).alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - F.size(retained_indices)).alias("n_removed"),
        )
    )


def _explode_lines(keyed_df: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position and digest."""
    lines_df = keyed_df.select(
        *_DOCUMENT_KEYS, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    digest_exprs = {name: F.xxhash64(F.lit(name), "line") for name in _DIGEST_COLUMNS}
    return lines_df.where(_has_word(F.col("line"))).withColumns(digest_exprs)


def _get_first_occurrences(
    lines_df: DataFrame, limit: EditLimit, lines_per_block: int, materialize: Store
) -> DataFrame:
    signatures_df = lines_df.withColumn("length", F.length("line")).select(
        *_DIGEST_COLUMNS,
        *_POSITION_KEYS,
        "length",
        segment_keys(F.col("line"), F.col("length"), limit).alias("keys")
    )
    distinct_df = materialize(
        first_row_per_group(signatures_df, _DIGEST_COLUMNS, _POSITION_KEYS).withColumn(
            "line_id", F.monotonically_increasing_id()
        )
    )
    bucketed_df = assign_candidate_buckets(
        distinct_df.select("line_id", *_DIGEST_COLUMNS, "length", "keys"),
        limit,
        lines_per_block,
        materialize,
    )
    digests_df = bucketed_df.select(_DIGEST_COLUMNS).distinct()
    candidate_lines_df = lookup_join(
        lines_df.select(*_DIGEST_COLUMNS, "line"),
        digests_df,
        _DIGEST_COLUMNS,
        "left_semi",
        source=bucketed_df,
    )
    candidates_df = split_large_buckets(
        skew_join(bucketed_df, candidate_lines_df.distinct(), _DIGEST_COLUMNS),
        limit,
        lines_per_block,
        materialize,
    )
    links_df = materialize(verify_candidate_links(candidates_df, limit))
    positions_df = distinct_df.select("line_id", *_POSITION_KEYS)
    clusters_df = connected_components(links_df).toDF("line_id", "label")
    representatives_df = first_row_per_group(
        lookup_join(positions_df, clusters_df, "line_id", "inner"),
        ["label"],
        _POSITION_KEYS,
    )
    return lookup_join(positions_df, clusters_df, "line_id", "left_anti").unionByName(
        representatives_df.drop("label")
    )


def _has_word(line: Column) -> Column:
    return line.rlike(WORD_CHARACTER)
