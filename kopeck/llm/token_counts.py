"""Token statistics from an exact histogram of document lengths.

The corpus is tokenized once, and only the document count per length is shuffled. The histogram and its suffix sums
give the exact token total, median document length and tokens retained at any context limit without rereading the
texts. A corpus of ``n`` tokens has at most ``sqrt(2 * n) + 1`` distinct lengths.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kopeck.llm.corpus import doc_id, text_or_empty
from kopeck.llm.tokenizing import make_encoder_factory
from kopeck.operators.joins import lookup_join
from kopeck.scratch import stage

_LENGTHS_PER_BAND = 256


def compute_token_lengths(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row, using the file at ``tokenizer_path`` and adding no special tokens."""
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [ids.value_lengths() for ids in get_encoder().encode(texts)]
        )

    return docs.select(doc_id(), count_tokens(text_or_empty()).alias("n_tokens"))


def build_length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Build a histogram with one row per distinct document length, ``n_tokens``.

    Each row has the document count ``n_docs``, the suffix sums ``docs_at_least`` and ``tokens_at_least``,
    ``quantile`` (the fraction of documents of this length or shorter), ``truncated_tokens`` (the corpus size after
    truncating documents to this length), ``total_docs`` and ``total_tokens``.

    Null and empty texts have length 0, and long texts are tokenized in full. Documents of equal length share a row,
    and duplicate rows are counted individually. Empty input returns no rows. Only the text is used, so ids may be null.
    """
    counts = stage(
        compute_token_lengths(docs, tokenizer_path)
        .groupBy("n_tokens")
        .agg(F.count("*").alias("n_docs")),
        "lengths",
    )
    banded = counts.withColumns(
        {
            "band": F.floor(F.col("n_tokens") / _LENGTHS_PER_BAND),
            "tokens": F.col("n_tokens") * F.col("n_docs"),
        }
    )
    # Compute suffix sums within each length band and then across bands, so no single task sorts the whole histogram.
    descending_window = Window.orderBy(F.desc("band"))
    global_window = Window.partitionBy()
    band_totals = (
        banded.groupBy("band")
        .agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens"))
        .select(
            "band",
            *[
                (F.sum(metric).over(descending_window) - F.col(metric)).alias(
                    f"{metric}_above"
                )
                for metric in ("docs", "tokens")
            ],
            *[
                F.sum(metric).over(global_window).alias(f"total_{metric}")
                for metric in ("docs", "tokens")
            ],
        )
    )
    band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    docs_at_least = F.col("docs_at_least")
    tokens_at_least = F.col("tokens_at_least")
    suffix_sums = lookup_join(
        banded, band_totals, "band", "inner", source=counts
    ).withColumns(
        {
            "docs_at_least": F.col("docs_above") + F.sum("n_docs").over(band_window),
            "tokens_at_least": F.col("tokens_above")
            + F.sum("tokens").over(band_window),
        }
    )
    return suffix_sums.select(
        "n_tokens",
        "n_docs",
        docs_at_least,
        tokens_at_least,
        (
            (F.col("total_docs") - docs_at_least + F.col("n_docs"))
            / F.col("total_docs")
        ).alias("quantile"),
        (
            F.col("total_tokens") - tokens_at_least + F.col("n_tokens") * docs_at_least
        ).alias("truncated_tokens"),
        "total_docs",
        "total_tokens",
    )


def compute_truncation_totals(
    histogram: DataFrame, context_limits: Sequence[int]
) -> DataFrame:
    """Return ``tokens_kept``, ``tokens_lost`` and ``docs_cut`` after truncation at each ``context_limit``."""
    exceeds_limit = F.col("n_tokens") > F.col("context_limit")
    truncated_docs = F.coalesce(
        F.max(F.when(exceeds_limit, F.col("docs_at_least"))), F.lit(0)
    )
    tokens_lost = (
        F.coalesce(F.max(F.when(exceeds_limit, F.col("tokens_at_least"))), F.lit(0))
        - F.col("context_limit") * truncated_docs
    )
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(context_limits)).cast("array<long>"))
        )
        .groupBy("context_limit")
        .agg(
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
            truncated_docs.alias("docs_cut"),
        )
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``n_tokens`` whose cumulative fraction of documents reaches each probability (``share``)."""
    decimal_probabilities = F.lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13, 12)>"
    )
    cumulative_docs = F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
    return (
        histogram.withColumn("share", F.explode(decimal_probabilities))
        .where(cumulative_docs >= F.col("share") * F.col("total_docs"))
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
