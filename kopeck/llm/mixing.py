"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

1. Allocate the budget to sources by weight, capped at what each source can supply.
2. Split the budget into equal blocks and allocate them to sources by highest quotient. Allocate each source's blocks
   to its shards the same way, so every shard has an integer quota and can be sampled independently.
3. Treat each shard's documents, in seeded order, as a circular buffer and read its quota of consecutive blocks from a
   seeded offset, wrapping around as needed. Only the two ends of that range can split a document.

Everything runs as Spark expressions. Steps 1 and 2 work on one row per source or shard; a large source has many shards.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kopeck.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from kopeck.llm.corpus import doc_id, null_safe_key, text_or_empty, extract_words
from kopeck.operators.joins import lookup_join
from kopeck.scratch import stage

_MIN_BLOCKS_PER_SHARD = 1000


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling a weighted mix of sources.

    ``weights`` maps each source to its weight; unlisted sources get 0. A plain sequence is assigned cyclically to the
    sources in code point order, nulls last. ``budget`` is the size of the mix as a multiple of the corpus size, and
    ``max_repeats`` caps how often any word is sampled. Blocks have ``block_words`` words, or fewer if a shard would
    otherwise get under 1,000 blocks. Shards hold about ``shard_docs`` documents, or the square root of the source's
    document count if that is larger, which keeps both shard size and shard count small.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 0
    block_words: int = 1024
    shard_docs: int = 256

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0:
            raise ValueError(
                "a mix needs weights, and neither they nor the budget may be negative"
            )
        if min(self.max_repeats, self.block_words, self.shard_docs) < 1:
            raise ValueError(
                "max_repeats, block_words and shard_docs must be at least 1"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source`` for each row.

    Sizes are in words. ``target`` is the word count allocated to the row's source, and ``taken`` is the number of the
    row's words in the selected blocks, including repeats. ``copies`` is ``taken`` rounded to whole documents.

    Null or empty text has size 0 and is never sampled; long text is not truncated. A null source is its own source,
    and null ids are preserved. Duplicate rows are separate documents. Ties between sources are broken in code point
    order. Results are deterministic regardless of partitioning. Empty input returns no rows; other columns are ignored.
    """
    sizes_df = stage(_add_document_sizes(docs, config), "sizes")
    plan_df = _apply_quotas(sizes_df, sizes_df, config)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row, with all its columns, repeated ``copies`` times as computed by :func:`plan_mix`.

    The texts are read twice rather than materialized, and shuffled once, which leaves them in seeded order.
    """
    plan_df = _apply_quotas(
        _add_document_sizes(docs, config, F.struct("*").alias("row")),
        stage(_add_document_sizes(docs, config), "sizes"),
        config,
    )
    return plan_df.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _add_document_sizes(
    docs: DataFrame, config: MixConfig, *extra_cols: Column
) -> DataFrame:
    return docs.select(
        doc_id(),
        F.col("source").cast("string"),
        null_safe_key("source").alias("source_key"),
        F.size(extract_words(text_or_empty())).cast("long").alias("size"),
        F.xxhash64(F.lit(config.seed), doc_id(), text_or_empty()).alias("lot"),
        *extra_cols,
    )


def _apply_quotas(docs: DataFrame, sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Apply quotas to ``docs``, computing them from ``sizes_df``, a materialized table of the same documents."""
    source_quotas_df = stage(_compute_source_quotas(sizes_df, config), "sources")
    shard_counts_df = source_quotas_df.select("source_key", "shards")

    def assign_shards(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, shard_counts_df, "source_key", census=sizes_df
        ).withColumn("shard", F.pmod("lot", "shards"))

    shard_quotas_df = stage(
        _compute_shard_quotas(assign_shards(sizes_df), source_quotas_df), "shards"
    )
    return _select_blocks(
        lookup_join(assign_shards(docs), shard_quotas_df, ["source_key", "shard"]),
        config,
    )


def _compute_source_quotas(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, shard count and block count, along with the block size."""
    global_window = Window.partitionBy()
    sources_df = sizes_df.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.least(F.count("*") / config.shard_docs, F.sqrt(F.count("*")))).alias(
            "shards"
        ),
    )
    weighted_df = sources_df.withColumn(
        "place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    ).withColumns(
        {
            "weight": _source_weight(config),
            "supply": F.col("source_size") * config.max_repeats,
            "budget": F.sum("source_size").over(global_window) * float(config.budget),
        }
    )
    min_shard_target = F.min(
        F.when(F.col("target") > 0, F.col("target") / F.col("shards"))
    ).over(global_window)
    block_words = F.least(
        F.floor(min_shard_target / _MIN_BLOCKS_PER_SHARD), F.lit(config.block_words)
    )
    targets_df = (
        allocate_capped_shares(
            weighted_df, "place", "weight", "supply", "budget", "target"
        )
        .withColumn("block_words", F.greatest(block_words, F.lit(1)))
        .withColumn(
            "all_blocks",
            F.round(F.sum("target").over(global_window) / F.col("block_words")).cast(
                "long"
            ),
        )
    )
    return allocate_sainte_lague(
        targets_df, [], "place", "target", "all_blocks", "source_blocks"
    ).select(
        "source_key", "source_size", "target", "shards", "block_words", "source_blocks"
    )


def _source_weight(config: MixConfig) -> Column:
    if not isinstance(config.weights, Mapping):
        return F.lit([float(weight) for weight in config.weights])[
            (F.col("place") - 1) % len(config.weights)
        ]
    entries = [
        (source, float(weight))
        for source, weight in config.weights.items()
        if source is not None
    ]
    weight_map = F.create_map(*map(F.lit, chain.from_iterable(entries))).cast(
        "map<string, double>"
    )
    weight = F.when(F.isnull("source"), float(config.weights.get(None, 0))).otherwise(
        weight_map[F.col("source")]
    )
    return F.coalesce(weight, F.lit(0.0))


def _compute_shard_quotas(
    sharded_df: DataFrame, source_quotas_df: DataFrame
) -> DataFrame:
    """Compute each shard's size and block ``quota``, joined with its source-level totals."""
    shard_sizes_df = sharded_df.groupBy("source_key", "shard").agg(
        F.sum("size").alias("shard_size")
    )
    joined_df = lookup_join(
        shard_sizes_df, source_quotas_df.drop("shards"), "source_key", "inner"
    )
    return allocate_sainte_lague(
        joined_df, ["source_key"], "shard", "shard_size", "source_blocks", "quota"
    )


def _select_blocks(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``taken`` and ``copies`` based on each document's overlap with its shard's selected block range."""
    size = F.col("size")
    block_words = F.col("block_words")
    shard_size = F.greatest("shard_size", F.lit(1))
    shard_window = Window.partitionBy("source_key", "shard").orderBy(
        "lot", "doc_id", "size"
    )
    offset = (
        F.sum("size").over(
            shard_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - size
    )
    first_block = F.pmod(
        F.xxhash64(F.lit(config.seed), "source_key", "shard"),
        F.ceil(shard_size / block_words),
    )
    quota_words = F.least(
        F.col("quota") * block_words, F.col("shard_size") * config.max_repeats
    )
    full_passes = F.call_function("div", quota_words, shard_size)
    remainder = quota_words % shard_size
    # Offsets are relative to the range start, so a document that straddles it wraps into the next pass.
    begin, end = F.col("begin"), F.col("begin") + size
    remainder_overlap = F.greatest(
        F.least(end, remainder) - begin, F.lit(0)
    ) + F.greatest(F.least(end - shard_size, remainder), F.lit(0))
    return (
        docs.withColumn("begin", F.pmod(offset - first_block * block_words, shard_size))
        .withColumn("taken", full_passes * size + remainder_overlap)
        .withColumn(
            "copies",
            F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0)).cast("int"),
        )
    )
