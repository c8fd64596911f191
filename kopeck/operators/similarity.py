"""Fuzzy matching of likely duplicate clients: same registration date and names within edit distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.functions.text import normalise_name
from kopeck.operators.joins import lookup_join, skew_join
from kopeck.operators.rows import filter_without_pushdown
from kopeck.scratch import stage

IDS_PER_BLOCK = 100


def find_similar_pairs(
    clients_df: DataFrame, ids_per_block: int = IDS_PER_BLOCK
) -> DataFrame:
    """Return all likely duplicate id pairs, with the minimum edit distance (0 or 1) between their normalised names.

    To avoid an all-pairs comparison within each date, distinct spellings are joined on shared signatures and only
    the matches are expanded to ids. When many ids share a spelling, the expansion is salted into blocks of about
    ``ids_per_block`` ids to distribute it across tasks.
    """
    normalised_df = clients_df.dropna(
        subset=["client_id", "client_name", "register_date"]
    ).select(
        "client_id", "register_date", normalise_name(F.col("client_name")).alias("name")
    )
    valid_df = filter_without_pushdown(normalised_df, F.col("name") != "").distinct()
    names_df = stage(
        valid_df.withColumn("spelling", F.xxhash64("register_date", "name")), "names"
    )
    spellings_df = names_df.groupBy("spelling", "register_date", "name").agg(
        F.count("*").alias("ids")
    )
    num_blocks = F.ceil(F.col("ids") / ids_per_block)

    left_df = skew_join(
        names_df, _find_edit_neighbours(spellings_df), ["spelling"]
    ).select(
        F.struct("client_id", "register_date", "name").alias("one"),
        F.col("neighbour").alias("spelling"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
    )
    right_df = lookup_join(
        names_df,
        spellings_df.select("spelling", "ids"),
        "spelling",
        "inner",
        source=names_df,
    ).select(
        F.struct("client_id", "register_date", "name").alias("other"),
        "spelling",
        F.pmod(F.xxhash64("client_id"), num_blocks).alias("block"),
    )
    # The join has a small input but a high fan-out, so set the partition count to prevent AQE coalescing.
    num_partitions = clients_df.sparkSession.sparkContext.defaultParallelism
    pairs_df = left_df.repartition(num_partitions, "spelling", "block").join(
        right_df.hint("merge"), ["spelling", "block"]
    )

    distance = F.levenshtein("one.name", "other.name", threshold=1)
    left_id = F.col("one.client_id")
    right_id = F.col("other.client_id")
    is_new_pair = F.when(
        F.col("one.name") == F.col("other.name"), left_id < right_id
    ).otherwise(left_id != right_id)
    return (
        pairs_df.where(
            is_new_pair
            & (F.col("one.register_date") == F.col("other.register_date"))
            & (distance >= 0)
        )
        .groupBy(
            F.least(left_id, right_id).alias("client_id_a"),
            F.greatest(left_id, right_id).alias("client_id_b"),
        )
        .agg(F.min(distance).alias("distance"))
    )


def _find_edit_neighbours(spellings_df: DataFrame) -> DataFrame:
    """Pair each ``spelling`` with every ``neighbour`` within edit distance 1 and that neighbour's ``ids`` count.

    Signatures are hashes of the full name (cut 0) and of each single-character deletion. Two names differ by a
    substitution if they match after deleting the same position, and by an insertion if a deletion from one equals
    the other. Every candidate is therefore a match, except for hash collisions, which the caller filters out.
    """
    delete_pos = F.col("cut")
    variant = F.when(delete_pos == 0, F.col("name")).otherwise(
        F.overlay("name", F.lit(""), delete_pos, F.lit(1))
    )
    signatures_df = spellings_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length("name")))
    ).select(
        F.xxhash64("register_date", variant).alias("signature"),
        "spelling",
        "cut",
        "ids",
    )
    neighbours_df = signatures_df.toDF("signature", "neighbour", "neighbour_cut", "ids")
    spelling = F.col("spelling")
    neighbour = F.col("neighbour")
    neighbour_delete_pos = F.col("neighbour_cut")
    is_duplicate = (delete_pos == 0) & (neighbour_delete_pos == 0) & (F.col("ids") > 1)
    is_substitution = (
        (delete_pos > 0) & (delete_pos == neighbour_delete_pos) & (spelling < neighbour)
    )
    is_insertion = (delete_pos > 0) & (neighbour_delete_pos == 0)
    # Force a sort-merge join: the planner cannot estimate the explode's output size and might broadcast this side.
    matches_df = (
        signatures_df.drop("ids")
        .join(neighbours_df.hint("merge"), "signature")
        .where(is_duplicate | is_substitution | is_insertion)
    )
    return matches_df.select("spelling", "neighbour", "ids").distinct()
