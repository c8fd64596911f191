"""Detect communities of accounts that transact mostly with each other.

Implements the Louvain method (Blondel et al., "Fast unfolding of communities in large networks", 2008) with
synchronous updates: nodes move to the neighbouring community with the highest modularity gain, each community is
contracted into a single node, and the process repeats on the contracted graph.
"""

import math
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.functions.money import or_zero
from kopeck.graph.edges import to_bidirectional, to_undirected
from kopeck.graph.merging import (
    resolve_final_labels,
    label_by_min_node,
    relabel_edges,
    join_edge_labels,
)
from kopeck.operators.joins import lookup_join, skew_join
from kopeck.operators.rows import union_all
from kopeck.reports import report
from kopeck.scratch import Store, stage, workspace

EDGES_PER_TASK = 2_000_000


def find_communities(
    flows: DataFrame,
    resolution: float = 1.0,
    min_gain: float = 0.005,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Assign each account in ``flows`` (``payer``, ``payee``, ``weight``) to a community.

    A community's id is its lowest account id. ``internal_share`` is the fraction of an account's inflows and outflows
    that stays within its community. A higher ``resolution`` gives smaller communities. Nodes move until an iteration
    improves modularity by at most ``min_gain``, and communities are merged until the same holds for a whole level.
    """
    with workspace(flows.sparkSession, "communities") as checkpoint:
        edges = original_edges = checkpoint(
            _sum_edge_weights(to_undirected(flows, "payer", "payee"))
        )
        label_maps = []
        for level in count():
            labels, initial_modularity, modularity = _optimise_modularity(
                edges, checkpoint, level, resolution, min_gain, edges_per_task
            )
            label_maps.append(labels)
            if modularity - initial_modularity <= min_gain:
                break
            edges = checkpoint(_sum_edge_weights(relabel_edges(edges, labels)))
        report(
            f"communities have modularity {modularity:.3f} after {len(label_maps)} merges"
        )
        return stage(
            _add_community_stats(
                checkpoint(resolve_final_labels(label_maps)), original_edges
            ),
            "communities",
        )


def _optimise_modularity(
    edges: DataFrame,
    checkpoint: Store,
    level: int,
    resolution: float,
    min_gain: float,
    edges_per_task: int,
) -> tuple[DataFrame, float, float]:
    """Return the nodes with their best ``label``, and the modularity before and after optimisation.

    Edges are partitioned once, with high-degree nodes split across shards, so each iteration sends only labels to
    them. Node strength is denormalised onto the edges to avoid broadcasting the full node table in each iteration.
    """
    node_stats = (
        to_bidirectional(edges)
        .groupBy("node")
        .agg(F.sum("weight").alias("strength"), F.count("*").alias("ends"))
    )
    nodes = checkpoint(
        node_stats.withColumns(
            {"label": F.col("node"), "shards": F.ceil(F.col("ends") / edges_per_task)}
        )
    )
    total_strength, total_degree = nodes.agg(F.sum("strength"), F.sum("ends")).first()
    if not total_strength:
        return nodes, 0.0, 0.0
    hubs = checkpoint(
        nodes.where("shards > 1").select(F.col("node").alias("neighbour"), "shards")
    )
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_degree / edges_per_task),
    )
    directed = to_bidirectional(edges)
    with_strengths = lookup_join(
        directed,
        nodes.select("node", "strength"),
        "node",
        "inner",
        source=nodes,
        census=directed,
    )
    shard = or_zero(F.pmod(F.xxhash64("node"), "shards"))
    sharded_edges = (
        lookup_join(with_strengths, hubs, "neighbour")
        .select("node", "strength", "neighbour", "weight", shard.alias("shard"))
        .repartition(num_partitions, "neighbour", "shard")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        # The planner only sees a cached table's partitioning once the cache is materialised.
        sharded_edges.count()
        members, history = nodes, []
        while len(history) < 2 or history[-1][0] - history[-2][0] > min_gain:
            random_move = F.lit(bool(history)) & (
                F.xxhash64("node", F.lit(level), F.lit(len(history))) > 0
            )
            updated_members = checkpoint(
                _moved(members, sharded_edges, resolution / total_strength, random_move)
            )
            history.append(
                (
                    updated_members.agg(F.sum("worth_before")).first()[0]
                    / total_strength,
                    members,
                )
            )
            members = updated_members
    finally:
        sharded_edges.unpersist()
    modularity, best_members = max(history, key=lambda entry: entry[0])
    return best_members, history[0][0], modularity


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("low", "high").agg(F.sum("weight").alias("weight"))


def _moved(
    members: DataFrame, ends: DataFrame, penalty: float, coin: Column
) -> DataFrame:
    """Run one local-moving iteration. ``worth_before`` is a node's prior modularity contribution, in weight units.

    Synchronous updates could make two nodes swap communities indefinitely, so a node only moves to its best candidate
    if that community has a higher total strength than its own, or if the random flag ``coin`` is true. The best
    candidate is selected with a regular aggregation, even for high-degree nodes.
    """
    totals = members.groupBy("label").agg(F.sum("strength").alias("total"))
    with_totals = skew_join(members, totals, ["label"])
    all_shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    neighbour_labels = with_totals.select(
        F.col("node").alias("neighbour"), "label", "total", all_shards
    )
    labelled_edges = ends.join(
        neighbour_labels.hint("shuffle_hash"), ["neighbour", "shard"]
    )
    is_self_loop = F.col("node") == F.col("neighbour")
    candidates = (
        union_all(
            [
                labelled_edges,
                with_totals.select("node", "strength", "label", "total", "shards"),
            ]
        )
        .groupBy("node", "strength", "label")
        .agg(
            or_zero(F.sum(F.when(~is_self_loop, F.col("weight")))).alias("weight"),
            or_zero(F.sum(F.when(is_self_loop, F.col("weight")))).alias("loop"),
            F.max("total").alias("total"),
            F.max("shards").alias("shards"),
        )
    )

    is_current = F.isnotnull("shards")
    strength = F.col("strength")
    total = F.col("total")
    total_without_node = F.when(is_current, total - strength).otherwise(total)
    # A small jitter derived only from the label breaks ties consistently across nodes.
    jitter = 1 + F.hash("label") * 1e-18
    gain = (F.col("weight") - penalty * strength * total_without_node) * jitter
    community_strength = total * jitter

    def get_current(value: Column) -> Column:
        return F.max(F.when(is_current, value))

    should_move = (
        F.max_by(community_strength, gain) > get_current(community_strength)
    ) | coin
    return candidates.groupBy("node", "strength").agg(
        F.when(should_move, F.max_by("label", gain))
        .otherwise(get_current(F.col("label")))
        .alias("label"),
        F.max("shards").alias("shards"),
        get_current(F.col("weight") + F.col("loop") - penalty * strength * total).alias(
            "worth_before"
        ),
    )


def _add_community_stats(labels: DataFrame, edges: DataFrame) -> DataFrame:
    internal_weight = F.when(F.col("low_label") == F.col("high_label"), F.col("weight"))
    shares = (
        to_bidirectional(join_edge_labels(edges, labels))
        .groupBy("node")
        .agg(or_zero(F.sum(internal_weight)) / F.sum("weight"))
    )
    with_stats = label_by_min_node(labels).join(shares, "node")
    return with_stats.toDF(
        "account_id", "community_id", "community_size", "internal_share"
    )
