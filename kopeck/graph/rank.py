"""Weighted PageRank over the payment graph.

Each score is the sum of a component common to all accounts and the contributions of the account's payers. The
common component includes the scores of dangling nodes (accounts without payees), which the usual formulation sums
with an action after every iteration. Here it is modelled as one extra node. Each iteration is then one join and
one aggregation, the edges keep their partitioning, and only scores are shuffled.
"""

import math
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.functions.columns import map_get_or_default
from kopeck.functions.money import or_zero
from kopeck.operators.joins import lookup_join
from kopeck.operators.rows import union_all
from kopeck.scratch import Store, stage, workspace
from kopeck.session import overridden

EDGES_PER_TASK = 2_000_000
_CHECKPOINT_INTERVAL = 5

# The common node has a null account. Joins match it on a flag, as null join keys would not match.
_SHARD_KEYS = ["node", "is_common", "shard"]


def page_rank(
    flows: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute the ``score`` of each ``account_id`` in ``flows`` (``payer``, ``payee``, ``weight``); scores average 1.

    Scores start at 1. In each iteration an account distributes its score to its payees by weight, or evenly to all
    accounts if it has none. Its new score is ``1 - damping`` plus ``damping`` times its incoming contributions.
    """
    with workspace(flows.sparkSession, "rank") as materialise:
        flows = materialise(flows)
        endpoints = union_all(
            [
                flows.select("payer", "weight"),
                flows.select(F.col("payee").alias("payer")),
            ]
        )
        accounts = materialise(
            endpoints.groupBy("payer").agg(
                F.sum("weight").alias("paid"), F.count("weight").alias("edges")
            )
        )
        partial_scores = _compute_partial_scores(
            flows, accounts, materialise, iterations, damping, edges_per_task
        )
        common_score = partial_scores.where(F.isnull("payer")).first().part
        scores = accounts.join(partial_scores, "payer", "left").select(
            "payer", common_score + or_zero("part")
        )
        return stage(scores.toDF("account_id", "score"), "scores")


def _compute_partial_scores(
    flows: DataFrame,
    accounts: DataFrame,
    materialise: Store,
    iterations: int,
    damping: float,
    edges_per_task: int,
) -> DataFrame:
    """Compute each account's own score component (``part``), and the common component under a null ``payer``."""
    spark = flows.sparkSession
    # There is at most one hub per edges_per_task edges, which bounds the collected list.
    hub = F.when(F.col("edges") > edges_per_task, F.struct("payer", "edges"))
    account_count, flow_count, hubs = accounts.agg(
        F.count("*"), F.sum("edges"), F.collect_list(hub)
    ).first()
    num_nodes = max(account_count, 1)
    num_shards = _shard_count({**dict(hubs), None: num_nodes}, edges_per_task)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(((flow_count or 0) + num_nodes) / edges_per_task),
    )
    edges = (
        _add_shard_keys(
            _build_transitions(flows, accounts, num_nodes),
            F.pmod(F.hash("payee"), num_shards),
        )
        .drop("payer")
        .repartition(num_partitions, *_SHARD_KEYS)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        # The planner sees the partitioning of a cached table only once it is materialised.
        edges.count()
        partial_scores = spark.range(1).select(
            F.lit(None).cast("long").alias("payer"), F.lit(1.0).alias("part")
        )
        # All iterations have the same balanced plan, so AQE replanning after every shuffle would only add overhead.
        with overridden(
            spark,
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": str(num_partitions),
            },
        ):
            for remaining in reversed(range(iterations)):
                partial_scores = _propagate_scores(
                    partial_scores, edges, num_shards, damping
                )
                if remaining % _CHECKPOINT_INTERVAL == 0:
                    partial_scores = materialise(partial_scores)
        return partial_scores
    finally:
        edges.unpersist()


def _build_transitions(
    flows: DataFrame, accounts: DataFrame, num_nodes: int
) -> DataFrame:
    """Return the transition weight (``share``) from each ``payer`` to each ``payee``; null is the common node."""
    out_weights = accounts.select("payer", "paid")
    with_totals = lookup_join(
        flows, out_weights, "payer", "inner", source=accounts, census=flows
    )
    account_edges = union_all(
        [
            with_totals.withColumn("share", F.col("weight") / F.col("paid")),
            out_weights.where(F.isnull("paid")).withColumn(
                "share", F.lit(1 / num_nodes)
            ),
        ]
    )
    # Every account distributes the common component of its score with the same weights as its own component.
    common_self_loop = flows.sparkSession.range(1).select(F.lit(0.0).alias("share"))
    common_edges = (
        union_all([account_edges, common_self_loop])
        .groupBy("payee")
        .agg(F.sum("share").alias("share"))
    )
    return union_all([account_edges.select("payer", "payee", "share"), common_edges])


def _shard_count(out_degrees: Mapping[int | None, int], edges_per_task: int) -> Column:
    """Return the number of shards for a ``payer``: one, unless its ``out_degrees`` entry exceeds ``edges_per_task``."""
    shards_by_payer = {
        payer: math.ceil(degree / edges_per_task)
        for payer, degree in out_degrees.items()
    }
    common_shards = shards_by_payer.pop(None)
    return F.when(F.isnull("payer"), common_shards).otherwise(
        map_get_or_default(F.col("payer"), shards_by_payer, 1)
    )


def _add_shard_keys(df: DataFrame, shard: Column) -> DataFrame:
    return df.select(
        "*",
        or_zero("payer").alias("node"),
        F.isnull("payer").alias("is_common"),
        shard.alias("shard"),
    )


def _propagate_scores(
    partial_scores: DataFrame, edges: DataFrame, num_shards: Column, damping: float
) -> DataFrame:
    replicated_scores = _add_shard_keys(
        partial_scores, F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    teleport = F.when(F.isnull("payee"), 1 - damping).otherwise(0.0)
    return (
        edges.join(replicated_scores.hint("shuffle_hash"), _SHARD_KEYS)
        .groupBy("payee")
        .agg((teleport + damping * F.sum(F.col("share") * F.col("part"))).alias("part"))
        .withColumnRenamed("payee", "payer")
    )
