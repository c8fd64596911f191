"""Find connected components of accounts linked by recurring payments."""

import random
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.bank import TECHNICAL_ACCOUNTS
from kopeck.graph.edges import build_transfer_edges, to_bidirectional, to_undirected
from kopeck.graph.merging import resolve_final_labels, label_by_min_node
from kopeck.scratch import stage, workspace

EDGES_PER_CHUNK = 2_000_000

_Batches = Iterator[pa.RecordBatch]


def find_connected_groups(
    operations: DataFrame,
    min_dates: int = 3,
    excluded_ids: Collection[int] = TECHNICAL_ACCOUNTS,
) -> DataFrame:
    """Return each linked account with its group id (the lowest account id in the group) and group size.

    Two accounts are linked if they have operations in either direction on at least ``min_dates`` distinct dates.
    """
    edges = (
        to_undirected(build_transfer_edges(operations, excluded_ids), "payer", "payee")
        .groupBy("low", "high")
        .agg(F.count_distinct("date_op").alias("dates"))
        .where(F.col("dates") >= min_dates)
        .select("low", "high")
    )
    return label_by_min_node(connected_components(edges)).toDF(
        "account_id", "group_id", "group_size"
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Assign each ``node`` in the ``low``-``high`` edges a ``label`` that uniquely identifies its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020) on chunks of edges. Edges are partitioned by node, with high-degree nodes split across tasks. Within a
    chunk, connected nodes are contracted into the first one in a random order that changes every iteration. A node
    that appears in several chunks links their roots, and those links form the smaller graph for the next
    iteration. Even a long path loses a constant fraction of its nodes per iteration.
    """
    with workspace(edges.sparkSession, "components") as checkpoint:
        label_maps = []
        while not label_maps or not edges.isEmpty():
            adjacency = to_bidirectional(edges.distinct()).hint("rebalance", "node")
            # Sort so that the chunks, and therefore the roots, are deterministic across task retries.
            node_roots = adjacency.sortWithinPartitions("node", "neighbour").mapInArrow(
                _make_root_finder(len(label_maps), edges_per_chunk),
                "node long, root long",
            )
            labels = checkpoint(
                node_roots.groupBy("node").agg(
                    F.min("root").alias("label"), F.collect_set("root").alias("roots")
                )
            )
            label_maps.append(labels)
            edges = labels.select(
                F.col("label").alias("low"), F.explode("roots").alias("high")
            ).where("low != high")
        return stage(resolve_final_labels(label_maps), "components")


def _make_root_finder(
    seed: int, edges_per_chunk: int
) -> Callable[[_Batches], _Batches]:
    """Build the ``mapInArrow`` function. It is self-contained, so executors do not need this package installed."""
    # Multiplying by an odd number permutes the 64-bit integers.
    multiplier = np.uint64(random.Random(seed).getrandbits(64) | 1)

    def find_chunk_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [
                batch[name].to_numpy()
                for name in ("node", "neighbour")
                for batch in chunk
            ]
        )
        _, first_indices, inverse = np.unique(
            endpoints.astype(np.uint64) * multiplier,
            return_index=True,
            return_inverse=True,
        )
        nodes, (src, dst) = endpoints[first_indices], np.split(inverse, 2)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        return pa.record_batch({"node": nodes, "root": nodes[root]})

    def find_roots(batches: _Batches) -> _Batches:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield find_chunk_roots(chunk)
                chunk = []
        if chunk:
            yield find_chunk_roots(chunk)

    return find_roots
