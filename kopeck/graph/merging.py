"""Graph contraction: merging nodes and mapping the original nodes to their final labels.

A mapping is a materialised table of each ``node`` and the ``label`` of the node that it is merged into.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.graph.edges import to_undirected
from kopeck.operators.joins import lookup_join


def join_edge_labels(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add the endpoint labels ``low_label`` and ``high_label`` to the ``low``-``high`` edges."""
    labelled = edges
    for endpoint in ("low", "high"):
        labels = mapping.select("node", "label").toDF(endpoint, f"{endpoint}_label")
        labelled = lookup_join(
            labelled, labels, endpoint, "inner", source=mapping, census=edges
        )
    return labelled


def relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels, keeping self-loops and parallel edges."""
    return to_undirected(
        join_edge_labels(edges, mapping), "low_label", "high_label"
    ).drop("low_label", "high_label")


def resolve_final_labels(mappings: Sequence[DataFrame]) -> DataFrame:
    """Return each node of the first mapping with its label after all mappings. Unmapped labels are unchanged.

    The mappings are composed in reverse, starting from the smallest, so the largest is joined only once.
    """
    labels = mappings[-1].select("node", "label")
    source = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = lookup_join(
            mapping,
            labels.toDF("label", "later_label"),
            "label",
            source=source,
            census=mapping,
        )
        labels = joined.select(
            "node", F.coalesce("later_label", "label").alias("label")
        )
        source = mapping
    return labels


def label_by_min_node(labels: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node (``lowest``) and node count (``size``) of its label."""
    groups = labels.groupBy("label").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return lookup_join(
        labels, groups, "label", "inner", source=labels, census=labels
    ).select("node", "lowest", "size")
