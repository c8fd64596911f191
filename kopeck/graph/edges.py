"""Build payment graph edges from ledger operations."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.operators.rows import filter_without_pushdown


def build_transfer_edges(
    operations: DataFrame, excluded_ids: Collection[int] = ()
) -> DataFrame:
    """Return operations as ``payer``-``payee`` edges, dropping self-transfers and any involving ``excluded_ids``."""
    payer, payee = F.col("payer"), F.col("payee")
    edges = operations.withColumnsRenamed(
        {"account_db": "payer", "account_cr": "payee"}
    )
    return edges.where(
        (payer != payee)
        & ~payer.isin(list(excluded_ids))
        & ~payee.isin(list(excluded_ids))
    )


def aggregate_rouble_flows(
    operations: DataFrame, excluded_ids: Collection[int] = ()
) -> DataFrame:
    """Sum the positive ``rub_amount`` values per payer and payee into a ``weight`` column of type double."""
    positive_edges = filter_without_pushdown(
        build_transfer_edges(operations, excluded_ids), F.col("rub_amount") > 0
    )
    return positive_edges.groupBy("payer", "payee").agg(
        F.sum("rub_amount").cast("double").alias("weight")
    )


def to_undirected(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Add ``low`` and ``high`` columns holding each edge's endpoints in sorted order."""
    return edges.withColumns(
        {"low": F.least(src_col, dst_col), "high": F.greatest(src_col, dst_col)}
    )


def to_bidirectional(edges: DataFrame) -> DataFrame:
    """Expand each ``low``-``high`` edge into two ``node``-``neighbour`` rows, one per direction."""
    endpoints = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "node", "neighbour"
    )
    return edges.select(endpoints, "*").drop("low", "high")
