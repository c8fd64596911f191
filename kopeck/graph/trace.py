"""Temporal reachability: tracing funds from one account along payments in date order."""

from collections.abc import Collection
from datetime import date
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.bank import TAX_ACCOUNT
from kopeck.graph.edges import build_transfer_edges
from kopeck.operators.joins import lookup_join, row_count
from kopeck.operators.ledger import payments
from kopeck.scratch import stage, workspace


def trace_funds(
    operations: DataFrame,
    source: int,
    start_date: date,
    sink_accounts: Collection[int] = (TAX_ACCOUNT,),
) -> DataFrame:
    """Return the accounts reachable from ``source`` through payments in date order, on or after ``start_date``.

    ``first_date`` is the earliest arrival and ``min_hops`` the length of the shortest path; they may come from
    different paths. Outgoing payments of ``sink_accounts`` are not followed.

    After iteration k every account has its earliest arrival within k hops. Only accounts whose arrival has just
    improved can improve others, so the search runs until this frontier is empty, with no iteration limit.
    """
    eligible_operations = operations.where(
        (F.col("date_op") >= start_date)
        & ~F.col("account_db").isin(list(sink_accounts))
    )
    transfers = build_transfer_edges(payments(eligible_operations)).where(
        F.col("payee") != source
    )
    with workspace(operations.sparkSession, "trace") as materialise:
        # Sorting by payer lets the first iteration skip most data other than the source's own payments.
        edges = materialise(
            transfers.select("payer", "payee", "date_op")
            .distinct()
            .sortWithinPartitions("payer")
        )
        reached, frontier_edges = None, edges.where(F.col("payer") == source)
        for hops in count(1):
            reached = materialise(_expand_frontier(reached, frontier_edges, hops))
            frontier = reached.where("improved").select(
                F.col("account_id").alias("payer"), "first_date"
            )
            if row_count(frontier) == 0:
                return stage(reached.drop("improved"), "reached")
            frontier_edges = lookup_join(
                edges, frontier, "payer", "inner", census=edges
            ).where("date_op >= first_date")


def _expand_frontier(
    reached: DataFrame | None, frontier_edges: DataFrame, hops: int
) -> DataFrame:
    candidates = frontier_edges.select(
        F.col("payee").alias("account_id"),
        F.col("date_op").alias("first_date"),
        F.lit(hops).alias("min_hops"),
        F.lit(None).cast("date").alias("known_date"),
    )
    if reached is not None:
        candidates = candidates.unionByName(
            reached.drop("improved").withColumn("known_date", F.col("first_date"))
        )
    return candidates.groupBy("account_id").agg(
        F.min("first_date").alias("first_date"),
        F.min("min_hops").alias("min_hops"),
        (~F.equal_null(F.min("first_date"), F.min("known_date"))).alias("improved"),
    )
