"""Apportionment: capped proportional allocation, and integer allocation by the Sainte-Lague method."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def allocate_capped_shares(
    parties: DataFrame,
    party_col: str,
    weight_col: str,
    cap_col: str,
    total_col: str,
    share_col: str,
) -> DataFrame:
    """Add ``share_col``: ``total_col`` allocated by ``weight_col``, with any excess over ``cap_col`` redistributed.

    Parties reach their caps in order of cap-to-weight ratio. Assuming that exactly the preceding parties are capped
    gives each party a lower bound on the share per unit of weight, and the maximum of these bounds is the true value.
    ``parties`` must have one row per ``party_col`` value, and weights must be non-negative.
    """
    window = Window.orderBy(
        F.try_divide(cap_col, weight_col).asc_nulls_last(), party_col
    )
    preceding_caps = F.coalesce(
        F.sum(cap_col).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_weight = (
        F.sum(weight_col).over(full_window)
        - F.sum(weight_col).over(window)
        + F.col(weight_col)
    )
    share_per_weight = F.when(
        F.col(weight_col) > 0,
        F.try_divide(F.col(total_col) - preceding_caps, remaining_weight),
    )
    return parties.withColumn(share_col, share_per_weight).withColumn(
        share_col,
        F.least(
            F.col(cap_col),
            F.col(weight_col)
            * F.coalesce(F.max(share_col).over(full_window), F.lit(0)),
        ).cast("double"),
    )


def allocate_sainte_lague(
    parties: DataFrame,
    group_cols: Sequence[str],
    party_col: str,
    votes_col: str,
    total_seats_col: str,
    seats_col: str,
) -> DataFrame:
    """Add ``seats_col``: each party's allocation of ``total_seats_col`` within its group, defined by ``group_cols``.

    Seats go to the highest quotients ``votes / 1, votes / 3, votes / 5, ...``, and ties to the lowest ``party_col``.
    The last winning quotient lies in a known range, so only about three candidate seats per party are generated and
    ranked, regardless of the total. A party without votes gets no seat.
    """
    window = Window.partitionBy(*group_cols)
    vote_share = F.coalesce(
        F.try_divide(votes_col, F.sum(votes_col).over(window)), F.lit(0.0)
    )
    margin = F.count("*").over(window) / 2
    with_bounds = parties.withColumns(
        {
            "_certain": F.greatest(
                F.floor(vote_share * (F.col(total_seats_col) - margin)), F.lit(0)
            ),
            "_possible": F.ceil(vote_share * (F.col(total_seats_col) + margin)),
        }
    ).withColumn("_open", F.col(total_seats_col) - F.sum("_certain").over(window))
    candidates = with_bounds.withColumn(
        "_held", F.explode(F.sequence("_certain", "_possible"))
    )
    rank = F.row_number().over(
        window.orderBy((F.col(votes_col) / (2 * F.col("_held") + 1)).desc(), party_col)
    )
    return (
        candidates.withColumn("_won", (rank <= F.col("_open")) & (F.col(votes_col) > 0))
        .groupBy(*parties.columns)
        .agg((F.min("_certain") + F.count_if("_won")).alias(seats_col))
    )
