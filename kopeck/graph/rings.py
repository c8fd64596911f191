"""Ring detection: payment cycles from A to B to C and back to A within days, with only a small drop in amount.

A self-join of payments would pair every incoming payment of a high-degree account with every outgoing one.
Three optimisations avoid this without missing any ring:

* Payments are aggregated into *cells*: one per account pair, currency, day and narrow amount band. A band is
  narrower than the range allowed for a follow-up payment, so a cell has an amount in that range if and only if
  its minimum or maximum is in it.
* Each triangle of cells is enumerated only at its lowest-degree account, so hubs never pair their own cells.
* Cells are joined only to cells that are close in both date and amount.
"""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.bank import TECHNICAL_ACCOUNTS
from kopeck.functions.columns import all_of
from kopeck.graph.edges import build_transfer_edges
from kopeck.operators.joins import filter_and_reduce, lookup_join, skew_join
from kopeck.operators.ledger import payments
from kopeck.scratch import stage, workspace

_CELL_KEYS = ["payer", "payee", "currency", "day", "band"]
_CELLS_PER_SALT = 100_000


def find_rings(
    operations: DataFrame,
    max_days: int = 7,
    min_percent: int = 90,
    excluded: Collection[int] = TECHNICAL_ACCOUNTS,
) -> DataFrame:
    """Return each distinct payment from A to B with every C that closes a ring, and the earliest closing date.

    The three payments are in one currency and in date order, the last at most ``max_days`` after the first. The
    second and third are each between ``min_percent`` and 100 percent of the first.
    """
    if not 0 < min_percent < 100:
        raise ValueError("min_percent must lie strictly between 0 and 100")
    band_width = 0.99 * math.log(100 / min_percent)
    transfers = build_transfer_edges(
        payments(operations.dropna(subset="currency")), excluded
    ).withColumns(
        {"day": F.unix_date("date_op"), "band": F.floor(F.log("amount") / band_width)}
    )
    with workspace(operations.sparkSession, "rings") as materialise:
        cells = materialise(
            transfers.groupBy(_CELL_KEYS).agg(
                F.min("amount").alias("min"), F.max("amount").alias("max")
            )
        )
        degrees = materialise(
            cells.select(F.explode(F.array("payer", "payee")).alias("account"))
            .groupBy("account")
            .count()
        )
        triangles = _find_triangles(cells, degrees, reach={"day": max_days, "band": 2})
        start_cells = stage(_find_start_cells(triangles, max_days), "ring-openings")
    first_payments = filter_and_reduce(
        transfers,
        start_cells.select(_CELL_KEYS),
        "left_semi",
        lambda df: df.select(*_CELL_KEYS, "amount").distinct(),
        start_cells,
    )

    def in_range(follow_up_col: str) -> Column:
        return (F.col(follow_up_col) <= F.col("amount")) & (
            F.col(follow_up_col) * 100 >= F.col("amount") * min_percent
        )

    return (
        lookup_join(first_payments, start_cells, _CELL_KEYS, "inner")
        .where(
            (in_range("second_min") | in_range("second_max"))
            & (in_range("third_min") | in_range("third_max"))
        )
        .groupBy(
            F.col("payer").alias("account_a"),
            F.col("payee").alias("account_b"),
            "account_c",
            "currency",
            F.date_from_unix_date("day").alias("start_date"),
            "amount",
        )
        .agg(F.date_from_unix_date(F.min("third_day")).alias("end_date"))
    )


def _find_triangles(
    cells: DataFrame, degrees: DataFrame, reach: Mapping[str, int]
) -> DataFrame:
    """Find triangles of cells: ``into`` an account, ``out`` of it, and ``back`` from that payee to the first payer.

    Two high-degree accounts can be the endpoints of about as many paths as the lower of their degrees, so the join
    key for such a pair is salted by the intermediate account.
    """
    with_degrees = cells
    for endpoint in ("payer", "payee"):
        with_degrees = lookup_join(
            with_degrees,
            degrees.toDF(endpoint, f"{endpoint}_cells"),
            endpoint,
            "inner",
            source=degrees,
            census=cells,
        )
    payer_has_lower_degree = F.struct("payer_cells", "payer") < F.struct(
        "payee_cells", "payee"
    )
    cell = F.struct(*with_degrees.columns)

    def salt_count(left_degree_col: str, right_degree_col: str) -> Column:
        return F.ceil(F.least(left_degree_col, right_degree_col) / _CELLS_PER_SALT)

    incoming = with_degrees.where(~payer_has_lower_degree).select(
        F.col("payee").alias("payer"), "currency", cell.alias("into")
    )
    outgoing = with_degrees.where(payer_has_lower_degree).select(
        "payer", "currency", cell.alias("out")
    )
    paths = _range_join(incoming, outgoing, "out", ["payer", "currency"], reach).select(
        F.col("out.payee").alias("payer"),
        F.col("into.payer").alias("payee"),
        F.pmod(
            F.xxhash64("out.payer"), salt_count("out.payee_cells", "into.payer_cells")
        ).alias("salt"),
        "currency",
        "into",
        "out",
    )
    all_salts = F.explode(
        F.sequence(F.lit(0), salt_count("payer_cells", "payee_cells") - 1)
    )
    closing = with_degrees.select(
        "payer", "payee", "currency", cell.alias("back"), all_salts.alias("salt")
    )
    return _range_join(
        paths, closing, "back", ["payer", "payee", "salt", "currency"], reach
    )


def _range_join(
    paths: DataFrame,
    cells: DataFrame,
    cell_col: str,
    on: Sequence[str],
    reach: Mapping[str, int],
) -> DataFrame:
    """Join on ``on`` where ``cell_col`` is within distance ``reach`` of the path's ``into`` cell on every axis.

    Each axis is split into bins that become part of the join key. A path is replicated to the one or two bins in range.
    """
    range_conditions = []
    for axis, max_distance in reach.items():
        path_value = F.col(f"into.{axis}")
        cell_value = F.col(f"{cell_col}.{axis}")
        bin_width = 4 * max_distance + 1
        bins = F.sequence(
            F.floor((path_value - max_distance) / bin_width),
            F.floor((path_value + max_distance) / bin_width),
        )
        paths = paths.withColumn(f"{axis}_tile", F.explode(bins))
        cells = cells.withColumn(f"{axis}_tile", F.floor(cell_value / bin_width))
        range_conditions.append(F.abs(path_value - cell_value) <= max_distance)
    return skew_join(paths, cells, [*on, *[f"{axis}_tile" for axis in reach]]).where(
        all_of(range_conditions)
    )


def _find_start_cells(triangles: DataFrame, max_days: int) -> DataFrame:
    """Return the cells that start a triangle in date order, with the min and max amounts of the next two cells."""
    rotations = F.stack(
        F.lit(3),
        *("into", "out", "back"),
        *("out", "back", "into"),
        *("back", "into", "out"),
    )
    first_day = F.col("first.day")
    second_day = F.col("second.day")
    third_day = F.col("third.day")
    return (
        triangles.select(rotations.alias("first", "second", "third"))
        .where(
            second_day.between(first_day, third_day)
            & (third_day <= first_day + max_days)
        )
        .select(
            *[f"first.{name}" for name in _CELL_KEYS],
            F.col("third.payer").alias("account_c"),
            third_day.alias("third_day"),
            *[
                F.col(f"{cell}.{bound}").alias(f"{cell}_{bound}")
                for cell in ("second", "third")
                for bound in ("min", "max")
            ],
        )
    )
