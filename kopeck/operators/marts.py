"""Build the payments, account and client data marts.

The marts are defined by plain joins with the account and client tables, so duplicate ids multiply rows and
totals; the data quality checks exist to detect such ids. To avoid join fan-out, duplicates are counted up front, so
every join matches one row per distinct value. The payments and account marts have a ``copies`` column with each
row's multiplicity; rows are expanded on write or by :func:`kopeck.operators.rows.replicate_rows`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.bank import Bank
from kopeck.functions.money import or_zero
from kopeck.operators.daily_sums import presence, finalise_sums
from kopeck.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
    many_to_many_join,
)
from kopeck.operators.ledger import CREDIT, DEBIT
from kopeck.operators.metrics import (
    METRIC_SIDES,
    DEFAULT_RULES,
    TURNOVER_METRICS,
    MartRules,
    compute_daily_metrics,
    aggregate_metric_sums,
)
from kopeck.operators.rows import union_all
from kopeck.operators.sizing import count_by, repartition_if_large, estimate_partitions
from kopeck.sources.schemas import ACCOUNT_MART, CLIENT_MART, METRICS, PAYMENTS_MART

_ROWS_PER_TASK = 500_000


def owned_days(
    bank: Bank, names: Sequence[str] = METRICS, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the given metrics per ``AccountId``, ``ClientId`` and ``CutoffDt``, as the base table for all marts."""
    owners = broadcast_if_small(
        count_account_owners(bank.accounts), source=bank.accounts
    )
    return join_owners(compute_daily_metrics(bank, names, rules), owners)


def can_partition_by_date(bank: Bank) -> bool:
    """Return whether accounts and clients can be broadcast and each date of every mart fits in a single task.

    The size check includes the rows produced by duplicate ids.
    """
    if not (fits_broadcast(bank.accounts) and fits_broadcast(bank.clients)):
        return False
    ids_df = union_all(
        [
            bank.accounts.select("account_id").dropna(),
            bank.clients.select("client_id").dropna(),
        ]
    )
    rows_per_account, rows_per_client = (
        F.when(F.isnotnull(name), F.col("count")) for name in ids_df.columns
    )
    max_rows_per_date = F.greatest(
        F.sum(F.pow(rows_per_account, 3))
        * F.coalesce(F.max(rows_per_client), F.lit(1)),
        F.sum(F.pow(rows_per_client, 2)),
        F.lit(0),
    )
    return (
        ids_df.groupBy(ids_df.columns)
        .count()
        .agg(max_rows_per_date <= _ROWS_PER_TASK)
        .collect()[0][0]
    )


def owned_days_by_date(
    bank: Bank, names: Sequence[str] = METRICS, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Compute :func:`owned_days` partitioned by date, so that no mart needs another shuffle.

    Use only if :func:`can_partition_by_date` is true. Unknown accounts are dropped before repartitioning by date.
    """
    owners = count_account_owners(bank.accounts)
    partial_sums = aggregate_metric_sums(bank, names, rules).join(
        broadcast_if_small(owners, source=bank.accounts), "account_id"
    )
    return _with_copies(
        finalise_sums(
            partial_sums, names, rules.money, by=owners.columns[1:], gather_by="date_op"
        )
    )


def count_account_owners(accounts: DataFrame) -> DataFrame:
    """Count rows per account and owner (``listings``) and per account across all owners (``account_rows``)."""
    listing_counts = count_by(accounts, "account_id", "client_id", name="listings")
    account_counts = count_by(accounts, "account_id", name="account_rows")
    return lookup_join(listing_counts, account_counts, "account_id", source=accounts)


def join_owners(daily_metrics: DataFrame, owners: DataFrame) -> DataFrame:
    """Join each known account's daily metrics to all of its owners from :func:`count_account_owners`.

    ``copies`` is the row's multiplicity in the payments mart. The mart is defined by emitting the debit and the
    credit metrics once per account row and joining them on account, owner and day. An account listed k times thus
    has k copies on a day with only debits or only credits, and k * k on a day with both. A null owner never matches
    in that join: ``unpaired`` flags the days whose debit and credit sides therefore stay in separate rows.
    """
    return _with_copies(daily_metrics.join(owners, "account_id"))


def _with_copies(daily_metrics: DataFrame) -> DataFrame:
    has_both_sides = F.col(presence("PaymentAmt")) & F.col(presence("EnrollementAmt"))
    has_owner = F.col("client_id").isNotNull()
    listings = F.col("listings")
    return daily_metrics.select(
        F.col("account_id").alias("AccountId"),
        F.col("client_id").alias("ClientId"),
        F.col("date_op").alias("CutoffDt"),
        *[name for name in METRICS if name in daily_metrics.columns],
        F.when(has_both_sides & has_owner, listings * listings)
        .otherwise(listings)
        .alias("copies"),
        (has_both_sides & ~has_owner).alias("unpaired"),
        "account_rows",
    )


def client_totals(
    owned: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sum the given :func:`owned_days` metrics per non-null ``ClientId`` and ``by`` columns, weighted by ``copies``.

    A large ledger is pre-aggregated per account within its existing partitions, so only those sums are shuffled
    by client.
    """
    weighted_df = owned.dropna(subset="ClientId").withColumns(
        {name: F.col(name) * F.col("copies") for name in names}
    )
    sum_exprs = [F.sum(name).alias(name) for name in names]
    if estimate_partitions(weighted_df):
        weighted_df = repartition_if_large(
            weighted_df.groupBy("AccountId", "ClientId", *by).agg(*sum_exprs),
            "ClientId",
        )
    return weighted_df.groupBy("ClientId", *by).agg(*sum_exprs)


def payments_mart(owned: DataFrame) -> DataFrame:
    """Return the seven metrics per account, owner and day. A metric with no operations is null, not 0."""
    sides = F.expr(
        f"explode(if(unpaired, array('{DEBIT}', '{CREDIT}'), array('both')))"
    )
    metric_exprs = [
        f"if(side IN ('both', '{side}'), {name}, NULL) AS {name}"
        for name, side in METRIC_SIDES.items()
    ]
    return owned.withColumn("side", sides).selectExpr(
        "AccountId", "ClientId", *metric_exprs, "CutoffDt", "copies"
    )


def account_mart(owned: DataFrame, bank: Bank) -> DataFrame:
    """Return daily turnover per account, with its number, opening date and owner. Unknown owners are dropped."""
    account_details = count_by(
        bank.accounts, "account_id", "account_num", "date_open", name="detail_rows"
    )
    client_names = _names(bank.clients)

    def join_dimensions(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df, account_details, "account_id", "inner", source=bank.accounts
        )
        return lookup_join(
            joined_df, client_names, "client_id", "inner", source=bank.clients
        )

    daily_turnover = _with_source_key_names(owned).withColumn("TotalAmt", _turnover())
    keys = ["account_id", "client_id"]
    if fits_broadcast(account_details, bank.accounts) and fits_broadcast(
        client_names, bank.clients
    ):
        enriched_df = join_dimensions(daily_turnover)
    else:
        # Join the dimensions to each other first, so the daily rows are shuffled once instead of twice.
        enriched_df = repartition_if_large(daily_turnover, *keys).join(
            join_dimensions(
                repartition_if_large(bank.accounts.select(keys), *keys).distinct()
            ),
            keys,
        )
    return enriched_df.select(
        F.col("account_id").alias("AccountId"),
        F.col("account_num").alias("AccountNum"),
        F.col("date_open").alias("DateOpen"),
        F.col("client_id").alias("ClientId"),
        F.col("client_name").alias("ClientName"),
        "TotalAmt",
        "CutoffDt",
        (F.col("copies") * F.col("detail_rows") * F.col("name_rows")).alias("copies"),
    )


def client_mart(owned: DataFrame, bank: Bank, by_date: bool = False) -> DataFrame:
    """Return daily turnover per client, with its name, type, legal form and registration date.

    Equivalent to joining the account mart to the client table again and aggregating. Turnover is summed by id before
    the names are joined, which keeps string columns out of the shuffle. Set ``by_date`` if ``owned`` comes from
    :func:`owned_days_by_date`, to preserve its partitioning.
    """
    daily_turnover = _with_source_key_names(owned).withColumn(
        "turnover", _turnover() * (F.col("copies") * F.col("account_rows"))
    )
    if not by_date:
        daily_turnover = repartition_if_large(daily_turnover, "client_id")
    totals = daily_turnover.groupBy("client_id", "CutoffDt").agg(
        F.sum("turnover").alias("turnover")
    )
    client_details = count_by(
        bank.clients, "client_id", "client_type", "legal_form", "register_date"
    )
    enriched_df = totals.join(
        broadcast_if_small(client_details, source=bank.clients), "client_id"
    )
    return many_to_many_join(
        enriched_df, _names(bank.clients), "client_id", source=bank.clients
    ).select(
        F.col("client_id").alias("ClientId"),
        F.col("client_name").alias("ClientName"),
        F.col("client_type").alias("Type"),
        F.col("legal_form").alias("Form"),
        F.col("register_date").alias("RegisterDate"),
        (F.col("turnover") * (F.col("name_rows") * F.col("count"))).alias("TotalAmt"),
        "CutoffDt",
    )


def get_required_metrics(marts: Sequence[str]) -> Sequence[str]:
    """Return the metrics that :func:`owned_days` must compute for the given marts."""
    return METRICS if PAYMENTS_MART in marts else TURNOVER_METRICS


def build_mart(
    name: str, owned: DataFrame, bank: Bank, by_date: bool = False
) -> DataFrame:
    """Build the mart with the given name. See :func:`client_mart` for ``by_date``."""
    if name == PAYMENTS_MART:
        return payments_mart(owned)
    return {
        ACCOUNT_MART: account_mart,
        CLIENT_MART: partial(client_mart, by_date=by_date),
    }[name](owned, bank)


def _names(clients: DataFrame) -> DataFrame:
    return count_by(clients, "client_id", "client_name", name="name_rows")


def _with_source_key_names(owned: DataFrame) -> DataFrame:
    return owned.withColumnsRenamed(
        {"AccountId": "account_id", "ClientId": "client_id"}
    )


def _turnover() -> Column:
    return or_zero("PaymentAmt") + or_zero("EnrollementAmt")
