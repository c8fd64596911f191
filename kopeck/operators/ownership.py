"""Account ownership: the current snapshot, change feed merges and point-in-time history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kopeck.bank import Bank
from kopeck.functions.money import or_zero
from kopeck.operators.joins import lookup_join
from kopeck.operators.metrics import (
    DEFAULT_RULES,
    TURNOVER_METRICS,
    MartRules,
    compute_daily_metrics,
)
from kopeck.operators.rows import first_row_per_group
from kopeck.operators.sizing import repartition_if_large, estimate_partitions


def deduplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Keep the most recently opened row per account id, breaking ties by lowest owner and number, nulls last."""
    sort_order = [
        F.desc_nulls_last("date_open"),
        F.asc_nulls_last("client_id"),
        F.asc_nulls_last("account_num"),
    ]
    return first_row_per_group(
        accounts.dropna(subset="account_id"), ["account_id"], sort_order
    )


def deduplicate_clients(clients: DataFrame) -> DataFrame:
    """Keep the most recently registered row per client id, breaking ties by lowest name, type and form, nulls last."""
    tiebreakers = [
        F.asc_nulls_last(name) for name in ("client_name", "client_type", "legal_form")
    ]
    return first_row_per_group(
        clients.dropna(subset="client_id"),
        ["client_id"],
        [F.desc_nulls_last("register_date"), *tiebreakers],
    )


def build_account_lookup(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Return one row per account with its owner's attributes, safe to join without fan-out."""
    return lookup_join(
        deduplicate_accounts(accounts),
        deduplicate_clients(clients),
        "client_id",
        source=clients,
    ).select("account_id", "account_num", "date_open", *clients.columns)


def with_owners(operations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``payer_id`` and ``payee_id`` from the deduplicated accounts, null where the owner is unknown."""
    owners = deduplicate_accounts(accounts).select("account_id", "client_id")
    enriched_ops = operations
    for account_col, owner_col in (
        ("account_db", "payer_id"),
        ("account_cr", "payee_id"),
    ):
        enriched_ops = lookup_join(
            enriched_ops,
            owners.toDF(account_col, owner_col),
            account_col,
            source=accounts,
            census=operations,
        )
    return enriched_ops


def accounts_as_initial_updates(accounts: DataFrame) -> DataFrame:
    """Convert the deduplicated accounts to update records that sort before every real update."""
    return deduplicate_accounts(accounts).withColumns(
        {
            "update_id": F.lit(None).cast("long"),
            "change_date": F.lit(None).cast("date"),
            "is_deleted": F.lit(False),
        }
    )


def merge_account_updates(current_state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the current state, keeping the latest record per account.

    Deletions are kept as tombstones, so a late-arriving older update cannot restore an account. This makes
    the merge idempotent and independent of update order and batching.
    """
    latest_first = [F.desc_nulls_last("change_date"), F.desc_nulls_last("update_id")]
    return first_row_per_group(
        current_state.unionByName(updates), ["account_id"], latest_first
    )


def build_owner_history(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one ``[valid_from, valid_to)`` row per continuous period of ownership.

    A null bound is open-ended. Only an account's last update of each day is used, which also limits the window
    partitions below to one row per day regardless of update volume.
    """
    daily_updates = first_row_per_group(
        accounts_as_initial_updates(accounts).unionByName(updates),
        ["account_id", "change_date"],
        [F.desc("update_id")],
    )
    account_window = Window.partitionBy("account_id").orderBy(
        F.asc_nulls_first("change_date")
    )
    owner_state = F.when(~F.col("is_deleted"), F.struct("client_id"))
    return (
        daily_updates.withColumn(
            "is_change",
            ~owner_state.eqNullSafe(F.lag(owner_state).over(account_window)),
        )
        .where("is_change")
        .withColumn("valid_to", F.lead("change_date").over(account_window))
        .where(~F.col("is_deleted"))
        .select(
            "account_id",
            "client_id",
            F.col("change_date").alias("valid_from"),
            "valid_to",
        )
    )


def turnover_by_owner(
    bank: Bank, updates: DataFrame, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily turnover per client, attributing each account to its owner on that day.

    Both sides of the join have at most one row per account and day, which limits skew from any single account.
    """
    owner_history = build_owner_history(bank.accounts, updates).dropna(
        subset="client_id"
    )
    daily_metrics = compute_daily_metrics(bank, TURNOVER_METRICS, rules)
    if num_partitions := estimate_partitions(daily_metrics):
        # If the history had more partitions than the daily metrics, Spark would reshuffle the metrics to match.
        owner_history = owner_history.repartition(num_partitions, "account_id")
    op_date = F.col("date_op")
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= op_date)
    has_not_ended = F.isnull("valid_to") | (op_date < F.col("valid_to"))
    account_turnover = (
        daily_metrics.join(owner_history, "account_id")
        .where(has_started & has_not_ended)
        .withColumn("turnover", or_zero("PaymentAmt") + or_zero("EnrollementAmt"))
    )
    return (
        repartition_if_large(account_turnover, "client_id", "date_op")
        .groupBy(F.col("client_id").alias("ClientId"), op_date.alias("CutoffDt"))
        .agg(F.count("*").alias("account_count"), F.sum("turnover").alias("TotalAmt"))
    )
