"""Data quality checks on the input tables. They report issues without failing the job."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from kopeck.bank import Bank
from kopeck.functions.columns import any_null, any_of, concat_matching_labels
from kopeck.functions.money import parse_amount
from kopeck.operators.joins import filter_and_reduce, lookup_join
from kopeck.operators.ledger import clean_operations, explode_ledger_sides, side_name
from kopeck.operators.rates import get_latest_rates
from kopeck.operators.rows import union_all
from kopeck.operators.sizing import repartition_if_large
from kopeck.sources import schemas
from kopeck.sources.schemas import POSTING_COLUMNS

DELIVERY_COUNTERS = (
    "op_count",
    "incomplete_count",
    "zero_count",
    "unknown_account_count",
)


def summary(
    operations: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return the five basic data quality counts as ``check_name`` and ``n``, scanning each table once.

    ``duplicate_clients`` and ``duplicate_accounts`` count the ids that occur more than once, treating null as an id.
    ``incomplete_clients`` and ``incomplete_operations`` count rows with a null or unparseable value, and
    ``zero_operations`` counts rows with an amount of 0.
    """
    duplicate_id_count = F.count_if(F.col("count") > 1)
    client_checks = (
        clients.groupBy("client_id")
        .agg(
            F.count("*").alias("count"),
            F.count_if(any_null(schemas.CLIENTS.names)).alias("incomplete"),
        )
        .agg(
            duplicate_id_count.alias("duplicate_clients"),
            F.sum("incomplete").alias("incomplete_clients"),
        )
    )
    account_checks = (
        accounts.groupBy("account_id")
        .count()
        .agg(duplicate_id_count.alias("duplicate_accounts"))
    )
    operation_checks = clean_operations(operations).agg(
        F.count_if(any_null(POSTING_COLUMNS)).alias("incomplete_operations"),
        F.count_if(F.col("amount") == 0).alias("zero_operations"),
    )
    table_checks = (client_checks, account_checks, operation_checks)
    return union_all(
        checks.unpivot([], None, "check_name", "n") for checks in table_checks
    ).fillna(0)


def compute_delivery_counters(operations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count total, incomplete, zero-amount and unknown-account operations per ``load_date``."""
    flagged_ops = clean_operations(operations).select(
        "load_date",
        "account_db",
        "account_cr",
        any_null(POSTING_COLUMNS).alias("is_incomplete"),
        (F.col("amount") == 0).alias("is_zero"),
    )
    known_accounts = accounts.select("account_id", F.lit(True)).distinct()
    unknown_account_conditions = []
    for side in ("account_db", "account_cr"):
        flagged_ops = lookup_join(
            flagged_ops,
            known_accounts.toDF(side, f"knows_{side}"),
            side,
            source=accounts,
            census=operations,
        )
        unknown_account_conditions.append(F.isnotnull(side) & F.isnull(f"knows_{side}"))
    counters = [
        F.count("*"),
        F.count_if("is_incomplete"),
        F.count_if("is_zero"),
        F.count_if(any_of(unknown_account_conditions)),
    ]
    return (
        flagged_ops.groupBy("load_date")
        .agg(*counters)
        .toDF("load_date", *DELIVERY_COUNTERS)
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Find values of ``key`` that occur in multiple rows. A ``variant_count`` above 1 means the rows conflict."""
    return (
        df.groupBy(df.columns)
        .count()
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variant_count"))
        .where(F.col("row_count") > 1)
    )


def find_duplicate_operations(operations: DataFrame) -> DataFrame:
    """Find duplicate postings, compared as raw text, with their first and last load dates."""
    return (
        operations.groupBy(*POSTING_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
        .where(F.col("copies") > 1)
    )


def with_validation_errors(operations: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing each raw operation's validation errors; it is empty for valid rows."""
    amount = parse_amount(F.col("amount"))
    error_conditions = {f"no_{name}": F.isnull(name) for name in POSTING_COLUMNS}
    error_conditions["unreadable_amount"] = (
        amount.isNull() & F.col("amount").isNotNull()
    )
    error_conditions["zero_amount"] = amount == 0
    return operations.withColumn("reasons", concat_matching_labels(error_conditions))


def incomplete_clients(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return client rows containing nulls, with the names of the null columns and the client's account count."""
    client_columns = schemas.CLIENTS.names
    incomplete = clients.where(any_null(client_columns))
    incomplete_ids = incomplete.select("client_id").distinct()
    account_counts = (
        lookup_join(accounts, incomplete_ids, "client_id", "left_semi", source=clients)
        .groupBy("client_id")
        .agg(F.count_distinct("account_id").alias("account_count"))
    )
    missing_columns = concat_matching_labels(
        {name: F.isnull(name) for name in client_columns}
    )
    clients_with_counts = lookup_join(
        incomplete, account_counts, "client_id", source=clients
    ).fillna(0, "account_count")
    return clients_with_counts.select(
        *client_columns, missing_columns.alias("missing_columns"), "account_count"
    )


def find_orphan_keys(bank: Bank) -> DataFrame:
    """Find orphaned foreign keys: unknown account ids in operations and unknown client ids in accounts."""
    account_refs = explode_ledger_sides(bank.operations).select(
        F.concat(side_name(), F.lit("_account")), "account_id"
    )
    owner_refs = bank.accounts.select(F.lit("account_owner"), "client_id")
    return _count_orphan_references(account_refs, bank.accounts, "account_id").union(
        _count_orphan_references(owner_refs, bank.clients, "client_id")
    )


def find_date_order_violations(bank: Bank) -> DataFrame:
    """Find accounts that have operations before their opening date or were opened before their owner registered.

    If rows conflict, the earliest opening and registration dates are used.
    """
    registration_dates = bank.clients.groupBy("client_id").agg(
        F.min("register_date").alias("register_date")
    )
    account_dates = (
        lookup_join(bank.accounts, registration_dates, "client_id", source=bank.clients)
        .groupBy("account_id")
        .agg(
            F.min("date_open").alias("date_open"),
            F.min("register_date").alias("register_date"),
        )
        .dropna(subset=["account_id", "date_open"])
    )
    opening_dates = bank.accounts.groupBy("account_id").agg(
        F.min("date_open").alias("date_open")
    )
    distinct_legs = explode_ledger_sides(bank.operations).where(
        F.col("is_debit") | ~F.equal_null("account_db", "account_cr")
    )
    early_op_stats = (
        lookup_join(
            distinct_legs,
            opening_dates,
            "account_id",
            "inner",
            source=bank.accounts,
            census=distinct_legs,
        )
        .where(F.col("date_op") < F.col("date_open"))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("early_ops"), F.min("date_op").alias("first_early_date")
        )
    )
    return (
        account_dates.join(early_op_stats, "account_id", "left")
        .fillna(0, "early_ops")
        .where((F.col("early_ops") > 0) | (F.col("date_open") < F.col("register_date")))
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus blank count and maximum length for strings.

    Each task holds the distinct values of its partition, so large tables are first split into small partitions.
    All columns form the partition key, since any single column may be heavily skewed.
    """
    return union_all(
        repartition_if_large(df, *df.columns)
        .agg(F.array(*[_profile_column(field) for field in df.schema]).alias("columns"))
        .select(F.lit(name).alias("table_name"), F.inline("columns"))
        for name, df in tables.items()
    )


def count_operation_outcomes(bank: Bank) -> DataFrame:
    """Count operations per side, currency and outcome: ``kept`` in the client mart, or the reason for exclusion.

    Each operation gets the first reason that applies, so the counts for each side reconcile with the ledger.
    """
    latest_rates = (
        get_latest_rates(bank.rates)
        .groupBy("currency", "rate_date")
        .agg(F.bool_or(F.col("rate").isNotNull()).alias("rate_is_readable"))
    )
    known_clients = bank.clients.select(
        "client_id", F.lit(True).alias("is_known")
    ).distinct()
    known_accounts = (
        lookup_join(bank.accounts, known_clients, "client_id", source=bank.clients)
        .groupBy("account_id")
        .agg(F.bool_or(F.col("is_known").isNotNull()).alias("has_client"))
    )
    ops_with_rates = lookup_join(
        clean_operations(bank.operations), latest_rates, "currency", source=bank.rates
    )
    outcome = (
        F.when(F.isnull("date_op"), "no_date")
        .when(F.isnull("rate_date"), "no_rate")
        .when(F.col("date_op") < F.col("rate_date"), "before_newest_rate")
        .when(F.isnull("has_client"), "no_account")
        .when(~F.col("has_client"), "no_client")
        .when(F.isnull("amount") | ~F.col("rate_is_readable"), "no_value")
        .otherwise("kept")
    )
    return (
        lookup_join(
            explode_ledger_sides(ops_with_rates),
            known_accounts,
            "account_id",
            source=bank.accounts,
            census=explode_ledger_sides(bank.operations),
        )
        .groupBy(side_name().alias("side"), "currency", outcome.alias("outcome"))
        .agg(F.count("*").alias("op_count"), F.sum("amount").alias("amount_total"))
    )


def _count_orphan_references(
    references: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Count the ``references`` (relationship name, id) whose id is missing from ``parent_df``."""
    return filter_and_reduce(
        references.toDF("link_name", "missing_id").dropna(),
        parent_df.select(F.col(key).alias("missing_id")),
        "left_anti",
        lambda df: df.groupBy("link_name", "missing_id").agg(
            F.count("*").alias("row_count")
        ),
        source=parent_df,
    )


def _profile_column(field: StructField) -> Column:
    column = F.col(field.name)
    is_string = isinstance(field.dataType, StringType)
    blank_count = (
        F.count_if(F.trim(column) == "") if is_string else F.lit(None).cast("long")
    )
    max_length = F.max(F.length(column)) if is_string else F.lit(None).cast("int")
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        (F.count("*") - F.count(column)).alias("null_count"),
        F.count_distinct(column).alias("distinct_count"),
        blank_count.alias("blank_count"),
        max_length.alias("max_length"),
    )
