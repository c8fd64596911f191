"""Publishing the marts: full rebuild, single-date rebuild and incremental refresh."""

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopeck.bank import Bank
from kopeck.functions.columns import date_in
from kopeck.operators.marts import (
    can_partition_by_date,
    build_mart,
    get_required_metrics,
    owned_days,
    owned_days_by_date,
)
from kopeck.operators.metrics import DEFAULT_RULES, MartRules
from kopeck.reports import report
from kopeck.scratch import workspace
from kopeck.sources.exports import read_exports
from kopeck.sources.mart_store import MartStore
from kopeck.sources.partitioned import DatePartitionedTable
from kopeck.sources.schemas import MARTS

log = logging.getLogger(__name__)

ALL_MARTS = tuple(MARTS)


def build_from_exports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rules: MartRules = DEFAULT_RULES,
    missing_ok: bool = False,
) -> MartStore:
    """Run the main job: read a folder of CSV exports, overwrite the three marts and report their schemas.

    Unless ``missing_ok``, a missing export type fails the job before any mart is modified.
    """
    store = MartStore(spark, output_folder)
    publish_marts(read_exports(spark, input_folder, missing_ok), store, rules=rules)
    report(f"published\n{store.describe()}")
    return store


def publish_marts(
    bank: Bank,
    store: MartStore,
    marts: Sequence[str] = ALL_MARTS,
    rules: MartRules = DEFAULT_RULES,
) -> None:
    """Fully rebuild the named marts.

    If all three are rebuilt and the operations have a ``load_date``, the latest one is recorded as the watermark
    from which :func:`refresh_marts` resumes.
    """
    _replace_marts(bank, store, marts, rules)
    if set(marts) == set(ALL_MARTS) and "load_date" in bank.operations.columns:
        (latest_load_date,) = bank.operations.agg(F.max("load_date")).first()
        if latest_load_date is not None:
            store.record_load_date(latest_load_date)


def publish_date(
    bank: Bank, store: MartStore, cutoff_date: date, rules: MartRules = DEFAULT_RULES
) -> None:
    """Run the daily job: rebuild one ``CutoffDt`` of each mart from that day's operations, regardless of load date.

    Other partitions are unchanged, and a date that no longer yields rows is left empty.
    """
    daily_bank = bank.where(F.col("date_op") == cutoff_date)
    _publish(
        daily_bank,
        store,
        ALL_MARTS,
        rules,
        lambda mart, rows: mart.replace_date(rows, cutoff_date),
    )


def refresh_marts(
    bank: Bank,
    store: MartStore,
    up_to: date | None = None,
    rules: MartRules = DEFAULT_RULES,
) -> list[date]:
    """Process the loads since the last build or refresh and return the affected operation dates.

    Those dates are rebuilt from both existing and new rows; without a watermark, all dates are built. Each load
    date is processed once, so pass the last complete one as ``up_to`` while a later one is still arriving. The
    watermark advances only after all marts are written, so an interrupted refresh simply starts over. Changes to
    accounts, clients or rates affect all dates and require :func:`publish_marts`.
    """
    loaded = bank if up_to is None else bank.where(F.col("load_date") <= up_to)
    watermark = store.last_load_date()
    increment = (
        loaded if watermark is None else loaded.where(F.col("load_date") > watermark)
    )
    affected_dates, latest_load_date = increment.operations.agg(
        F.collect_set("date_op"), F.max("load_date")
    ).first()

    if watermark is None:
        _replace_marts(loaded, store, ALL_MARTS, rules)
    elif affected_dates:
        affected = loaded.where(date_in("date_op", affected_dates))
        _publish(
            affected,
            store,
            ALL_MARTS,
            rules,
            lambda mart, rows: mart.replace_dates(rows, affected_dates),
        )
    if latest_load_date is not None:
        store.record_load_date(latest_load_date)
    log.info("refreshed %d dates", len(affected_dates))
    return sorted(affected_dates)


def _replace_marts(
    bank: Bank, store: MartStore, marts: Sequence[str], rules: MartRules
) -> None:
    store.forget_load_dates()
    _publish(bank, store, marts, rules, DatePartitionedTable.replace_all)


def _publish(
    bank: Bank,
    store: MartStore,
    marts: Sequence[str],
    rules: MartRules,
    write: Callable[[DatePartitionedTable, DataFrame], None],
) -> None:
    """Write the marts with one ledger scan. Multiple marts are written concurrently from a materialised shared base."""
    by_date = can_partition_by_date(bank)
    daily_metrics = (owned_days_by_date if by_date else owned_days)(
        bank, get_required_metrics(marts), rules
    )
    base_context = (
        nullcontext(daily_metrics)
        if len(marts) == 1
        else (
            _cache_temporarily(daily_metrics)
            if by_date
            else _materialise_temporarily(daily_metrics)
        )
    )
    with base_context as base, ThreadPoolExecutor(len(marts)) as pool:

        def write_mart(name: str) -> None:
            write(
                replace(store[name], gathered=by_date),
                build_mart(name, base, bank, by_date),
            )

        futures = [
            pool.submit(inheritable_thread_target(store.spark)(write_mart), name)
            for name in marts
        ]
        for future in futures:
            future.result()


@contextmanager
def _cache_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context.

    Unlike a stored table, a cached one keeps its partitioning, which the planner sees once the cache is populated.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _materialise_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    with workspace(rows.sparkSession, "publish") as materialise:
        yield materialise(rows)
