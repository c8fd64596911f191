"""Queries that backfill a streaming job from the stored tables, in up to ``batches`` batches, and return its table."""

from pyspark.sql import DataFrame, SparkSession

from kopeck.scratch import new_scratch_path, temporary_folder
from kopeck.sources import files
from kopeck.sources.export_lines import restore_files
from kopeck.sources.exports import OPERATION_FILES, read_export, stream_export
from kopeck.sources.tables import (
    read_accounts,
    read_bank,
    read_ledger,
    read_table,
    table_path,
)
from kopeck.streaming.counters import DailyClose, DeliveryQuality
from kopeck.streaming.feeds import files_per_batch, replay_ledger
from kopeck.streaming.ingest import CsvIngest, Deduplication
from kopeck.streaming.job import StreamJob
from kopeck.streaming.metrics import LivePaymentsMart, PersonLimitAlerts

BATCHES = 3
_POSTINGS_PER_STATE_PARTITION = 50_000_000


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Ingest operation files into a typed table as they arrive, each exactly once."""
    with temporary_folder(spark, "landing") as folder:
        landing_path = files.join(folder, "files")
        restore_files(
            read_table(spark, data_dir, "export_lines"), landing_path, [OPERATION_FILES]
        )
        max_files = files_per_batch(
            read_export(spark, landing_path, OPERATION_FILES, missing_ok=True), batches
        )
        job = CsvIngest(spark, new_scratch_path(spark, "ingest"))
        return job.run(stream_export(spark, landing_path, OPERATION_FILES, max_files))


def stream_corporate_payments(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Update the payments mart after every micro-batch."""
    job = LivePaymentsMart(
        spark, new_scratch_path(spark, "live-mart"), read_bank(spark, data_dir)
    )
    return _backfill(job, data_dir, batches)


def stream_dq_counters(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Maintain running counts of invalid operations per load date."""
    job = DeliveryQuality(
        spark,
        new_scratch_path(spark, "delivery-quality"),
        read_accounts(spark, data_dir),
    )
    return _backfill(job, data_dir, batches)


def stream_dedup_operations(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Deduplicate the ledger by dropping redelivered postings."""
    min_partitions = (
        read_ledger(spark, data_dir).count() // _POSTINGS_PER_STATE_PARTITION
    )
    job = Deduplication(
        spark,
        new_scratch_path(spark, "deduplication"),
        max(min_partitions, spark.sparkContext.defaultParallelism),
    )
    return _backfill(job, data_dir, batches)


def stream_daily_close(
    spark: SparkSession, data_dir: str, grace_days: int = 3, batches: int = BATCHES
) -> DataFrame:
    """Compute daily totals that close after ``grace_days``, with separate totals for late arrivals."""
    return _backfill(
        DailyClose(spark, new_scratch_path(spark, "daily-close"), grace_days),
        data_dir,
        batches,
    )


def stream_fl_limit_alerts(
    spark: SparkSession, data_dir: str, limit: int = 1_000_000, batches: int = BATCHES
) -> DataFrame:
    """Alert on accounts that pay individuals ``limit`` roubles or more within a calendar month."""
    job = PersonLimitAlerts(
        spark,
        new_scratch_path(spark, "alerts"),
        read_bank(spark, data_dir),
        limit=limit,
    )
    return _backfill(job, data_dir, batches)


def _backfill(job: StreamJob, data_dir: str, batches: int) -> DataFrame:
    return job.run(
        replay_ledger(job.spark, table_path(data_dir, "ledger_operations"), batches)
    )
