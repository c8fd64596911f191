"""Queries that run the CSV jobs on the exports archived in the ``export_lines`` table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kopeck.functions.money import cast_totals_to_double
from kopeck.jobs.checks import check_exports, quarantine_lines
from kopeck.jobs.mart_reports import compute_control_totals
from kopeck.jobs.publish import build_from_exports
from kopeck.operators.ledger import clean_operations
from kopeck.scratch import new_scratch_path, stage, temporary_folder
from kopeck.sources import files
from kopeck.sources.export_lines import restore_files
from kopeck.sources.exports import (
    ACCOUNT_FILES,
    ALL_KINDS,
    CLIENT_FILES,
    OPERATION_FILES,
    ExportKind,
    read_export,
    with_export_headers,
)
from kopeck.sources.tables import read_table


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, publishing all three marts from CSV files, and return their control totals per date."""
    with _restore_temp_exports(spark, data_dir, *ALL_KINDS) as exports_dir:
        store = build_from_exports(
            spark, exports_dir, new_scratch_path(spark, "marts"), missing_ok=True
        )
    return cast_totals_to_double(compute_control_totals(store))


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the CSV files for duplicate ids, incomplete rows and zero amounts."""
    with _restore_temp_exports(
        spark, data_dir, OPERATION_FILES, ACCOUNT_FILES, CLIENT_FILES
    ) as exports_dir:
        return stage(check_exports(spark, exports_dir, missing_ok=True), "findings")


def load_operations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the operation files as typed rows, one per data line, with unparseable values set to null."""
    with _restore_temp_exports(spark, data_dir, OPERATION_FILES) as exports_dir:
        operations_df = clean_operations(
            read_export(spark, exports_dir, OPERATION_FILES, missing_ok=True)
        )
        return stage(with_export_headers(operations_df, OPERATION_FILES), "operations")


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed export lines with their location and rejection reason so the sender can fix them."""
    return quarantine_lines(
        read_table(spark, data_dir, "export_lines"),
        new_scratch_path(spark, "quarantine"),
    )


@contextmanager
def _restore_temp_exports(
    spark: SparkSession, data_dir: str, *kinds: ExportKind
) -> Iterator[str]:
    with temporary_folder(spark, "exports") as temp_dir:
        exports_dir = files.join(temp_dir, "files")
        restore_files(read_table(spark, data_dir, "export_lines"), exports_dir, kinds)
        yield exports_dir
