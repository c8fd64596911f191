"""Jobs that validate incoming data and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopeck.operators import quality
from kopeck.operators.line_checks import find_malformed_lines
from kopeck.operators.rows import filter_without_pushdown
from kopeck.scratch import workspace
from kopeck.sources import files
from kopeck.sources.export_lines import read_lines
from kopeck.sources.exports import (
    ACCOUNT_FILES,
    CLIENT_FILES,
    OPERATION_FILES,
    read_export,
)
from kopeck.sources.tables import overwrite_table


def check_exports(
    spark: SparkSession, input_folder: str, missing_ok: bool = False
) -> DataFrame:
    """Return the five data quality counts of :func:`kopeck.operators.quality.summary` for a folder of exports."""
    export_types = (OPERATION_FILES, ACCOUNT_FILES, CLIENT_FILES)
    return quality.summary(
        *[
            read_export(spark, input_folder, export_type, missing_ok)
            for export_type in export_types
        ]
    )


def quarantine_exports(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Run :func:`quarantine_lines` on a folder of export files."""
    with workspace(spark, "lines") as materialise:
        return quarantine_lines(
            read_lines(spark, input_folder, materialise), output_folder
        )


def quarantine_lines(lines: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite the table ``rejected_lines`` in ``output_folder`` with the malformed export lines, and return it."""
    return overwrite_table(
        find_malformed_lines(lines).hint("rebalance"),
        files.join(output_folder, "rejected_lines"),
    )


def quarantine_operations(
    operations: DataFrame, output_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into the tables ``accepted`` and ``quarantine`` in ``output_folder``, and return both.

    Every row is written unchanged to exactly one of them; quarantined rows also have a ``reasons`` column.
    """
    validated = quality.with_validation_errors(operations)
    is_valid = F.col("reasons") == ""
    accepted = overwrite_table(
        filter_without_pushdown(validated, is_valid).drop("reasons"),
        files.join(output_folder, "accepted"),
    )
    # Rebalance the few invalid rows to avoid writing one small file per scan task.
    invalid = filter_without_pushdown(validated, ~is_valid).hint("rebalance")
    return accepted, overwrite_table(invalid, files.join(output_folder, "quarantine"))
