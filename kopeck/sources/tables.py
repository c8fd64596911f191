"""Read and write plain Parquet tables. Input tables share one folder, each at ``<table name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from kopeck.bank import Bank
from kopeck.sources import files, schemas


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet file or folder at the literal ``path``. The explicit schema allows reading an empty folder."""
    return read_paths(spark, [path], schema, "parquet")


def read_paths(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    form: str,
    **options: str,
) -> DataFrame:
    """Read files or folders in the file format ``form``, without glob expansion. ``paths`` may be empty."""
    return spark.read.load(
        [files.escape_glob(path) for path in paths], form, schema, **options
    )


def overwrite_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite the unpartitioned Parquet table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").options(**options).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a streaming reader for files arriving in a folder.

    Spark's default ``maxFileAge`` ignores files modified over a week before the newest one, which could skip a
    copied-in backlog.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name``, which may be a single file or a folder."""
    return files.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables declared in :data:`kopeck.sources.schemas.TABLES`."""
    return read_parquet(spark, table_path(folder, name), schemas.TABLES[name])


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger operations table."""
    return read_table(spark, folder, "ledger_operations")


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accounts table, which includes each owner's client id."""
    return read_table(spark, folder, "bank_accounts")


def read_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Read the clients table."""
    return read_table(spark, folder, "bank_clients")


def read_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the currency rates table."""
    return read_table(spark, folder, "currency_rates")


def read_bank(spark: SparkSession, folder: str) -> Bank:
    """Read the four source tables used to build the marts."""
    return Bank(
        operations=read_ledger(spark, folder),
        accounts=read_accounts(spark, folder),
        clients=read_clients(spark, folder),
        rates=read_rates(spark, folder),
    )
