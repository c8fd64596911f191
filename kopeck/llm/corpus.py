"""Corpus schemas and readers, and the word tokenisation shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kopeck.sources.tables import read_parquet, table_path

DOCUMENTS_SCHEMA = (
    StructType()
    .add("doc_id", "long")
    .add("text", "string")
    .add("lang", "string")
    .add("source", "string")
    .add("n_chars", "long")
)
PAGES_SCHEMA = (
    StructType().add("page_id", "long").add("url", "string").add("html", "string")
)

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SAMPLE_BUCKETS = 2**40


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus documents, with their language and source."""
    return read_parquet(spark, table_path(folder, "documents"), DOCUMENTS_SCHEMA)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw web pages."""
    return read_parquet(spark, table_path(folder, "pages"), PAGES_SCHEMA)


def doc_id() -> Column:
    """Return the document id cast to long, whatever its original integer type."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def extract_words(text: Column) -> Column:
    """Split ``text`` into non-empty words on ASCII whitespace."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def null_safe_key(*cols: str) -> Column:
    """Build a non-null string key that is equal for two rows exactly when all ``cols`` are null-safe equal."""
    return F.to_json(F.array(*[F.col(name).cast("string") for name in cols]))


def bounded_sample(df: DataFrame, max_rows: int, key: Column) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows, selected by the hash of ``key``.

    Rows are pre-filtered within their partitions, so only about twice ``max_rows`` reach the final sort.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_SAMPLE_BUCKETS))
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    return df.where(bucket < fraction * _SAMPLE_BUCKETS).orderBy(bucket).limit(max_rows)
