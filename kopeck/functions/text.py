"""Column expressions for Russian free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower(text: Column) -> Column:
    """Lowercase using locale-independent Unicode rules; the built-in ``lower`` depends on the executor's locale."""
    return F.lower(text.cast("string collate UNICODE")).cast(
        "string collate UTF8_BINARY"
    )


def distinct_words(text: Column, min_length: int = 1) -> Column:
    """Extract the distinct lowercased words of at least ``min_length`` consecutive letters from ``text``."""
    return F.array_distinct(
        F.regexp_extract_all(lower(text), F.lit(rf"\p{{L}}{{{min_length},}}"), 0)
    )


def normalise_name(name: Column) -> Column:
    """Lowercase ``name``, replace ё with е and remove non-alphanumeric characters."""
    return F.regexp_replace(
        F.replace(lower(name), F.lit("ё"), F.lit("е")), r"[^\p{L}\p{Nd}]+", ""
    )
