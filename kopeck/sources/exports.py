"""Readers for a branch's semicolon-delimited CSV exports of clients, accounts, operations and rates.

The file name prefix determines the export kind. Files are UTF-8, with or without a BOM. Blank lines and the header
(the first non-blank line) are skipped. Fields are mapped by position and never trimmed: missing and empty fields
become null, and extra fields are ignored. A malformed id or date becomes null without affecting other fields, so
every data line yields one row regardless of its field count. A field is quoted if it starts and ends with a double
quote; inside it, semicolons are literal and a backslash escapes a quote. All other fields are read verbatim.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from kopeck.bank import Bank
from kopeck.sources import files, schemas
from kopeck.sources.tables import create_file_stream_reader, read_paths

log = logging.getLogger(__name__)

# A large file may be stored as a folder of part files, named after the file with or without this prefix.
PARTS_FOLDER_PREFIX = "file_name="

# Spark's CSV parser fails the job on a line with too many fields, so it is only used to skip headers and blank lines.
# Its separator and quote are set to characters that cannot occur in a line, which makes it return each line unsplit.
_RAW_LINE_OPTIONS = {
    "sep": "\r\r",
    "quote": "\r",
    "header": "true",
    "encoding": "UTF-8",
    "recursiveFileLookup": "true",
}
_LINE_SCHEMA = schemas.schema(line_text=schemas.TEXT)
_QUOTED_PATTERN = r'"(?:[^"\\]++|\\(?s:.))*+"'
_FIELD_PATTERN = f"(?>{_QUOTED_PATTERN};|[^;]*+;)"
_VALID_VALUE_PATTERNS = {
    schemas.ID: r"\A[+-]?[0-9]+\z",
    schemas.DATE: r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:[ T].*)?\z",
}


@dataclass(frozen=True)
class ExportKind:
    """An export file type: its file name prefix, CSV headers and target schema."""

    prefix: str
    headings: tuple[str, ...]
    schema: StructType


CLIENT_FILES = ExportKind(
    "Clients",
    ("ClientId", "ClientName", "Type", "Form", "RegisterDate"),
    schemas.CLIENTS,
)
ACCOUNT_FILES = ExportKind(
    "Account", ("AccountId", "AccountNum", "ClientId", "DateOpen"), schemas.ACCOUNTS
)
OPERATION_FILES = ExportKind(
    "Operation",
    ("AccountDb", "AccountCR", "DateOp", "Amount", "Currency", "Comment"),
    StructType([schemas.OPERATIONS[name] for name in schemas.POSTING_COLUMNS]),
)
RATE_FILES = ExportKind("Rate", ("Currency", "Rate", "RateDate"), schemas.RATES)
ALL_KINDS = (CLIENT_FILES, ACCOUNT_FILES, OPERATION_FILES, RATE_FILES)


def read_exports(spark: SparkSession, folder: str, missing_ok: bool = False) -> Bank:
    """Read the four tables from a folder of export files. Exported operations have no ``load_date``."""
    return Bank(
        operations=read_export(spark, folder, OPERATION_FILES, missing_ok),
        accounts=read_export(spark, folder, ACCOUNT_FILES, missing_ok),
        clients=read_export(spark, folder, CLIENT_FILES, missing_ok),
        rates=read_export(spark, folder, RATE_FILES, missing_ok),
    )


def read_export(
    spark: SparkSession, folder: str, kind: ExportKind, missing_ok: bool = False
) -> DataFrame:
    """Read all files of ``kind`` into one DataFrame, leaving amounts and rates as strings.

    If the folder has no matching files, raise ``FileNotFoundError``, or return an empty DataFrame with ``missing_ok``.
    """
    paths = files.glob_paths(spark, file_pattern(folder, kind))
    if not paths:
        if not (missing_ok and files.exists(spark, folder)):
            raise FileNotFoundError(f"no {kind.prefix} file in {folder}")
        log.warning("no %s file in %s", kind.prefix, folder)
    lines = read_paths(spark, paths, _LINE_SCHEMA, "csv", **_RAW_LINE_OPTIONS)
    return with_fields(lines, len(kind.headings)).select(_typed_columns(kind))


def stream_export(
    spark: SparkSession,
    folder: str,
    kind: ExportKind,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files arriving in ``folder``, parsed as in :func:`read_export`, with each row's ``file_name``."""
    lines = (
        create_file_stream_reader(spark, _LINE_SCHEMA, files_per_batch)
        .options(**_RAW_LINE_OPTIONS)
        .csv(file_pattern(folder, kind))
    )
    with_file_name = lines.withColumn("file_name", source_file_name())
    return with_fields(with_file_name, len(kind.headings)).select(
        "file_name", *_typed_columns(kind)
    )


def with_fields(lines: DataFrame, max_fields: int) -> DataFrame:
    """Add a ``fields`` array with the first ``max_fields`` fields of ``line_text``, unquoted. The rest is never split.

    The column is added through ``explode``, since Spark would otherwise re-split the line for every filter on a field.
    """
    line = F.col("line_text")
    leading_text = F.regexp_extract(
        F.concat(line, F.lit(";")), rf"\A{_FIELD_PATTERN}{{1,{max_fields}}}", 0
    )
    unquoted_fields = F.transform(
        F.regexp_extract_all(leading_text, F.lit(_FIELD_PATTERN), 0), _unquote_field
    )
    fields = F.when(line.contains('"'), unquoted_fields).otherwise(
        F.slice(F.split(line, ";", max_fields + 1), 1, max_fields)
    )
    return lines.withColumn("fields", F.explode(F.array(fields)))


def field_at(index: int) -> Column:
    """Return the field at the zero-based ``index`` of the :func:`with_fields` array, or null if missing or empty."""
    return F.nullif(F.get("fields", index), F.lit(""))


def with_export_headers(df: DataFrame, kind: ExportKind) -> DataFrame:
    """Rename the columns of ``df`` to the CSV headers of ``kind``."""
    return df.withColumnsRenamed(dict(zip(kind.schema.names, kind.headings)))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse an id or date (null if malformed); strings pass through. A plain cast would read 51001 as a year."""
    if data_type not in _VALID_VALUE_PATTERNS:
        return text
    return F.when(
        text.rlike(_VALID_VALUE_PATTERNS[data_type]), text.try_cast(data_type)
    )


def file_pattern(folder: str, *kinds: ExportKind) -> str:
    """Build a glob pattern for the files of ``kinds`` directly inside ``folder``."""
    prefixes = [
        folder_prefix + kind.prefix
        for kind in kinds
        for folder_prefix in ("", PARTS_FOLDER_PREFIX)
    ]
    return files.join(files.escape_glob(folder), "{" + ",".join(prefixes) + "}*")


def source_file_name() -> Column:
    """Return the base name of the export file that a row was read from."""
    path = _url_decode_path(F.col("_metadata.file_path"))
    parts_folder = F.regexp_extract(path, f".*/{PARTS_FOLDER_PREFIX}([^/]+)/", 1)
    return F.when(parts_folder != "", _url_decode_path(parts_folder)).otherwise(
        F.substring_index(path, "/", -1)
    )


def _url_decode_path(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _typed_columns(kind: ExportKind) -> list[Column]:
    return [
        parse_field(field_at(i), field.dataType).alias(field.name)
        for i, field in enumerate(kind.schema)
    ]


def _unquote_field(terminated: Column) -> Column:
    """Strip a field's trailing semicolon, then unquote and unescape it if it is quoted."""
    length = F.length(terminated)
    unquoted = F.replace(
        F.substring(terminated, 2, length - 3), F.lit('\\"'), F.lit('"')
    )
    return F.when(terminated.rlike(rf"\A{_QUOTED_PATTERN};\z"), unquoted).otherwise(
        F.left(terminated, length - 1)
    )
