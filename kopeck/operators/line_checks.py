"""Detect malformed lines in the CSV exports that the readers cannot parse without data loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.functions.columns import any_of
from kopeck.functions.money import parse_amount, parse_rate
from kopeck.operators.rows import filter_without_pushdown
from kopeck.sources import schemas
from kopeck.sources.export_lines import filter_data_lines, is_of_kind
from kopeck.sources.exports import (
    ALL_KINDS,
    ExportKind,
    field_at,
    parse_field,
    with_fields,
)

# Listed in order of precedence. The only string columns that can fail to parse are those that hold numbers.
_REJECT_REASONS = {
    schemas.ID: "bad_id",
    schemas.DATE: "bad_date",
    schemas.TEXT: "bad_number",
}
_NUMERIC_PARSERS = {"amount": parse_amount, "rate": parse_rate}


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return malformed data lines, each with the first reject ``reason`` that applies.

    The reasons are ``field_count``, ``bad_id``, ``bad_date`` and ``bad_number``. Empty fields are valid.
    Lines are split and parsed with the same expressions the readers use, so validation always matches ingestion.
    """
    data_lines = filter_data_lines(
        lines.where(any_of(is_of_kind(kind) for kind in ALL_KINDS))
    )
    split_df = with_fields(
        data_lines, 1 + max(len(kind.headings) for kind in ALL_KINDS)
    )
    validated_df = split_df.withColumn(
        "reason",
        F.coalesce(
            *[F.when(is_of_kind(kind), _reject_reason(kind)) for kind in ALL_KINDS]
        ),
    )
    return filter_without_pushdown(validated_df, F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )


def _reject_reason(kind: ExportKind) -> Column:
    conditions_by_reason: dict[str, list[Column]] = {
        reason: [] for reason in _REJECT_REASONS.values()
    }
    for index, field in enumerate(kind.schema):
        raw_value = field_at(index)
        parsed_value = (
            _NUMERIC_PARSERS[field.name](raw_value)
            if field.name in _NUMERIC_PARSERS
            else parse_field(raw_value, field.dataType)
        )
        conditions_by_reason[_REJECT_REASONS[field.dataType]].append(
            raw_value.isNotNull() & parsed_value.isNull()
        )
    reason_expr = F.when(F.size("fields") != len(kind.headings), "field_count")
    for reason, conditions in conditions_by_reason.items():
        reason_expr = reason_expr.when(any_of(conditions), reason)
    return reason_expr
