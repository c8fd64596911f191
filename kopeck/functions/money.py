"""Parsing and arithmetic helpers for monetary values written with a decimal comma."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(18, 2)
RATE_TYPE = DecimalType(18, 4)
PRODUCT_TYPE = DecimalType(38, 6)
TOTAL_TYPE = DecimalType(38, 2)

_PADDING = r"[\x00-\x20]*+"
_DIGITS = r"[+-]?+(?:[0-9]++[.,]?+[0-9]*+|[.,][0-9]++)"
_PLAIN_NUMBER = rf"\A{_PADDING}{_DIGITS}{_PADDING}\z"
_NUMBER_WITH_EXPONENT = rf"\A{_PADDING}{_DIGITS}[eE][+-]?+[0-9]++{_PADDING}\z"


def parse_amount(text: Column) -> Column:
    """Parse ``text`` as an amount rounded to kopecks. Malformed input or overflow returns null instead of raising.

    The decimal separator may be a comma or a point. A sign, an exponent and surrounding whitespace are allowed;
    thousands separators (``1 000,50``) and words are not.
    """
    return _parse_decimal(text, AMOUNT_TYPE)


def parse_rate(text: Column) -> Column:
    """Parse an exchange rate like :func:`parse_amount`, but with four decimal places."""
    return _parse_decimal(text, RATE_TYPE)


def parse_float32(text: Column) -> Column:
    """Parse valid numeric ``text`` to the nearest 32-bit float, without intermediate decimal rounding."""
    return _normalise_decimal_separator(text).try_cast("float")


def round_to_kopecks(value: Column) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return F.round(value, 2)


def or_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def share(part: Column, total: Column) -> Column:
    """Return ``part / total``, or null unless ``total`` > 0. Uses doubles because decimal division loses precision."""
    return F.when(total > 0, part.cast("double") / total.cast("double"))


def cast_totals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal totals to double for final output. Individual amounts and rates stay decimal."""
    return df.withColumns(
        {
            field.name: F.col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
            and field.dataType.precision > AMOUNT_TYPE.precision
        }
    )


def _normalise_decimal_separator(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit("."))


def _parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    normalised = _normalise_decimal_separator(text)
    parsed = normalised.try_cast(decimal_type)
    # The decimal cast rejects 0E+50 and takes seconds on 1E-9999999, so detect near-zero values with a double cast.
    is_near_zero = F.abs(normalised.try_cast("double")) < 1e-9
    return F.when(text.rlike(_PLAIN_NUMBER), parsed).when(
        text.rlike(_NUMBER_WITH_EXPONENT),
        F.when(is_near_zero, F.lit(0).cast(decimal_type)).otherwise(parsed),
    )
