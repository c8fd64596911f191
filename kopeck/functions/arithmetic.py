"""Arithmetic modes for aggregating daily metrics: exact decimal, and float32 for compatibility with legacy marts."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kopeck.functions.money import parse_float32, parse_amount, parse_rate

_LOW_BITS = 24
_HIGH_UNIT = 2**_LOW_BITS


class MoneyArithmetic(ABC):
    """Strategy for parsing amounts, summing them per rate, converting the subtotals and aggregating the results.

    Each per-rate subtotal consists of one or more ``parts`` that are summed independently. The formulas are SQL
    expressions over the columns ``amount``, ``rate`` and ``rate_copies`` and any column names passed in.
    """

    parts: tuple[str, ...]

    @abstractmethod
    def amount(self, text: Column) -> Column:
        """Parse ``text`` as an amount."""

    @abstractmethod
    def rate(self, text: Column) -> Column:
        """Parse ``text`` as an exchange rate."""

    @abstractmethod
    def summands(self) -> list[str]:
        """Return the SQL expressions for one operation's contribution to each part."""

    @abstractmethod
    def converted(self, part_cols: Sequence[str]) -> str:
        """Return SQL for a per-rate subtotal in the base currency, times ``rate_copies`` and rounded to kopecks."""

    @abstractmethod
    def total(self, converted_col: str, part_cols: Sequence[str]) -> str:
        """Return the SQL aggregate that sums the converted subtotals, in roubles."""


class ExactArithmetic(MoneyArithmetic):
    """Decimal arithmetic that is exact to the kopeck regardless of summation order.

    Spark's decimal sum unpacks and repacks a big integer for every row and metric, which would make a mart about 50%
    more expensive. Kopeck amounts are instead summed as two longs: the low 24 bits and the remaining high bits. This
    supports 5e11 operations per account, day and rate, or 1.5e8 at the maximum parseable amount. Converted subtotals
    are few and can be much larger, so they are summed as decimals.
    """

    parts = ("high", "low")

    def amount(self, text: Column) -> Column:
        return parse_amount(text)

    def rate(self, text: Column) -> Column:
        return parse_rate(text)

    def summands(self) -> list[str]:
        """Split kopecks into high and low bits. Summing precedes conversion, so an invalid rate must null them here."""
        kopecks = "if(rate IS NULL, NULL, CAST(amount * 100 AS LONG))"
        return [f"shiftright({kopecks}, {_LOW_BITS})", f"{kopecks} & {_HIGH_UNIT - 1}"]

    def converted(self, part_cols: Sequence[str]) -> str:
        """Return SQL that is null when no conversion is needed (most rows); :meth:`total` then uses the parts."""
        return f"if(rate = 1 AND rate_copies = 1, NULL, round({_combine_kopeck_parts(*part_cols)} * (rate * rate_copies)))"

    def total(self, converted_col: str, part_cols: Sequence[str]) -> str:
        converted_sum = f"sum({converted_col})"
        base_sum = _combine_kopeck_parts(
            *[f"sum(if({converted_col} IS NULL, {part}, NULL))" for part in part_cols]
        )
        return f"coalesce({converted_sum} + {base_sum}, {converted_sum}, {base_sum}) * 0.01"


class Float32Arithmetic(MoneyArithmetic):
    """Arithmetic that uses 32-bit floats for amounts, rates and their products, and sums them as doubles.

    This loses kopeck precision above about 130,000 roubles and exists only to reproduce legacy mart results.
    """

    parts = ("sum",)

    def amount(self, text: Column) -> Column:
        return F.when(parse_amount(text).isNotNull(), parse_float32(text))

    def rate(self, text: Column) -> Column:
        return F.when(parse_rate(text).isNotNull(), parse_float32(text))

    def summands(self) -> list[str]:
        return ["CAST(amount * rate AS DOUBLE)"]

    def converted(self, part_cols: Sequence[str]) -> str:
        return f"round({part_cols[0]} * rate_copies, 2)"

    def total(self, converted_col: str, part_cols: Sequence[str]) -> str:
        return f"round(sum({converted_col}), 2)"


EXACT = ExactArithmetic()
FLOAT32 = Float32Arithmetic()


def _combine_kopeck_parts(high: str, low: str) -> str:
    return f"({high} * {_HIGH_UNIT}BD + {low})"
