"""Parse amounts and metrics from text.

Spark's casts are more lenient than the feeds allow (``12d`` and ``Infinity`` are valid doubles in
Spark), so each cast is guarded by a format check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, replace, try_divide, when
from pyspark.sql.types import DecimalType

from coursemart.functions.text import ASCII_SPACES, trim_spaces, anchor_pattern
from coursemart.schemas import AMOUNT, TOTAL

_PLAIN_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_NUMBER = rf"{_PLAIN_DECIMAL}(?:[eE][+-]?[0-9]++)?"
_STANDARD_AMOUNT = anchor_pattern(r"(?:R\$ )?[0-9]++[.,][0-9]{2}")
_ZERO_THRESHOLD = 1e-40


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse an exact decimal, rounding half away from zero; null on invalid input or overflow."""
    # Rounding 1e-99999999 exactly would take minutes, so flush near-zero values to zero first.
    scientific = when(F.abs(text.try_cast("double")) < _ZERO_THRESHOLD, "0").otherwise(
        text
    )
    number = when(text.rlike(anchor_pattern(_PLAIN_DECIMAL)), text).when(
        text.rlike(anchor_pattern(_NUMBER)), scientific
    )
    return number.try_cast(data_type)


def parse_amount(text: Column) -> Column:
    """Parse a BRL amount such as ``R$ 1.234,56`` or ``1234.56``; null for invalid input.

    Dots are thousands separators only when a comma is present, so ``1.234`` parses as 1.23. The
    common format, two decimal places with no thousands separator, takes a fast path.
    """
    comma, dot = lit(","), lit(".")
    fast_path = replace(replace(text, lit("R$ ")), comma, dot).try_cast(AMOUNT)
    stripped = trim_spaces(replace(replace(text, lit("R$")), lit(" ")))
    normalized = replace(replace(stripped, dot), comma, dot)
    fallback = parse_decimal(
        when(text.contains(","), normalized).otherwise(stripped), AMOUNT
    )
    return when(text.rlike(_STANDARD_AMOUNT), fast_path).otherwise(fallback)


def parse_metric(text: Column) -> Column:
    """Parse a finite double with no range check; null for decimal commas, units or other text."""
    number = text.try_cast("double")
    return when(
        text.rlike(anchor_pattern(_NUMBER, ASCII_SPACES))
        & (F.abs(number) < float("inf")),
        number,
    )


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark does not treat NaN as missing."""
    return when(~isnan(number), number)


def total(amount: Column | str) -> Column:
    """Aggregate the non-null amounts into an exact sum, or zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding; null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
