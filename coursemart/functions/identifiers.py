"""Column expressions for tax IDs (CPF) and postal codes (CEP). Check digits are not validated."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lpad,
    regexp_count,
    regexp_replace,
    replace,
    when,
)

from coursemart.functions.text import digits_of, anchor_pattern

TAX_ID_DIGITS = 11
POSTAL_CODE_DIGITS = 8

_TAX_ID_GROUPS = "([0-9]{3})([0-9]{3})([0-9]{3})([0-9]{2})"
_UNFORMATTED_TAX_ID = anchor_pattern("[0-9]{11}")
_FORMATTED_TAX_ID = anchor_pattern(r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}")
_MASKED_TAX_ID = anchor_pattern(r"\*\*\*\.[0-9]{3}\.[0-9]{3}-\*\*")
# A formatted or unformatted ID that is not part of a longer number. Captures digits 4-6 and 7-9.
_UNMASKED_TAX_ID_IN_TEXT = r"(?<![0-9])[0-9]{3}(?:\.([0-9]{3})\.([0-9]{3})-|([0-9]{3})([0-9]{3}))[0-9]{2}(?![0-9])"
_STANDARD_POSTAL_CODE = anchor_pattern("[0-9]{5}-?[0-9]{3}")


def standard_tax_id(text: Column) -> Column:
    """Normalize a tax ID to ``ddd.ddd.ddd-dd``; null unless it has 10 or 11 digits.

    Ten-digit IDs are assumed to have lost a leading zero. The two common formats are checked first
    to skip digit extraction.
    """
    digits = digits_of(text)
    from_digits = regexp_replace(
        lpad(digits, TAX_ID_DIGITS, "0"), _TAX_ID_GROUPS, "$1.$2.$3-$4"
    )
    dotted_prefix = concat_ws(
        ".", text.substr(1, 3), text.substr(4, 3), text.substr(7, 3)
    )
    return (
        when(text.rlike(_FORMATTED_TAX_ID), text)
        .when(
            text.rlike(_UNFORMATTED_TAX_ID),
            concat_ws("-", dotted_prefix, text.substr(10, 2)),
        )
        .when(length(digits).isin(TAX_ID_DIGITS - 1, TAX_ID_DIGITS), from_digits)
    )


def mask_tax_id(text: Column) -> Column:
    """Mask a tax ID as ``***.ddd.ddd-**``; null unless it has exactly 11 digits.

    Masked IDs are not unique across students, so join on the ID before masking.
    """
    digits = digits_of(text)
    masked = regexp_replace(digits, _TAX_ID_GROUPS, "***.$2.$3-**")
    return when(length(digits) == TAX_ID_DIGITS, masked)


def mask_standard_tax_id(standard: Column) -> Column:
    """Mask the output of `standard_tax_id`. Like `mask_tax_id`, but skips digit extraction."""
    return concat(lit("***"), standard.substr(4, 9), lit("**"))


def is_masked(text: Column) -> Column:
    """Check whether the entire ``text`` is a masked tax ID; null for null input."""
    return text.rlike(_MASKED_TAX_ID)


def count_unmasked_tax_ids(text: Column) -> Column:
    """Count the unmasked tax IDs in free text."""
    return regexp_count(text, lit(_UNMASKED_TAX_ID_IN_TEXT))


def redact_tax_ids(text: Column) -> Column:
    """Mask every unmasked tax ID in free text."""
    return regexp_replace(text, _UNMASKED_TAX_ID_IN_TEXT, "***.$1$3.$2$4-**")


def standard_postal_code(text: Column) -> Column:
    """Return the last eight digits, left-padded with zeros; null if there are no digits."""
    unhyphenated = replace(text, lit("-"))
    padded = concat(lit("0" * POSTAL_CODE_DIGITS), digits_of(text))
    return when(text.rlike(_STANDARD_POSTAL_CODE), unhyphenated).when(
        text.rlike("[0-9]"), padded.substr(-POSTAL_CODE_DIGITS, POSTAL_CODE_DIGITS)
    )


def postal_code_treatment(text: Column) -> Column:
    """Classify how `standard_postal_code` handles ``text``: missing, padded, kept or cut."""
    digit_count = length(digits_of(text))
    return (
        when(digit_count == POSTAL_CODE_DIGITS, "kept")
        .when(digit_count > POSTAL_CODE_DIGITS, "cut")
        .when(digit_count > 0, "padded")
        .otherwise("missing")
    )
