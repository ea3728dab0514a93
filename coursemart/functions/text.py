"""Column expressions for raw text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, concat_ws, lit, regexp_replace, when

# Missing-value tokens from spreadsheets and export tools. Matching is exact and case-sensitive.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All Unicode whitespace characters.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
UNICODE_SPACES = r"\p{IsWhite_Space}*+"
ASCII_SPACES = r"\s*+"


def anchor_pattern(pattern: str, padding: str = "") -> str:
    """Anchor ``pattern`` to the entire string. Unlike ``$``, this rejects a trailing newline."""
    return rf"\A{padding}(?:{pattern}){padding}\z"


def trim_spaces(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` strips only plain spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return when(~text.isin(*MISSING_TOKENS), text)


def digits_of(text: Column) -> Column:
    """Extract the ASCII digits of ``text`` in order; null input returns an empty string."""
    return regexp_replace(coalesce(text, lit("")), "[^0-9]+", "")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
