"""Regular expressions for parsing the semicolon-delimited sales files.

A quote opens a quoted section only at the start of a field. All repetition is possessive, so
matching runs in linear time without growing the stack, regardless of field or file length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    split,
    when,
)

from coursemart.functions.text import anchor_pattern

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))(?:[^;\r\n]++|\r(?!\n))*+'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
_RECORD_END = r"(?:\r?\n|\z)"
RECORD = rf"({_FIELD}(?:;{_FIELD})*+){_RECORD_END}"
FIRST_RECORD = rf"\A(?:\r?\n)*+{RECORD}"


def is_well_formed(text: Column, max_fields: Column) -> Column:
    """Check that all quotes in ``text`` are closed and no record exceeds ``max_fields`` fields."""
    record_template = f"{_FIELD}(?:;{_FIELD}){{0,%d}}+{_RECORD_END}"
    pattern = when(
        max_fields > 0,
        format_string(anchor_pattern(f"(?:{record_template})*+"), max_fields - 1),
    )
    return regexp_like(text, pattern)


def split_fields(record: Column) -> Column:
    """Split a well-formed record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(";")), lit(f"({_FIELD});")
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ";"))


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field returned by `split_fields`."""
    quoted_text, suffix = (
        regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
    )
    value = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), value).otherwise(field)
