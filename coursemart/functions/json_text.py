"""Strict JSON parsing.

By default, ``from_json`` accepts single quotes, ignores content after the first value, returns
partial results for malformed input and coerces any value to a string. That is too permissive for
untrusted service responses.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def _parse_single_value(text: Column, open_bracket: str, value_type: str) -> Column:
    # Wrapping in an array forces the parser to reach the null sentinel, so trailing text fails.
    wrapped = concat(lit('{"items":['), text, lit(",null]}"))
    parsed = from_json(
        wrapped, f"items array<{value_type}>, broken string", _STRICT_JSON_OPTIONS
    )
    is_valid = parsed["broken"].isNull() & (size(parsed["items"]) == 2)
    return when(
        text.rlike(rf"\A\s*\{open_bracket}") & is_valid, get(parsed["items"], 0)
    )


def _build_object_schema(keys: tuple[str, ...]) -> str:
    return f"struct<{', '.join(f'`{key}`: variant' for key in keys)}>"


def parse_object(text: Column, *keys: str) -> Column:
    """Parse the given top-level keys of a single JSON object as variants; null for other input."""
    return _parse_single_value(text, "{", _build_object_schema(keys))


def parse_object_list(text: Column, *keys: str) -> Column:
    """Parse the given keys of each object in a single JSON array; null for other input."""
    return _parse_single_value(text, "[", f"array<{_build_object_schema(keys)}>")


def get_string_value(variant: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))
