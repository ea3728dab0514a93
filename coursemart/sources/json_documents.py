"""Decode whole JSON files inside Spark tasks.

Spark's JSON functions would rewrite ``44074530726.0`` as ``4.4074530726E10`` and accept trailing
text after the document, so these files are parsed with Python's decoder in an Arrow UDF. This
module is pickled by value with the tasks and must not import the rest of the package.
"""

import json
import sys
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_LIST = pa.list_(pa.string())
_RECORD_LIST = pa.struct({"keys": _STRING_LIST, "records": pa.list_(_STRING_LIST)})
_ENTRIES = pa.list_(pa.struct({"key": pa.string(), "texts": _STRING_LIST}))


def decode_record_list(file_bytes: Column, fields: Sequence[str]) -> Column:
    """Decode a JSON array of objects, returning null for any other content.

    ``keys`` lists the ``fields`` present in at least one object. ``records`` holds one list per
    object, with the values of ``fields`` as strings.
    """

    def extract_records(document: object) -> dict | None:
        if not isinstance(document, list) or not all(
            isinstance(item, dict) for item in document
        ):
            return None
        return {
            "keys": [
                field for field in fields if any(field in item for item in document)
            ],
            "records": [
                [_text(item.get(field)) for field in fields] for item in document
            ],
        }

    return _decode_json_column(file_bytes, extract_records, _RECORD_LIST)


def decode_map_of_objects(file_bytes: Column, fields: Sequence[str]) -> Column:
    """Decode a JSON map of objects with optional string ``fields``; null for any other content."""

    def extract_values(value: object) -> list | None:
        if not isinstance(value, dict):
            return None
        field_values = [value.get(field) for field in fields]
        return (
            field_values
            if all(v is None or type(v) is str for v in field_values)
            else None
        )

    return _decode_json_column(
        file_bytes, lambda document: _entries(document, extract_values), _ENTRIES
    )


def decode_map_of_lists(file_bytes: Column) -> Column:
    """Decode a JSON map of string lists, returning null for any other content."""

    def extract_values(value: object) -> list | None:
        return (
            value
            if isinstance(value, list) and all(type(v) is str for v in value)
            else None
        )

    return _decode_json_column(
        file_bytes, lambda document: _entries(document, extract_values), _ENTRIES
    )


class _Number(str):
    """A JSON number that preserves its original text."""


def _decode_json_column(
    file_bytes: Column, convert: Callable[[object], object], return_type: pa.DataType
) -> Column:
    @arrow_udf(from_arrow_type(return_type))
    def decode_json_files(files: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_json_file(file.as_py(), convert) for file in files], return_type
        )

    return decode_json_files(file_bytes)


def _parse_json_file(content: bytes, convert: Callable[[object], object]) -> object:
    try:
        return convert(
            json.loads(
                content.decode(),
                parse_int=_Number,
                parse_float=_Number,
                parse_constant=_reject_constant,
            )
        )
    except (ValueError, RecursionError):
        return None


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _entries(
    document: object, extract_values: Callable[[object], list | None]
) -> list | None:
    if not isinstance(document, dict):
        return None
    entries = {key: extract_values(value) for key, value in document.items()}
    if None in entries.values():
        return None
    return [
        {"key": _text(key), "texts": list(map(_text, values))}
        for key, values in entries.items()
    ]


def _text(value: object) -> str | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else _to_json_string(value)
    # A JSON escape can produce an unpaired surrogate, which UTF-8 cannot encode.
    return text if text.isascii() else text.encode(errors="replace").decode()


def _to_json_string(value: object) -> str:
    match value:
        case _Number():
            return value
        case list():
            return f"[{','.join(map(_to_json_string, value))}]"
        case dict():
            pairs = (
                f"{_to_json_string(key)}:{_to_json_string(item)}"
                for key, item in value.items()
            )
            return f"{{{','.join(pairs)}}}"
        case _:
            return json.dumps(value, ensure_ascii=False)
