"""Column expressions and DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    regexp_count,
    shiftrightunsigned,
    transform,
    xxhash64,
)

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def to_utf8(text: Column | str) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning zero for null."""
    return regexp_count(null_to_empty(text), lit(WORD)).cast("long")


def uniform(seed: int | str | Column, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1), deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal that the optimizer parses once."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Apply ``expression`` to ``value``, which is evaluated at most once per row even in a loop."""
    return transform(array(value), expression)[0]


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at 4 MB unless already configured, and return ``df``.

    Spark's default suits narrow rows. With documents, each task would hold several times 64 MB.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, "4m")
    return df


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column, fields: Sequence[str]) -> DataFrame:
    """Evaluate ``struct`` once per row and add the given ``fields`` as top-level columns."""
    temp_column = get_unused_column_name(df, "fields")
    field_columns = {field: col(temp_column)[field] for field in fields}
    return (
        df.withColumn(temp_column, struct).withColumns(field_columns).drop(temp_column)
    )
