"""Exact column statistics for any flat table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    length,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from coursemart.schemas import TIMESTAMP


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's ``column_name``, 1-based ``column_no`` and ``data_type``."""
    columns = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(field.dataType.simpleString()).alias("data_type"),
        )
        for position, field in enumerate(df.schema, 1)
    ]
    return df.sparkSession.tvf.inline(array(*columns))


def profile_columns(df: DataFrame) -> DataFrame:
    """Extend `describe_columns` with row, null and distinct counts and the maximum string length.

    All columns share one scan and one shuffle of each task's distinct (column, value) pairs.
    """
    exploded_df = df.select(
        posexplode(array(*map(_as_text, df.schema))).alias("at", "value")
    )
    value, row_count = col("value"), col("count")
    stats_df = (
        exploded_df.groupBy("at", "value")
        .count()
        .groupBy((col("at") + 1).alias("column_no"))
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(when(value.isNull(), row_count)).alias("null_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )
    schema_df = describe_columns(df)
    count_columns = ("total_rows", "null_rows", "distinct_values")
    return schema_df.join(stats_df, "column_no", "left").select(
        *schema_df.columns,
        *(zeroifnull(name).alias(name) for name in count_columns),
        when(col("data_type") == "string", col("max_length")).alias("max_length"),
    )


def _as_text(field: StructField) -> Column:
    value = col(f"`{field.name}`")
    # Use epoch microseconds because local time strings are ambiguous when daylight saving ends.
    return (unix_micros(value) if field.dataType == TIMESTAMP else value).cast("string")
