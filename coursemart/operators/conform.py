"""Conforming report rows to the fact table's schema and length limits."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    TimestampType,
)

from coursemart.functions.dates import parse_iso_date, parse_iso_instant
from coursemart.functions.numbers import nan_to_null, parse_decimal
from coursemart.functions.text import (
    concat_matching_names,
    null_if_missing,
    anchor_pattern,
)
from coursemart.operators.columns import require_columns
from coursemart.schemas import DOUBLE, FACT, FACT_TEXT_LIMITS, SALE_KEY


def conform_text(report: DataFrame) -> DataFrame:
    """Parse an all-string report into the fact schema.

    Malformed or oversized values become null and are listed in ``bad_columns``, as is a missing
    sale id. Values are never trimmed or truncated. Extra columns pass through.
    """
    report = require_columns(report, FACT.names, "report")
    normalized_df = report.withColumns(
        {name: null_if_missing(col(name)) for name in FACT.names}
    )
    return _conform(
        normalized_df, {f.name: _parse(col(f.name), f.dataType) for f in FACT}
    )


def conform_typed(report: DataFrame) -> DataFrame:
    """Conform an already typed report like `conform_text`, rounding and downcasting numbers."""
    double_cols = [field.name for field in report.schema if field.dataType == DOUBLE]
    normalized_df = report.withColumns(
        {name: nan_to_null(col(name)) for name in double_cols}
    )
    return _conform(
        normalized_df, {f.name: col(f.name).try_cast(f.dataType) for f in FACT}
    )


def _parse(text: Column, data_type: DataType) -> Column:
    match data_type:
        case DecimalType():
            return parse_decimal(text, data_type)
        case DateType():
            return parse_iso_date(text)
        case TimestampType():
            return parse_iso_instant(text)
        case BooleanType():
            return when(
                text.rlike(anchor_pattern("(?i)true|false")), text.try_cast(data_type)
            )
        case _:
            return text


def _conform(df: DataFrame, typed_cols: Mapping[str, Column]) -> DataFrame:
    conformed_cols = dict(typed_cols)
    for name, max_length in FACT_TEXT_LIMITS.items():
        conformed_cols[name] = when(length(name) <= max_length, typed_cols[name])
    combined_df = df.withColumns(
        {f"_fitted_{name}": value for name, value in conformed_cols.items()}
    )

    def is_invalid(name: str) -> Column:
        is_null = col(f"_fitted_{name}").isNull()
        return is_null if name in SALE_KEY else is_null & col(name).isNotNull()

    return combined_df.select(
        *(name for name in df.columns if name not in FACT.names),
        *(col(f"_fitted_{name}").alias(name) for name in FACT.names),
        concat_matching_names({name: is_invalid(name) for name in FACT.names}).alias(
            "bad_columns"
        ),
    )
