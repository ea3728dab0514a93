"""All-or-nothing delivery handling: one invalid row rejects the entire delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    split,
    when,
)

from coursemart.operators.joins import broadcast_if_small, join_lookup
from coursemart.schemas import FACT

INVALID = "invalid"
LOOKUP_FAILED = "lookup_failed"
TOO_LARGE = "too_large"
BAD_VALUE = "bad_value"


def count_delivery_errors(df: DataFrame, error_column: str, reason: str) -> DataFrame:
    """Return ``total_rows``, ``bad_rows`` and ``bad_columns`` (in schema order) per delivery.

    ``error_column`` holds each row's comma-separated invalid column names and is empty for valid
    rows. Only distinct lists are collected, so memory use does not depend on delivery size.
    """
    has_errors = col(error_column) != ""
    invalid_columns = flatten(collect_set(when(has_errors, split(error_column, ","))))
    return df.groupBy("delivery_id").agg(
        lit(reason).alias("reason"),
        count_if(has_errors).alias("bad_rows"),
        array_join(array_intersect(lit(FACT.names), invalid_columns), ",").alias(
            "bad_columns"
        ),
        count("*").alias("total_rows"),
    )


def find_rejected_deliveries(
    df: DataFrame, error_column: str, reason: str
) -> DataFrame:
    """Return one rejection record per delivery with invalid rows; see `count_delivery_errors`."""
    return count_delivery_errors(
        df.where(col(error_column) != ""), error_column, reason
    ).drop("total_rows")


def drop_rejected_deliveries(
    df: DataFrame, rejections_df: DataFrame, rejection_count: int
) -> DataFrame:
    """Drop all rows that belong to a rejected delivery."""
    rejected_ids_df = broadcast_if_small(
        rejections_df.select("delivery_id"), rejection_count
    )
    return join_lookup(df, rejected_ids_df, ["delivery_id"], "left_anti")
