"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from coursemart.operators.sequences import Sequences


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``lower_median`` and ``upper_median`` of each group's non-null values.

    These are the two middle values for an even count, and equal for an odd count. Spark's built-in
    exact median collects a group in one task; this uses a cumulative count over distinct values.
    """
    counts_df = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
    )
    cumulative_df = (
        Sequences.of(counts_df, keys, [value_col])
        .with_running_sum("_reached", col("_rows"))
        .with_overall("_all", F.sum("_rows"))
        .rows()
    )
    midpoint_offset = col("_reached") * 2 - col("_all")
    return (
        cumulative_df.where(midpoint_offset >= 0)
        .groupBy(*keys)
        .agg(
            F.min(value_col).alias("lower_median"),
            F.min(when(midpoint_offset > 0, col(value_col))).alias("upper_median"),
        )
    )
