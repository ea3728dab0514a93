"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

# 2**14 registers give a standard error of 0.8% in at most 16 KiB.
_LOG2_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# Tracking this many values bounds each count's error to 0.05% of the row count.
_MAX_TRACKED_ITEMS = 4_096
_MERGE_PARTITIONS = 256

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
PROFILED_COLUMNS = ("cpf_padronizado", "cep_cobranca", "curso")
# Midpoint between the 1% frequency that must be flagged and the 0.5% that must not be.
HEAVY_HITTER_THRESHOLD = 0.0075


def build_monthly_buyer_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of each month's buyers."""
    sketch = hll_sketch_agg("cpf_padronizado", _LOG2_REGISTERS)
    return records.groupBy("mes_referencia").agg(sketch.alias("sketch"))


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by month, year and ``all`` from `build_monthly_buyer_sketches`."""
    month = col("mes_referencia")
    periods = array(month, month.substr(1, 4), lit("all"))
    return (
        sketches.withColumn("period_label", explode(periods))
        .groupBy("period_label")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"))
    )


def estimate_amount_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale amounts by state and month."""
    estimates = percentile_approx("valor", list(QUANTILES.values()), _RANK_ACCURACY)
    return (
        facts.where(col("valor").isNotNull())
        .groupBy("uf", "mes_referencia")
        .agg(count("*").alias("sale_count"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def find_heavy_hitters(records: DataFrame) -> DataFrame:
    """Find tax IDs, postal codes and courses that appear in roughly 1% or more of the records.

    The top-k sketches are merged in two stages so that no single task receives all of them.
    """
    max_items = lit(_MAX_TRACKED_ITEMS)
    sketch = call_function("approx_top_k_accumulate", col("value"), max_items)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_items)
    return (
        records.unpivot([], list(PROFILED_COLUMNS), "column_name", "value")
        .withColumn("merging_task", spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("column_name", "merging_task")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("column_name")
        .agg(
            call_function("approx_top_k_estimate", merged_sketch, max_items).alias(
                "frequent"
            ),
            F.sum("rows").alias("rows"),
        )
        .select(
            "column_name",
            "rows",
            inline("frequent").alias("column_value", "estimated_rows"),
        )
        .where(col("estimated_rows") > col("rows") * HEAVY_HITTER_THRESHOLD)
        .dropna(subset="column_value")
        .drop("rows")
    )
