"""Test helpers for inspecting the shuffles, writes and checkpoints of a job."""

import re

from pyspark.sql import DataFrameWriter, SparkSession


def record_written_plans(monkeypatch) -> dict[str, str]:
    """Record the physical plan of each subsequent Parquet write, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def record_checkpointed_columns(spark: SparkSession, monkeypatch) -> set[str]:
    """Record the columns written to subsequent checkpoints, which store rows uncompressed."""
    dataframe_cls = type(spark.range(0))
    columns = set()
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        columns.update(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    return columns


def extract_shuffle_keys(plan: str) -> str:
    """Return the hash partitioning keys of a plan's shuffles as a single string."""
    return " ".join(re.findall(r"Exchange hashpartitioning(.*)", plan))
