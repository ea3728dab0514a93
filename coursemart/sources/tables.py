"""Readers for input tables, each a Parquet file or directory ``<name>.parquet`` in one folder."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coursemart.session import checkpoint
from coursemart.sources.published import empty_table, is_corruption_error

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its stored schema, so that jobs can validate it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of raw text records for parsing; see `repartition_if_needed`."""
    return repartition_if_needed(read_table(spark, data_dir, name))


def read_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of whole files for parsing; see `repartition_files_if_needed`."""
    return repartition_files_if_needed(read_table(spark, data_dir, name))


def read_cache(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a rebuildable input table, treating it as empty if any file is missing or corrupt.

    The result is checkpointed so that an intermittent read failure cannot give consumers
    inconsistent data.
    """
    try:
        return checkpoint(
            spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
        )
    except (Py4JJavaError, PySparkException) as error:
        if not is_corruption_error(error):
            raise
        log.warning(
            "%s in %s is missing or corrupt and is treated as empty", name, data_dir
        )
        return empty_table(spark, schema)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has so few splits that most cores would be idle.

    Parsing text costs several times as much as shuffling it, and a daily delivery is often a single
    file. A large input has enough splits and is not shuffled.
    """
    return _repartition_scan(df, "seq", enough_splits_per_core=0.25)


def repartition_files_if_needed(files_df: DataFrame) -> DataFrame:
    """Repartition a table of whole files if it has too few splits; see `repartition_if_needed`.

    The threshold is higher because its row groups are so large that most small splits are empty.
    """
    return _repartition_scan(files_df, "file_id", enough_splits_per_core=1)


def _repartition_scan(
    df: DataFrame, unique_column: str, enough_splits_per_core: float
) -> DataFrame:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > num_cores * enough_splits_per_core:
        return df
    return df.repartition(num_cores, unique_column)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    # The braces make the path a glob, which the file source accepts for a single file too.
    return spark.readStream.schema(schema).parquet(f"{data_dir}/{{{name}.parquet}}")
