"""Spark session setup, with helpers for shared scratch storage and parallel actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Ids and codes are mostly digits, which Spark's default codec compresses poorly.
PARQUET_CODEC = "zstd"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark reports average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # One run compiles more classes than the default cache holds, and each micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With an isolated class loader, each streaming query would recompile all of those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing an expression's Python call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for these jobs. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("coursemart").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share one disk and process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and intermediate tables, visible to all executors.

    On a cluster it must be set in ``spark.checkpoint.dir``. A local session falls back to a
    temporary folder, which is removed when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="coursemart-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that Spark plans with its actual size.

    If ``df`` turns out to be small, a join can broadcast it and avoid shuffling the other side.
    """
    path = new_work_folder(df.sparkSession, "measured")
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def observe_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Callable[[], Any]]:
    """Return the observed ``df`` and a getter for ``aggregate``, to be called after an action.

    The getter needs no extra scan, unless Spark pruned ``df`` from that action and so reported no
    metrics. In that case ``df`` is read again.
    """
    observation = Observation()

    def get_value() -> Any:
        metrics = observation.get
        return metrics["value"] if metrics else df.agg(aggregate).first()[0]

    return df.observe(observation, aggregate.alias("value")), get_value


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so a retry never races a running action.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
