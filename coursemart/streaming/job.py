"""Base class for streaming jobs.

These jobs accept arbitrarily late data, so they use no watermarks. Per-sale and per-student state
is persisted in tables rather than in executor state stores, so it can grow without bound and be
queried.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one ``folder``.

    A new instance using the same folder resumes from the checkpoint. Spark may then replay the
    last batch, so `process` must be idempotent, even after a partial failure.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `process`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start a background query with a trigger such as ``processingTime="10 minutes"``."""
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.process)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(stream, availableNow=True).awaitTermination()
