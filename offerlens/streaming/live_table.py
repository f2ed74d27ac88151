"""Base class for streaming jobs that accept arbitrarily late data.

A watermark would drop rows that arrive a day late, and without one Spark's state would grow
unbounded. These jobs instead keep state in Parquet, partitioned by day, and each micro-batch reads
only the period it affects. Every step is idempotent, which together with checkpointing prevents
data loss and duplicates on restart.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

POLL_INTERVAL = "5 minutes"


def create_stream_writer(
    stream: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Create a checkpointed writer triggered every ``interval``, or by ``availableNow`` if None."""
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


class LiveTable(ABC):
    """A table under ``folder`` that is incrementally updated from a stream."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a failure, Spark calls this again with the same batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""

    def start(
        self, stream: DataFrame, interval: str | None = POLL_INTERVAL
    ) -> StreamingQuery:
        """Start processing ``stream``, resuming from the folder's checkpoint if there is one."""
        return (
            create_stream_writer(stream, self.folder, interval)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data in ``stream``, stop, and return the result."""
        self.start(stream, interval=None).awaitTermination()
        return self.read()
