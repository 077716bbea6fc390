"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barsignal.folders import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder.

    When restarted with the same folder, it resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, *streams: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start the streaming query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all currently available input, then stop and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer that connects the input streams to the job's sink."""


class UpsertJob(StreamJob):
    """A streaming job that upserts each micro-batch into keyed tables.

    On restart, Spark replays the interrupted micro-batch. Jobs use the batch ID as the commit number and
    read their state as of the previous batch, so a replay neither loses nor duplicates data.
    """

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        return self._messages(*streams).writeStream.foreachBatch(
            scratch_scope()(self._absorb)
        )

    @abstractmethod
    def _messages(self, *streams: DataFrame) -> DataFrame:
        """Combine the inputs into one stream with only the columns that ``_absorb`` needs."""

    @abstractmethod
    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Batch IDs start at 0."""
