"""Base class for streaming jobs: checkpointing, triggers and per-batch scratch cleanup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tinetrack.scratch import scratch_scope


class StreamJob(ABC):
    """A job that maintains the tables in ``output_dir`` from a streaming DataFrame."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(source_df)
            .writeStream.foreachBatch(self._process)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(source_df).awaitTermination()

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return source_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Spark replays the same batch after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output table."""

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.write_batch(batch_df, batch_id)
