"""Consolidation of a stream of raw log lines."""

from pyspark.sql import DataFrame, SparkSession

from tinetrack.plans.refresh import ConsolidatedLogs
from tinetrack.streaming.job import StreamJob


class ContinuousConsolidation(StreamJob):
    """Merges log lines into the on-duty table. Lines may be out of order or arbitrarily late."""

    def __init__(self, spark: SparkSession, manifest: DataFrame, output_dir: str):
        super().__init__(spark, output_dir)
        self._manifest = manifest
        self._table = ConsolidatedLogs(spark, output_dir)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_df, self._manifest)

    def read(self) -> DataFrame:
        return self._table.read()
