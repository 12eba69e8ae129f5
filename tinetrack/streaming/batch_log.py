"""An append-only table with one partition per micro-batch and idempotent writes."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tinetrack import folders
from tinetrack.schema import to_ddl
from tinetrack.sources.records import from_records


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table at ``path``, partitioned by ``batch_id``."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, unless an earlier attempt completed successfully."""
        partition_path = f"{self.path}/batch_id={batch_id}"
        if not folders.exists(self.spark, f"{partition_path}/_SUCCESS"):
            df.select(*self.columns).write.mode("overwrite").parquet(partition_path)

    def read(self, before_batch_id: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before_batch_id``."""
        if not folders.exists(self.spark, self.path):
            return from_records(self.spark, [], self.columns)
        schema = to_ddl({**self.columns, "batch_id": "bigint"})
        df = self.spark.read.schema(schema).parquet(self.path)
        return (
            df if before_batch_id is None else df.where(f"batch_id < {before_batch_id}")
        ).drop("batch_id")
