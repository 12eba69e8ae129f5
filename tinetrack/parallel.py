"""Helpers that increase parallelism when a single Spark job would leave cores idle."""

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tinetrack import folders

MAX_CONCURRENT_JOBS = 8

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def repartition_if_small(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input with enough files or bytes for adequate parallelism is not shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if df.isStreaming or not 0 < folders.count_input_files(df) <= num_cores // 2:
        return df
    file_sizes = [
        folders.get_file_size(spark, path) for path in folders.list_input_files(df)
    ]
    num_splits = sum(1 + size // _MIN_SPLIT_BYTES for size in file_sizes)
    return (
        df.repartition(num_cores, *unique_key) if num_splits <= num_cores // 2 else df
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
