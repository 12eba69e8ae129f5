"""Run this package's Python code on Arrow batches, even on executors where it is not installed."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tinetrack import folders
from tinetrack.scratch import get_shared_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE = Path(__file__).parent
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_distribution_lock = Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | pa.Schema
) -> DataFrame:
    """Distribute this package to the executors and apply ``func`` with ``df.mapInArrow``."""
    _distribute_package(df.sparkSession)
    spark_schema = schema if isinstance(schema, str) else from_arrow_schema(schema)
    return df.mapInArrow(func, spark_schema)


def batch_udf(return_type: str) -> Callable:
    """Distribute this package to the executors and return an ``arrow_udf`` decorator."""
    _distribute_package(SparkSession.active())
    return F.arrow_udf(return_type)


def _distribute_package(spark: SparkSession) -> None:
    """Ship the package sources to the executors via the shared folder, once per application.

    Skipped if the package is not a directory, as it was already shipped as a ``--py-files`` archive.
    """
    context = spark.sparkContext
    with _distribution_lock:
        if context not in _contexts_with_package and _PACKAGE.is_dir():
            path = f"{get_shared_folder(spark)}/{_PACKAGE.name}-{context.applicationId}.zip"
            _write_source_archive(spark, path)
            context.addPyFile(folders.to_uri(spark, path))
            _contexts_with_package.add(context)


def _write_source_archive(spark: SparkSession, path: str) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(source_file.relative_to(_PACKAGE.parent)), source_file.read_bytes()
            )
    file_system, hadoop_path = folders.get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
