"""Intermediate tables in the cluster's shared folder.

A result reused by several steps is materialised as Parquet under ``spark.checkpoint.dir``.
Unlike a cached DataFrame, it survives executor loss, and downstream steps read only the
columns they need.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tinetrack import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tinetrack-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, or in the enclosing :func:`scratch_scope`."""
    parent = _scope_folder.get() or get_shared_folder(spark).rstrip("/")
    return f"{parent}/tinetrack-{label}-{uuid.uuid4().hex}"


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows``, then read it back.

    If the path contains anything else, raise an error without modifying it.
    """
    folders.check_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, to avoid recomputation."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created in this context to a new folder and delete it on exit.

    DataFrames backed by those tables must not be used after the context exits.
    """
    folder = new_scratch_path(spark, "scope")
    file_system, hadoop_path = folders.get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system.delete(hadoop_path, True)
