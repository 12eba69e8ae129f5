"""Readers for a folder of raw vehicle logs and the manifest that lists the fleet's logs.

A log is a file directly in the folder, or a subfolder of segments that are read in name order.
Logs are read as text lines and then parsed with the declared reading schema
(:func:`tinetrack.operators.logs.parse_lines`). Spark's CSV reader would not distinguish lines with
too few fields, which may be usable, from lines with too many, which are invalid.
"""

import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from tinetrack.parallel import get_parallelism
from tinetrack.schema import to_ddl
from tinetrack.sources.files import (
    READ_ERRORS,
    Folder,
    to_record_batch,
    list_folder_entries,
)
from tinetrack.sources.tables import TABLES
from tinetrack.tasks import Batches, map_batches

MISSING, UNREADABLE = "missing", "unreadable"

SPLIT_BYTES = 32 << 20

_BLOCK_BYTES = 1 << 20
_COMPRESSED_EXTENSIONS = ("gz", "bz2", "lz4", "zst")

_LOG_FIELDS = dict.fromkeys(
    ("file_name", "category", "fault", "error", "segment"), pa.string()
)
_SPLIT_SCHEMA = pa.schema({**_LOG_FIELDS, "start": pa.int64(), "end": pa.int64()})
_BLOCK_SCHEMA = pa.schema({**_LOG_FIELDS, "block": pa.int64(), "text": pa.string()})


def read_logs(
    spark: SparkSession,
    path: str,
    manifest_df: DataFrame | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read logs into rows of ``line_id``, ``file_name``, ``category`` and ``raw_line``.

    With a manifest, tasks look up the listed names and open no other files; without one, all logs
    are read. Large files are split across tasks. A log that is :data:`MISSING` or
    :data:`UNREADABLE` (read failure or invalid UTF-8) produces rows with that ``fault`` and an
    ``error`` instead of a line. Lines from its readable splits are still returned, so materialise
    the result before filtering out the failed log.
    """
    folder = Folder.at(spark, path)
    if manifest_df is None:
        manifest_df = folder.entries(spark).selectExpr(
            "name AS file_name", "string(NULL) AS category"
        )

    def list_splits(batches: Batches) -> Batches:
        file_system, root = folder.open()
        for batch in batches:
            rows = [
                (name, category, *split)
                for name, category in zip(*batch.to_pydict().values())
                for split in _plan_splits(file_system, root, name, split_bytes)
            ]
            yield to_record_batch(rows, _SPLIT_SCHEMA)

    def read_splits(batches: Batches) -> Batches:
        file_system, root = folder.open()
        for batch in batches:
            for name, category, fault, error, *split in zip(
                *batch.to_pydict().values()
            ):
                log_path = f"{root}/{name}"
                for block in (
                    [_make_error_record(fault, error)]
                    if fault
                    else _read_blocks(file_system, log_path, *split)
                ):
                    yield to_record_batch([(name, category, *block)], _BLOCK_SCHEMA)

    logs_df = manifest_df.select("file_name", "category").hint("rebalance")
    splits_df = map_batches(logs_df, list_splits, _SPLIT_SCHEMA)
    repartitioned_df = splits_df.repartition(
        get_parallelism(spark), "file_name", "segment", "start"
    )
    lines_expr = r"split(replace(replace(text, '\r\n', '\n'), '\r', '\n'), '\n')"
    return (
        map_batches(repartitioned_df, read_splits, _BLOCK_SCHEMA)
        .selectExpr(
            *_LOG_FIELDS, "block", f"posexplode_outer({lines_expr}) AS (line, raw_line)"
        )
        .selectExpr("struct(segment, block, line) AS line_id", "raw_line", *_LOG_FIELDS)
        .drop("segment")
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``category`` from a CSV file with a header, or from Parquet."""
    reader = spark.read.schema(to_ddl(TABLES["fleet_manifest"]))
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return reader.parquet(path)


def _plan_splits(
    file_system: FileSystem, root: str, name: str | None, split_bytes: int
) -> Iterator[tuple]:
    """Yield the byte ranges of a log's segments. A compressed segment is one unbounded range."""
    try:
        is_valid_name = name and "/" not in name and name not in (".", "..")
        log_info = (
            file_system.get_file_info(f"{root}/{name}") if is_valid_name else None
        )
        if log_info is None or log_info.type == FileType.NotFound:
            yield _make_error_record(MISSING)
            return
        for segment in (
            [log_info]
            if log_info.is_file
            else list_folder_entries(file_system, log_info.path)
        ):
            step = (
                sys.maxsize
                if segment.extension in _COMPRESSED_EXTENSIONS
                else split_bytes
            )
            for start in range(0, segment.size if segment.is_file else 1, step):
                yield None, None, segment.path.removeprefix(
                    log_info.path
                ), start, start + step
    except READ_ERRORS as error:
        yield _make_error_record(UNREADABLE, f"{type(error).__name__}: {error}")


def _read_blocks(
    file_system: FileSystem, log_path: str, segment: str, start: int, end: int
) -> Iterator[tuple]:
    """Yield the lines that start within a byte range, in text blocks of about 1 MiB."""
    try:
        opener = file_system.open_input_file if start else file_system.open_input_stream
        with io.BufferedReader(opener(log_path + segment)) as stream:
            if start:
                start = stream.seek(start - 1) + len(stream.readline())
            while start < end and (
                block := stream.read(min(_BLOCK_BYTES, end - start))
            ):
                block += b"" if block.endswith(b"\n") else stream.readline()
                text = block.decode("utf-8" if start else "utf-8-sig")
                yield None, None, segment, start, text.removesuffix("\n").removesuffix(
                    "\r"
                )
                start += len(block)
    except READ_ERRORS as error:
        yield _make_error_record(UNREADABLE, f"{type(error).__name__}: {error}")


def _make_error_record(fault: str, error: str | None = None) -> tuple:
    return fault, error, None, None, None
