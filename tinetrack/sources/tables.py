"""The fleet's Parquet tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tinetrack.schema import (
    READING_SCHEMA,
    STORED_READING_SCHEMA,
    TEXT_READING_SCHEMA,
    to_ddl,
)

TABLES = {
    # The raw vehicle logs, one row per line. line_id gives the line order within a file.
    "log_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "collected_at": "timestamp_ntz",
        "raw_line": "string",
    },
    # The listing of the log folder, including zero-byte files.
    "log_files": {"file_name": "string", "created_at": "timestamp_ntz"},
    # The log files that belong to the fleet, with each vehicle's category.
    "fleet_manifest": {"file_name": "string", "category": "string"},
    # Consolidated, labelled readings for training. row_id gives their file order.
    "forklift_readings": {"row_id": "bigint", **READING_SCHEMA},
    # The archive of uploaded CSV files, one row per file.
    "uploads": {
        "upload_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "csv_text": "string",
    },
    # Snapshots of the typed store and of the all-text store.
    "stored_readings": {"reading_id": "bigint", **STORED_READING_SCHEMA},
    "stored_text_readings": {"text_id": "bigint", **TEXT_READING_SCHEMA},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`TABLES` with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{data_dir}/{name}.parquet")
