"""Series orderings for readings, and conversions between reading schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tinetrack.functions.times import epoch_micros, epoch_millis
from tinetrack.operators.ordered import Ordering
from tinetrack.schema import (
    FORKLIFTS,
    MEASUREMENT_COLUMNS,
    READING_SCHEMA,
    STORED_READING_SCHEMA,
)

# Each log file is one series, regardless of the vehicle IDs in its lines.
LOG_ORDER = Ordering("file_name", ("ts_ms", "line_id"))
VEHICLE_ORDER = Ordering("vehicle_id", ("ts_ms", "row_id"))
# For the output of convert_stored_readings, whose timestamps have microsecond precision.
STORE_ORDER = Ordering("vehicle_id", ("ts_us", "row_id"))


def convert_stored_readings(stored_df: DataFrame) -> DataFrame:
    """Convert stored readings to the analysis schema, plus ``row_id`` and microsecond ``ts_us``."""
    conversions = {
        "row_id": F.col("reading_id"),
        "vehicle_id": F.col("ffid"),
        "loaded": F.expr("int(loaded)"),
        "on_duty": F.expr("int(onduty)"),
        "ts_ms": epoch_millis("read_at"),
        "ts_us": epoch_micros("read_at"),
        **{name: F.expr(f"nanvl({name}, NULL)") for name in MEASUREMENT_COLUMNS},
    }
    return stored_df.withColumns(conversions).select("row_id", *READING_SCHEMA, "ts_us")


def join_manifest(df: DataFrame, manifest: DataFrame, how: str = "inner") -> DataFrame:
    """Join the manifest's ``category`` on ``file_name``; by default, drop unlisted files.

    The manifest grows with the fleet, so Spark decides from its size whether to broadcast it.
    """
    return df.join(manifest.select("file_name", "category"), "file_name", how)


def add_log_file_name(readings: DataFrame) -> DataFrame:
    """Derive ``file_name``, the manifest join key, from each reading's vehicle ID."""
    return readings.withColumn("file_name", F.expr("vehicle_id || '.csv'"))


def union_readings(
    log_df: DataFrame, training_df: DataFrame, stored_df: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Union log, training and stored readings, identified by ``origin`` and ``source_id``."""
    log_df = join_manifest(log_df, manifest, "left")
    training_df = training_df.withColumn("category", F.lit(FORKLIFTS))
    stored_df = join_manifest(
        add_log_file_name(convert_stored_readings(stored_df)), manifest, "left"
    )
    return (
        log_df.selectExpr(
            "'log' AS origin", "line_id AS source_id", "category", *READING_SCHEMA
        )
        .union(
            training_df.selectExpr("'training'", "row_id", "category", *READING_SCHEMA)
        )
        .union(stored_df.selectExpr("'store'", "row_id", "category", *READING_SCHEMA))
    )


def find_conflicts(stored_df: DataFrame) -> DataFrame:
    """Find duplicate (vehicle, timestamp) keys in the store and list the fields that differ."""
    value_columns = [
        name for name in STORED_READING_SCHEMA if name not in ("ffid", "read_at")
    ]
    differing_sql = ", ".join(
        f"if(min({name}) != max({name}), '{name}', NULL)" for name in value_columns
    )
    return (
        stored_df.groupBy("ffid", "read_at")
        .agg(
            F.count("*").alias("versions"),
            F.min("reading_id").alias("first_reading_id"),
            F.max("reading_id").alias("last_reading_id"),
            F.expr(f"concat_ws(',', {differing_sql})").alias("differing_fields"),
        )
        .where("versions > 1")
    )
