"""Jobs that read the typed store: inspection, cleaning, unification and export."""

from pyspark.sql import DataFrame, SparkSession

from tinetrack.operators import duty, logs, readings
from tinetrack.plans.outputs import resolve_output_path, write_output
from tinetrack.schema import READING_SCHEMA
from tinetrack.sources.consolidated_csv import read_consolidated, write_consolidated
from tinetrack.sources.tables import read_table


def preview_stored_readings(
    spark: SparkSession, data_dir: str, rows: int = 5
) -> DataFrame:
    """Return the first ``rows`` stored readings, ordered by ``reading_id``."""
    return (
        read_table(spark, data_dir, "stored_readings").orderBy("reading_id").limit(rows)
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings with the same vehicle and timestamp but different values.

    These are not exact duplicates, so the store's uniqueness check does not reject them.
    """
    return readings.find_conflicts(read_table(spark, data_dir, "stored_readings"))


def consolidate_stored_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the cleaned table with each vehicle's readings in and around duty periods."""
    stored = readings.convert_stored_readings(
        read_table(spark, data_dir, "stored_readings")
    )
    cleaned = duty.filter_kept_readings(duty.mark_kept(stored, readings.STORE_ORDER))
    return write_output(
        cleaned.selectExpr("row_id AS reading_id", *READING_SCHEMA),
        output_dir,
        "cleaned",
    )


def unify_telemetry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the union of logs, training readings and the typed store with a common schema."""
    unified = readings.union_readings(
        logs.parse_usable_readings(read_table(spark, data_dir, "log_lines")),
        read_table(spark, data_dir, "forklift_readings"),
        read_table(spark, data_dir, "stored_readings"),
        read_table(spark, data_dir, "fleet_manifest"),
    )
    return write_output(unified, output_dir, "telemetry")


def export_training_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the typed store as a time-ordered consolidated CSV, then read it back."""
    path = resolve_output_path(spark, output_dir, "training_csv")
    stored = readings.convert_stored_readings(
        read_table(spark, data_dir, "stored_readings")
    )
    write_consolidated(stored, path, readings.STORE_ORDER.by)
    return read_consolidated(spark, path, multi_line=True).withColumnRenamed(
        "row_id", "line_no"
    )
