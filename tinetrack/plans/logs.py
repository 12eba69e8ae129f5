"""Data quality and duty period reports for the raw vehicle logs."""

from pyspark.sql import DataFrame, SparkSession

from tinetrack.operators import duty, logs
from tinetrack.operators.readings import join_manifest
from tinetrack.plans.outputs import write_output
from tinetrack.schema import READING_SCHEMA
from tinetrack.sources.tables import read_table


def parse_vehicle_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every usable log line as a typed reading, including off-duty readings."""
    readings = logs.parse_usable_readings(read_table(spark, data_dir, "log_lines"))
    return write_output(
        readings.select("line_id", "file_name", *READING_SCHEMA), output_dir, "readings"
    )


def quarantine_log_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine log lines that fail strict validation, with the rejection reason."""
    parsed = logs.parse_lines(read_table(spark, data_dir, "log_lines"))
    return write_output(
        logs.select_rejected_lines(parsed), output_dir, "quarantined_lines"
    )


def log_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values per log and field, to find failing sensors."""
    return logs.compute_field_quality(read_table(spark, data_dir, "log_lines"))


def reconcile_fleet_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which log files are missing, empty or not in the manifest."""
    tables = ("fleet_manifest", "log_files", "log_lines")
    return logs.reconcile_manifest(
        *(read_table(spark, data_dir, name) for name in tables)
    )


def log_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many readings consolidation retains for each log in the manifest."""
    return duty.retention(_compute_fleet_log_totals(spark, data_dir))


def fleet_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the consolidated readings of each vehicle category."""
    return duty.summarise_categories(_compute_fleet_log_totals(spark, data_dir))


def duty_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log lines at which a vehicle goes on or off duty."""
    lines = read_table(spark, data_dir, "log_lines")
    transitions = duty.find_transitions(
        logs.parse_usable_readings(lines), sized_by=lines
    )
    return transitions.select("line_id", "file_name", "ts_ms", "transition")


def duty_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each log into duty periods, with the duration and load count of each."""
    lines = read_table(spark, data_dir, "log_lines")
    return duty.find_duty_periods(logs.parse_usable_readings(lines), sized_by=lines)


def compare_cleaning_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the readings retained by default and strict cleaning for each log."""
    lines = read_table(spark, data_dir, "log_lines")
    return duty.compare_modes(logs.parse_usable_readings(lines), sized_by=lines)


def _compute_fleet_log_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "log_lines")
    readings = join_manifest(
        logs.parse_usable_readings(lines), read_table(spark, data_dir, "fleet_manifest")
    )
    return duty.compute_log_totals(
        duty.mark_kept(readings, sized_by=lines), "file_name", "category"
    )
