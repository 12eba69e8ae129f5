"""Fleet utilisation reports."""

from pyspark.sql import DataFrame, SparkSession

from tinetrack.operators import activity, logs
from tinetrack.operators.readings import join_manifest
from tinetrack.sources.tables import read_table


def daily_vehicle_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily on-duty time, loaded time and distance for each vehicle in the manifest."""
    lines = read_table(spark, data_dir, "log_lines")
    readings = join_manifest(
        logs.parse_usable_readings(lines), read_table(spark, data_dir, "fleet_manifest")
    )
    return activity.compute_daily_utilisation(readings, sized_by=lines)


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each loaded trip with its pick-up and drop-off, maximum lift height and mean speed."""
    return activity.extract_trips(read_table(spark, data_dir, "forklift_readings"))


def load_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile activity and the fraction of loaded readings by weekday and hour."""
    return activity.compute_weekly_profile(
        read_table(spark, data_dir, "forklift_readings")
    )


def direction_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each forklift's loaded and empty readings by compass direction of travel."""
    return activity.compute_direction_profile(
        read_table(spark, data_dir, "forklift_readings")
    )
