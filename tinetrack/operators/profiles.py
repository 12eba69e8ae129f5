"""Distribution profiles of sensor values and features.

Each profile computes all its columns in a single aggregation and unpivots the small result, so the
readings are scanned once and never exploded.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tinetrack.functions.motion import SENSOR_CAPS, clip_sensor

# The relative rank error of a vehicle's sensor quantile is at most 1 / accuracy.
SENSOR_QUANTILE_ACCURACY = 1_000


def build_clip_report(readings: DataFrame) -> DataFrame:
    """Report how often each vehicle's sensors exceed their caps, with raw and capped means."""

    def build_aggregates(sensor: str) -> list[Column]:
        return [
            F.count(sensor).alias("value_count"),
            F.count_if(F.col(sensor) > SENSOR_CAPS[sensor]).alias("clipped_count"),
            F.max(sensor).alias("raw_max"),
            F.avg(sensor).alias("raw_mean"),
            F.avg(clip_sensor(sensor)).alias("capped_mean"),
        ]

    vehicle_readings = readings.where("vehicle_id IS NOT NULL")
    return profile_columns(
        vehicle_readings, ["vehicle_id"], "sensor", SENSOR_CAPS, build_aggregates
    )


def estimate_sensor_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles for each vehicle and sensor."""

    def build_aggregates(sensor: str) -> list[Column]:
        quantiles = F.percentile_approx(
            sensor, [0.5, 0.95, 0.99], SENSOR_QUANTILE_ACCURACY
        )
        quantile_columns = [
            quantiles[i].alias(name) for i, name in enumerate(("p50", "p95", "p99"))
        ]
        return [F.count(sensor).alias("value_count"), *quantile_columns]

    vehicle_readings = readings.where("vehicle_id IS NOT NULL")
    profile_df = profile_columns(
        vehicle_readings, ["vehicle_id"], "sensor", SENSOR_CAPS, build_aggregates
    )
    return profile_df.where("value_count > 0")


def profile_by_label(features: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute counts, range, mean and standard deviation of the given features per label."""

    def build_aggregates(name: str) -> list[Column]:
        return [
            F.expr(f"count({name}) AS value_count"),
            F.expr(f"count(*) - count({name}) AS null_count"),
            F.expr(f"double(min({name})) AS min_value"),
            F.expr(f"double(max({name})) AS max_value"),
            F.expr(f"avg({name}) AS mean_value"),
            F.expr(f"stddev_pop({name}) AS std_value"),
        ]

    profile_df = profile_columns(
        features, ["loaded"], "feature", feature_names, build_aggregates
    )
    return profile_df.select(
        "feature", *(name for name in profile_df.columns if name != "feature")
    )


def profile_columns(
    df: DataFrame,
    group_by: Sequence[str],
    name_column: str,
    columns: Iterable[str],
    build_aggregates: Callable[[str], list[Column]],
) -> DataFrame:
    """Return one row per group and column, with the column's name and its aggregates."""
    structs = [
        F.struct(F.lit(name).alias(name_column), *build_aggregates(name))
        for name in columns
    ]
    aggregated_df = df.groupBy(*group_by).agg(F.array(*structs).alias("entries"))
    return aggregated_df.select(*group_by, F.inline("entries"))
