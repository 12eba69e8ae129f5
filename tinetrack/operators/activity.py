"""Vehicle activity aggregations: utilisation, trips, working hours and directions of travel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tinetrack.functions.labels import is_run_start
from tinetrack.functions.motion import clip_sensor
from tinetrack.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    YEAR_10000_MS,
    time_parts,
    utc_date,
)
from tinetrack.operators.features import MOTION_LOOKBACK_ROWS, add_motion_features
from tinetrack.operators.labels import (
    IS_LABELLED,
    repair_and_flag_labels,
    build_vehicle_series,
)
from tinetrack.operators.logs import HAS_VALID_TIME, filter_valid_time
from tinetrack.operators.ordered import OrderedRows, RunningAggregate
from tinetrack.operators.readings import LOG_ORDER

# A longer gap between readings means the logger was off, so activity during it is unknown.
MAX_GAP_MS = MINUTE_MS


def compute_daily_utilisation(
    readings: DataFrame, max_gap_ms: int = MAX_GAP_MS, sized_by: DataFrame | None = None
) -> DataFrame:
    """Compute time on duty, time loaded and metres driven per log file and UTC date.

    The interval between two readings is attributed entirely to the date of the earlier one.
    """
    valid_df = filter_valid_time(readings).where(f"ts_ms < {YEAR_10000_MS}")
    series = OrderedRows.of(valid_df, LOG_ORDER, 1, sized_by)
    intervals_df = (
        series.with_columns(gap=F.lead("ts_ms").over(series.window) - F.col("ts_ms"))
        .with_columns(
            log_date=utc_date("ts_ms"),
            duty_ms=F.expr(f"if(on_duty = 1 AND gap <= {max_gap_ms}, gap, 0)"),
            pace=F.greatest(clip_sensor("speed"), F.lit(0.0)),
        )
        .with_columns(metres=F.expr(f"pace * duty_ms / {SECOND_MS}"))
        .result()
    )
    return intervals_df.groupBy("file_name", "log_date", "category").agg(
        F.expr("count(*) AS readings"),
        F.expr("sum(duty_ms) AS on_duty_ms"),
        F.expr("sum(if(loaded = 1, duty_ms, 0)) AS loaded_ms"),
        F.expr("sum(if(loaded = 1, metres, 0)) AS loaded_metres"),
        F.expr("sum(if(loaded = 0, metres, 0)) AS empty_metres"),
    )


def extract_trips(readings: DataFrame) -> DataFrame:
    """Return one row per trip: a trusted run of loaded readings with valid timestamps."""
    series = repair_and_flag_labels(readings.where(HAS_VALID_TIME))
    loaded_df = (
        series.with_columns(
            picks_up=is_run_start("loaded", series.window),
            drops_off=~F.lead("loaded").over(series.window).eqNullSafe(1),
        )
        .where("trusted AND loaded = 1")
        .with_running(trip_no=RunningAggregate.count(F.col("picks_up")))
        .result()
    )
    endpoint_exprs = [
        F.expr(f"max(if({event_col}, {coord_col}, NULL)) AS {prefix}_{coord_col}")
        for prefix, event_col in (("start", "picks_up"), ("end", "drops_off"))
        for coord_col in ("latitude", "longitude")
    ]
    return loaded_df.groupBy("vehicle_id", "trip_no").agg(
        F.count("*").alias("readings"),
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        *endpoint_exprs,
        F.max(clip_sensor("height")).alias("max_height"),
        F.avg(clip_sensor("speed")).alias("mean_speed"),
    )


def compute_weekly_profile(readings: DataFrame) -> DataFrame:
    """Aggregate activity and loaded share of the on-duty fleet by UTC weekday and hour."""
    per_vehicle_df = (
        readings.where(f"on_duty = 1 AND {HAS_VALID_TIME}")
        .withColumns({"speed": clip_sensor("speed"), **time_parts("ts_ms")})
        .groupBy("weekday", "hour", "vehicle_id")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr(f"count_if({IS_LABELLED}) AS labels"),
            F.expr("count_if(loaded = 1) AS loads"),
            F.expr("sum(speed) AS speed_sum"),
            F.expr("count(speed) AS speeds"),
        )
    )
    return per_vehicle_df.groupBy("weekday", "hour").agg(
        F.expr("sum(readings) AS readings"),
        F.expr("count(vehicle_id) AS vehicles"),
        F.expr("sum(labels) AS labelled"),
        F.expr("try_divide(sum(loads), sum(labels)) AS loaded_share"),
        F.expr("try_divide(sum(speed_sum), sum(speeds)) AS mean_speed"),
    )


def compute_direction_profile(readings: DataFrame) -> DataFrame:
    """Count each vehicle's loaded and empty readings by compass direction."""
    motion_df = add_motion_features(
        build_vehicle_series(readings, MOTION_LOOKBACK_ROWS)
    )
    counts_df = motion_df.groupBy("vehicle_id", "direction").agg(
        F.expr("count(*) AS readings"),
        F.expr("count_if(loaded = 1) AS loaded_readings"),
        F.expr("count_if(loaded = 0) AS empty_readings"),
    )
    # Each vehicle has at most nine rows here, so the window partitions stay small.
    vehicle_total = F.sum("readings").over(Window.partitionBy("vehicle_id"))
    return counts_df.withColumn("vehicle_share", F.col("readings") / vehicle_total)
