"""Motion and time features for the load model.

Step order matters. Differences and means are computed after short runs are dropped, so they span
the removed readings, and before sensor values are capped, so they include the spikes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tinetrack.functions import motion
from tinetrack.functions.times import time_parts
from tinetrack.operators.labels import repair_and_flag_labels, build_vehicle_series
from tinetrack.operators.ordered import OrderedRows, Ordering
from tinetrack.operators.readings import VEHICLE_ORDER
from tinetrack.scratch import materialise

MOTION_FEATURES = ("direction", "angle", "height_delta", "speed_mean", "height_mean")
TIME_FEATURES = ("hour", "minute", "second", "weekday")
FEATURE_TABLE_COLUMNS = (
    "row_id",
    "vehicle_id",
    "ts_ms",
    "loaded",
    "latitude",
    "longitude",
    "height",
    "speed",
    *MOTION_FEATURES,
    *TIME_FEATURES,
)

# Number of preceding readings the motion features depend on.
MOTION_LOOKBACK_ROWS = motion.TRAILING_MEAN_ROWS - 1


def add_motion_features(series: OrderedRows) -> DataFrame:
    """Add :data:`MOTION_FEATURES` to a series with a max offset of :data:`MOTION_LOOKBACK_ROWS`.

    If the series spans multiple vehicles, the differences reset at each vehicle boundary but
    the trailing means do not.
    """
    window = series.window
    is_same_vehicle = F.lag("vehicle_id").over(window) == F.col("vehicle_id")
    motion_series = series.with_columns(
        east=F.when(is_same_vehicle, motion.lag_diff("longitude", window)).otherwise(
            0.0
        ),
        north=F.when(is_same_vehicle, motion.lag_diff("latitude", window)).otherwise(
            0.0
        ),
        height_delta=F.when(is_same_vehicle, motion.lag_diff("height", window)),
        speed_mean=motion.trailing_mean("speed", window),
        height_mean=motion.trailing_mean("height", window),
    ).with_columns(
        direction=motion.compass_direction("east", "north"),
        angle=motion.heading("east", "north"),
    )
    return motion_series.result().drop("east", "north")


def add_default_motion_features(readings: DataFrame) -> DataFrame:
    """Add default motion features for readings that have no preceding reading."""
    return readings.selectExpr(
        "*",
        "'' AS direction",
        "0D AS angle",
        "double(NULL) AS height_delta",
        "speed AS speed_mean",
        "height AS height_mean",
    )


def cap_and_add_time(readings: DataFrame) -> DataFrame:
    """Cap height and speed and add :data:`TIME_FEATURES`. Neither step needs a window."""
    capped_cols = {sensor: motion.clip_sensor(sensor) for sensor in motion.SENSOR_CAPS}
    return readings.withColumns(capped_cols | time_parts("ts_ms"))


def build_training_features(
    readings: DataFrame,
    ordering: Ordering = VEHICLE_ORDER,
    *,
    across_vehicles: bool = False
) -> DataFrame:
    """Clean the labels and derive features for the remaining readings.

    By default vehicles are processed independently. With ``across_vehicles``, label gaps are
    detected in file order and a vehicle's first trailing means include readings from the
    preceding vehicle, as happens when the whole fleet is processed as one sorted table.
    """
    trusted_series = repair_and_flag_labels(
        readings, ordering, across_vehicles=across_vehicles
    ).where("trusted")
    if across_vehicles:
        cleaned_df = materialise(
            trusted_series.result().select(*readings.columns), "cleaned"
        )
        fleet_order = Ordering(None, (*ordering.keys, *ordering.by))
        series = OrderedRows.of(cleaned_df, fleet_order, MOTION_LOOKBACK_ROWS)
    else:
        series = trusted_series.renewed(MOTION_LOOKBACK_ROWS)
    return cap_and_add_time(add_motion_features(series)).select(*FEATURE_TABLE_COLUMNS)


def build_unlabelled_features(
    readings: DataFrame, ordering: Ordering = VEHICLE_ORDER
) -> DataFrame:
    """Derive features for every reading with a non-null ``vehicle_id``, ignoring labels."""
    return cap_and_add_time(
        add_motion_features(
            build_vehicle_series(readings, MOTION_LOOKBACK_ROWS, ordering)
        )
    )
