"""Expressions for vehicle motion between consecutive readings and for clipping sensor values."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Maximum plausible fork height (m) and speed (m/s).
SENSOR_CAPS = {"height": 6.7, "speed": 20.0}

# Window size of the trailing mean, including the current reading.
TRAILING_MEAN_ROWS = 3


def clip_sensor(sensor: str) -> Column:
    """Clip a sensor value to its cap. Unlike ``least``, this preserves nulls."""
    cap = SENSOR_CAPS[sensor]
    return F.expr(f"if({sensor} > {cap}D, {cap}D, {sensor})")


def lag_diff(column: str, window: WindowSpec) -> Column:
    """Return the difference from the previous row, or 0 if either value is null or missing."""
    return F.coalesce(F.col(column) - F.lag(column).over(window), F.lit(0.0))


def trailing_mean(column: str, window: WindowSpec) -> Column:
    """Return the moving average over the last ``TRAILING_MEAN_ROWS`` rows, ignoring nulls."""
    return F.avg(column).over(window.rowsBetween(1 - TRAILING_MEAN_ROWS, 0))


def compass_direction(east: str, north: str) -> Column:
    """Return the compass direction, with E or W first, or an empty string if stationary."""
    return F.expr(
        f"""concat(CASE WHEN {east} > 0 THEN 'E' WHEN {east} < 0 THEN 'W' ELSE '' END,
                   CASE WHEN {north} > 0 THEN 'N' WHEN {north} < 0 THEN 'S' ELSE '' END)"""
    )


def heading(east: str, north: str) -> Column:
    """Return degrees counter-clockwise from east in (-180, 180], or 0 if stationary."""
    angle = f"degrees(atan2({north}, {east}))"
    return F.expr(f"""CASE WHEN {east} = 0 AND {north} = 0 THEN 0D
                 WHEN {angle} = -180 THEN 180D ELSE {angle} END""")
