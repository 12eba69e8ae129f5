"""Cleaning of sensor dropouts, spikes and oscillation in the ``loaded`` label.

Readings with a null ``vehicle_id`` belong to no series and are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tinetrack.functions.labels import (
    MIN_RUN_LENGTH,
    despiked,
    gap_filled,
    is_in_long_run,
    is_isolated,
    is_run_start,
)
from tinetrack.operators.ordered import OrderedRows, Ordering, RunningAggregate
from tinetrack.operators.readings import VEHICLE_ORDER

IS_LABELLED = "loaded IN (0, 1)"

_FILE_ORDER = Ordering(None, ("row_id",))


def build_vehicle_series(
    readings: DataFrame, max_offset: int, ordering: Ordering = VEHICLE_ORDER
) -> OrderedRows:
    """Build a time-ordered series of readings for each vehicle."""
    return OrderedRows.of(
        readings.where("vehicle_id IS NOT NULL"), ordering, max_offset
    )


def fill_gaps(readings: DataFrame) -> DataFrame:
    """Add ``repaired``: the label with single-reading dropouts filled, in one pass."""
    series = build_vehicle_series(readings, 1)
    return series.with_columns(repaired=gap_filled("loaded", series.window)).result()


def remove_spikes(readings: DataFrame) -> DataFrame:
    """Add ``despiked``: the label with single-reading spikes removed, in one pass."""
    series = build_vehicle_series(readings, 1)
    return series.with_columns(despiked=despiked("loaded", series.window)).result()


def smooth_until_stable(readings: DataFrame) -> DataFrame:
    """Add ``smoothed``: the label after gap filling and spike removal have converged.

    No iteration is needed. A label unchanged by one pass is stable in all later passes. Labels
    between two stable ones alternate; each pass flips them all and stabilises the outer two.
    The number of flips therefore equals the distance to the nearest stable label.
    """
    vehicle_df = readings.where("vehicle_id IS NOT NULL")
    # Both rounds of running aggregates rescan the skewed series, so materialise those once.
    series = OrderedRows.of(vehicle_df, VEHICLE_ORDER, 1, sized_by=vehicle_df)
    is_unstable = is_isolated("loaded", 0, series.window) | is_isolated(
        "loaded", 1, series.window
    )
    stable_position = F.expr("if(flickers, NULL, place)")
    flip_count = "least(place - steady_before, steady_after - place)"
    return (
        series.with_columns(flickers=is_unstable)
        .with_running(place=RunningAggregate.count())
        .with_running(
            steady_before=RunningAggregate.max(stable_position),
            steady_after=RunningAggregate.min_from_end(stable_position),
        )
        .result()
        .selectExpr(
            *readings.columns,
            f"if({flip_count} % 2 = 1, 1 - loaded, loaded) AS smoothed",
        )
    )


def find_label_runs(readings: DataFrame) -> DataFrame:
    """Return one row per run of equal labels, numbered from 1 within each vehicle."""
    series = build_vehicle_series(readings, 1)
    series = series.with_columns(starts=is_run_start("loaded", series.window))
    numbered_df = series.with_running(
        run_no=RunningAggregate.count(F.col("starts"))
    ).result()
    return numbered_df.groupBy("vehicle_id", "run_no", "loaded").agg(
        F.count("*").alias("readings"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        F.expr(f"count(*) >= {MIN_RUN_LENGTH}").alias("long_enough"),
    )


def without_short_runs(
    readings: DataFrame, min_run_length: int = MIN_RUN_LENGTH
) -> DataFrame:
    """Drop label runs shorter than ``min_run_length`` readings, leaving other rows unchanged."""
    series = build_vehicle_series(readings, min_run_length - 1)
    series = series.with_columns(
        trusted=is_in_long_run("loaded", series.window, min_run_length)
    )
    return series.where("trusted").result().drop("trusted")


def repair_and_flag_labels(
    readings: DataFrame,
    ordering: Ordering = VEHICLE_ORDER,
    *,
    across_vehicles: bool = False,
) -> OrderedRows:
    """Fill label gaps, then flag readings in sufficiently long runs as ``trusted``.

    ``loaded`` becomes the repaired label and ``recorded`` keeps the original. With
    ``across_vehicles``, gaps are filled from adjacent rows in ``row_id`` order regardless of
    vehicle; runs are always per vehicle. The result still supports window offsets of up to
    ``MIN_RUN_LENGTH - 1`` rows in either direction.
    """
    readings = readings.withColumn("recorded", F.col("loaded"))
    if across_vehicles:
        file_series = OrderedRows.of(readings, _FILE_ORDER, 1)
        repaired_series = file_series.with_columns(
            loaded=gap_filled("recorded", file_series.window)
        )
        vehicle_df = repaired_series.where("vehicle_id IS NOT NULL").result()
        series = build_vehicle_series(
            readings, MIN_RUN_LENGTH - 1, ordering
        ).applied_to(vehicle_df)
    else:
        series = build_vehicle_series(readings, MIN_RUN_LENGTH, ordering)
        series = series.with_columns(loaded=gap_filled("recorded", series.window))
    return series.with_columns(trusted=is_in_long_run("loaded", series.window))


def build_cleaning_report(readings: DataFrame) -> DataFrame:
    """Count the labels repaired and the runs and readings dropped by cleaning, per vehicle."""
    series = repair_and_flag_labels(readings)
    flagged_df = series.with_columns(
        starts=is_run_start("loaded", series.window)
    ).result()
    return flagged_df.groupBy("vehicle_id").agg(
        F.expr("count(*) AS input_rows"),
        F.expr("count_if(recorded IS NULL) AS null_labels"),
        F.expr("count_if(loaded != recorded) AS labels_repaired"),
        F.expr("count_if(starts) AS runs"),
        F.expr("count_if(starts AND NOT trusted) AS short_runs"),
        F.expr("count_if(NOT trusted) AS rows_dropped"),
        F.expr("count_if(trusted) AS rows_kept"),
        F.expr("count_if(trusted AND loaded = 1) AS loaded_kept"),
    )


def compute_class_balance(readings: DataFrame) -> DataFrame:
    """Return one row with the class counts and the positive class weight that balances them."""
    return readings.agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(loaded = 0) AS negatives"),
        F.expr("count_if(loaded = 1) AS positives"),
    ).withColumn("positive_weight", F.try_divide("negatives", "positives"))
