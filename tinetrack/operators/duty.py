"""Duty period filtering, boundary detection and summary statistics.

``sized_by`` is forwarded to :meth:`OrderedRows.of`. For parsed readings, pass their raw lines.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tinetrack.functions.duty import (
    DUTY_MAX_OFFSET,
    duty_transition,
    near_duty,
    touches_duty,
)
from tinetrack.functions.labels import MIN_RUN_LENGTH, is_run_start
from tinetrack.functions.ratios import percent
from tinetrack.functions.times import format_timestamp
from tinetrack.operators.logs import (
    HAS_VALID_POSITION,
    HAS_VALID_TIME,
    filter_valid_time,
)
from tinetrack.operators.ordered import OrderedRows, Ordering, RunningAggregate
from tinetrack.operators.readings import LOG_ORDER

DutyRule = Callable[[WindowSpec], Column]


def mark_kept(
    readings: DataFrame,
    ordering: Ordering = LOG_ORDER,
    rule: DutyRule = near_duty,
    *,
    numbered: bool = False,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``kept``, true for on-duty readings and the surrounding readings selected by ``rule``.

    If ``numbered`` is set, also add ``seq_no``, numbering each series' kept readings from 1.
    """
    series = OrderedRows.of(readings, ordering, DUTY_MAX_OFFSET, sized_by)
    series = series.with_columns(kept=rule(series.window))
    if numbered:
        series = series.with_running(seq_no=RunningAggregate.count(F.col("kept")))
    return series.result()


def filter_kept_readings(flagged_df: DataFrame) -> DataFrame:
    """Return the readings flagged as ``kept`` by :func:`mark_kept`."""
    return flagged_df.where("kept").drop("kept")


def compute_log_totals(flagged_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the per-log counts and time range used by :func:`retention` and the summary."""
    return flagged_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS rows_before"),
        F.expr("count_if(kept) AS rows_after"),
        F.expr("count_if(on_duty = 1) AS on_duty"),
        F.expr("min(ts_ms) FILTER (WHERE kept) AS first_ms"),
        F.expr("max(ts_ms) FILTER (WHERE kept) AS last_ms"),
    )


def retention(totals: DataFrame) -> DataFrame:
    """Return each log's row counts before and after the duty filter, and the percentage kept."""
    counts_df = totals.drop("on_duty", "first_ms", "last_ms")
    return counts_df.withColumn("kept_pct", percent("rows_after", "rows_before"))


def summarise_categories(totals: DataFrame) -> DataFrame:
    """Summarise file count, kept readings, on-duty share and time range per category."""
    non_empty_df = totals.where("rows_after > 0")
    return non_empty_df.groupBy("category").agg(
        F.count("*").alias("file_count"),
        F.sum("rows_after").alias("total_rows"),
        percent("sum(on_duty)", "sum(rows_after)").alias("on_duty_pct"),
        format_timestamp("min(first_ms)").alias("first_time"),
        format_timestamp("max(last_ms)").alias("last_time"),
    )


def find_transitions(
    readings: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Return the log readings where duty starts or ends, with a ``transition`` column."""
    series = OrderedRows.of(readings, LOG_ORDER, 1, sized_by)
    series = series.with_columns(transition=duty_transition(series.window))
    return series.where("transition IS NOT NULL").result()


def find_duty_periods(
    readings: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Return one row per run of consecutive on-duty log readings with valid timestamps."""
    flagged_df = filter_valid_time(readings).selectExpr(
        "*", "on_duty = 1 AS working", "on_duty = 1 AND loaded <=> 1 AS carrying"
    )
    series = OrderedRows.of(flagged_df, LOG_ORDER, MIN_RUN_LENGTH - 1, sized_by)
    on_duty_df = (
        series.with_columns(
            starts=is_run_start("working", series.window),
            picks_up=F.col("carrying")
            & is_run_start("carrying", series.window, MIN_RUN_LENGTH),
        )
        .where("working")
        .with_running(period_no=RunningAggregate.count(F.col("starts")))
        .result()
    )
    return on_duty_df.groupBy("file_name", "period_no").agg(
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("last_ms"),
        F.expr("max(ts_ms) - min(ts_ms)").alias("duration_ms"),
        F.count("*").alias("readings"),
        F.count_if("carrying").alias("loaded_readings"),
        F.count_if("picks_up").alias("load_runs"),
    )


def compare_modes(readings: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """Count each log's readings kept by default cleaning, strict cleaning, both or neither."""
    flagged_df = readings.selectExpr(
        "*", f"({HAS_VALID_POSITION} AND {HAS_VALID_TIME}) IS TRUE AS valid"
    )
    series = OrderedRows.of(flagged_df, LOG_ORDER, DUTY_MAX_OFFSET, sized_by)
    series = series.with_columns(by_default=near_duty(series.window))
    # Null the duty flag of invalid rows and sort them apart: ignored by strict mode, still counted.
    series = series.with_columns(on_duty=F.expr("if(valid, on_duty, NULL)"))
    series = series.renewed(DUTY_MAX_OFFSET, by=("valid", *LOG_ORDER.by))
    comparison_df = series.with_columns(by_strict=touches_duty(series.window)).result()
    return comparison_df.groupBy("file_name").agg(
        F.expr("count_if(by_default AND by_strict) AS in_both"),
        F.expr("count_if(by_default AND NOT by_strict) AS default_only"),
        F.expr("count_if(NOT by_default AND by_strict) AS strict_only"),
        F.expr("count_if(NOT by_default AND NOT by_strict) AS in_neither"),
    )
