"""Extract the readings in and around duty periods from a folder of raw vehicle logs.

The text is scanned and parsed once, and all reports are derived from one aggregate per log. An
unreadable log is skipped entirely and reported; it never fails the job.
"""

import logging
import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tinetrack import folders
from tinetrack.functions.duty import near_duty, touches_duty
from tinetrack.operators import duty, logs
from tinetrack.parallel import run_concurrently
from tinetrack.schema import READING_SCHEMA
from tinetrack.scratch import save, materialise
from tinetrack.sources.consolidated_csv import write_consolidated
from tinetrack.sources.log_folder import read_logs

log = logging.getLogger(__name__)

_CSV_ORDER = ("ts_ms", "file_name", "seq_no")
_IS_OVERLONG = f"defect = '{logs.TOO_MANY_FIELDS}'"


@dataclass(frozen=True)
class CleanedLogs:
    """Retained readings, retention per log, quarantined lines and skipped files."""

    readings: DataFrame
    retention: DataFrame
    set_aside: DataFrame
    skipped_files: DataFrame


@dataclass(frozen=True)
class Consolidation(CleanedLogs):
    """Cleaned logs with a summary per category and the outcome of every log in the manifest."""

    summary: DataFrame
    outcomes: DataFrame


def consolidate_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    manifest: DataFrame,
    *,
    strict: bool = False,
) -> Consolidation:
    """Overwrite one time-ordered CSV per vehicle category from the logs listed in ``manifest``.

    On-duty readings are kept with one reading before and two after each duty period, regardless of
    timestamp and position. ``strict`` applies the :func:`clean_folder` rules instead. A category
    without readings gets no CSV, and any CSV from an earlier run is overwritten with an empty one.
    Reports are written as Parquet tables in ``output_dir``.
    """
    paths = _get_category_paths(manifest, output_dir)
    flagged_df, quarantined_df, skipped_files = _scan_logs(
        read_logs(spark, input_dir, manifest), output_dir, strict
    )
    readings = duty.filter_kept_readings(flagged_df).select(
        "category", "file_name", "seq_no", *READING_SCHEMA
    )
    totals = materialise(
        duty.compute_log_totals(flagged_df, "file_name", "category"), "log_totals"
    )
    retention, summary = run_concurrently(
        spark,
        lambda: save(duty.retention(totals), f"{output_dir}/retention"),
        lambda: save(duty.summarise_categories(totals), f"{output_dir}/summary"),
    )
    _write_categories(readings, paths, _log_summary(summary))
    outcomes = _build_log_outcomes(manifest, skipped_files, totals)
    return Consolidation(
        readings, retention, quarantined_df, skipped_files, summary, outcomes
    )


def clean_folder(spark: SparkSession, input_dir: str, output_dir: str) -> CleanedLogs:
    """Clean all logs in a folder in strict mode and write the ``readings`` table to ``output_dir``.

    Readings with an invalid position or timestamp are dropped first. Of the rest, on-duty readings
    are kept with one reading on either side of each duty period.
    """
    flagged_df, quarantined_df, skipped_files = _scan_logs(
        read_logs(spark, input_dir), output_dir, strict=True
    )
    retained_df = duty.filter_kept_readings(flagged_df).select(
        "file_name", "seq_no", *READING_SCHEMA
    )
    totals = duty.compute_log_totals(flagged_df, "file_name")
    readings, retention = run_concurrently(
        spark,
        lambda: save(retained_df, f"{output_dir}/readings"),
        lambda: save(duty.retention(totals), f"{output_dir}/retention"),
    )
    return CleanedLogs(readings, retention, quarantined_df, skipped_files)


def get_category_path(output_dir: str, category: str) -> str:
    """Return the output path of a category's consolidated CSV, such as ``forklifts_combined``."""
    if not re.fullmatch(r"[A-Za-z0-9][\w -]*", category or ""):
        raise ValueError(f"category {category!r} cannot name an output folder")
    return f"{output_dir}/{category.lower()}_combined"


def _get_category_paths(manifest: DataFrame, output_dir: str) -> dict[str, str]:
    categories = [name for (name,) in manifest.select("category").distinct().collect()]
    paths = {name: get_category_path(output_dir, name) for name in categories}
    if len(set(paths.values())) < len(categories):
        raise ValueError("the categories must be distinct in lower case")
    return paths


def _scan_logs(
    lines: DataFrame, output_dir: str, strict: bool
) -> tuple[DataFrame, ...]:
    """Return readings flagged for retention, lines with too many fields, and skipped files."""
    spark = lines.sparkSession
    parsed_df = logs.parse_lines(lines, already_spread=True)
    overlong_raw_line = F.expr(f"if({_IS_OVERLONG}, raw_line, NULL)")
    parsed_df = materialise(
        parsed_df.withColumn("raw_line", overlong_raw_line), "parsed"
    )

    errors_by_file = parsed_df.where("fault IS NOT NULL").groupBy(
        "file_name", "category", "fault"
    )
    skipped_files = save(
        errors_by_file.agg(F.min("error").alias("error")), f"{output_dir}/skipped_files"
    )
    if count := skipped_files.count():
        log.warning(
            "skipped %d missing or unreadable logs: %s/skipped_files", count, output_dir
        )
    readable_df = parsed_df.join(skipped_files, "file_name", "left_anti").drop(
        "fault", "error"
    )

    readings = (
        logs.apply_strict_validation(logs.select_usable_readings(readable_df))
        if strict
        else logs.select_usable_readings(readable_df)
    )
    flag_readings = partial(
        duty.mark_kept, rule=touches_duty if strict else near_duty, numbered=True
    )
    overlong_df = readable_df.where(_IS_OVERLONG).select("file_name", "raw_line")
    flagged_df, quarantined_df = run_concurrently(
        spark,
        lambda: materialise(flag_readings(readings).drop("line_id"), "marked"),
        lambda: save(overlong_df, f"{output_dir}/set_aside"),
    )
    return flagged_df, quarantined_df, skipped_files


def _log_summary(summary: DataFrame) -> list[str]:
    """Log a summary of each non-empty category and return the category names."""
    rows = summary.collect()
    for row in rows:
        log.info(
            "{category}: {file_count} files, {total_rows:,} rows, {on_duty_pct}% on duty, "
            "{first_time} to {last_time}".format_map(row.asDict())
        )
    return [row.category for row in rows]


def _write_categories(
    readings: DataFrame, paths: dict[str, str], non_empty_categories: list[str]
) -> None:
    spark = readings.sparkSession
    write_actions = [
        partial(
            write_consolidated,
            readings.where(F.col("category") == category),
            path,
            _CSV_ORDER,
        )
        for category, path in paths.items()
        if category in non_empty_categories or folders.exists(spark, path)
    ]
    run_concurrently(spark, *write_actions)


def _build_log_outcomes(
    manifest: DataFrame, skipped_files: DataFrame, totals: DataFrame
) -> DataFrame:
    join_keys = ["file_name", "category"]
    joined_df = (
        manifest.select(*join_keys)
        .join(skipped_files, join_keys, "left")
        .join(totals, join_keys, "left")
    )
    return joined_df.selectExpr(
        *join_keys,
        "coalesce(fault, if(rows_after > 0, 'consolidated', 'no_rows')) AS outcome",
        "coalesce(rows_after, 0) AS rows_written",
        "error",
    )
