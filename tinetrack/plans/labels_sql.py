"""DuckDB reference queries for :mod:`tinetrack.plans.labels`."""

from tinetrack.plans.shared_sql import (
    READINGS_WITH_VEHICLE_ID,
    READING_FIELDS,
    VEHICLE_WINDOW,
    fill_gaps_sql,
    label_runs_sql,
)

REPAIRED_LABELS = f"""
SELECT row_id, vehicle_id, recorded AS loaded, filled.loaded AS repaired
FROM {fill_gaps_sql(READINGS_WITH_VEHICLE_ID)} AS filled
"""

DESPIKED_LABELS = f"""
SELECT row_id, vehicle_id, loaded,
    CASE WHEN loaded = 1 AND lag(loaded) OVER vehicle = 0 AND lead(loaded) OVER vehicle = 0
         THEN 0 ELSE loaded END AS despiked
FROM {READINGS_WITH_VEHICLE_ID} {VEHICLE_WINDOW}
"""

# Smooth each vehicle's labels iteratively until a pass makes no changes.
SMOOTHED_LABELS = f"""
WITH RECURSIVE passes AS (
    SELECT row_id, vehicle_id, ts_ms, loaded, loaded AS label, true AS changed FROM {READINGS_WITH_VEHICLE_ID}
    UNION ALL
    SELECT row_id, vehicle_id, ts_ms, loaded, if(flips, 1 - label, label),
        bool_or(flips) OVER (PARTITION BY vehicle_id)
    FROM (
        SELECT *, (label IN (0, 1) AND lag(label) OVER vehicle = 1 - label
                                   AND lead(label) OVER vehicle = 1 - label) IS TRUE AS flips
        FROM passes WHERE changed {VEHICLE_WINDOW})
)
SELECT row_id, vehicle_id, loaded, label AS smoothed FROM passes WHERE NOT changed
"""

LABEL_RUNS = f"""
SELECT vehicle_id, run_no, loaded, count(*) AS readings, min(ts_ms) AS first_ms,
    max(ts_ms) AS last_ms, count(*) >= 3 AS long_enough
FROM {label_runs_sql("forklift_readings")} GROUP BY vehicle_id, run_no, loaded
"""

READINGS_IN_LONG_RUNS = f"""
SELECT row_id, {READING_FIELDS} FROM {label_runs_sql("forklift_readings")} WHERE run_length >= 3
"""

CLEANING_REPORT = f"""
SELECT vehicle_id, count(*) AS input_rows, count(*) - count(recorded) AS null_labels,
    count(*) FILTER (loaded != recorded) AS labels_repaired, max(run_no) AS runs,
    count(DISTINCT run_no) FILTER (run_length < 3) AS short_runs,
    count(*) FILTER (run_length < 3) AS rows_dropped,
    count(*) FILTER (run_length >= 3) AS rows_kept,
    count(*) FILTER (run_length >= 3 AND loaded = 1) AS loaded_kept
FROM {label_runs_sql(fill_gaps_sql(READINGS_WITH_VEHICLE_ID))} GROUP BY vehicle_id
"""

_BALANCE_AGGREGATES = """count(*) AS row_count, count(*) FILTER (loaded = 0) AS negatives,
    count(*) FILTER (loaded = 1) AS positives,
    negatives / nullif(positives, 0) AS positive_weight"""

CLASS_BALANCE = f"""
SELECT 'raw' AS stage, {_BALANCE_AGGREGATES} FROM forklift_readings
UNION ALL
SELECT 'cleaned', {_BALANCE_AGGREGATES}
FROM {label_runs_sql(fill_gaps_sql("forklift_readings", across_vehicles=True))} WHERE run_length >= 3
UNION ALL
SELECT 'cleaned_per_vehicle', {_BALANCE_AGGREGATES}
FROM {label_runs_sql(fill_gaps_sql(READINGS_WITH_VEHICLE_ID))} WHERE run_length >= 3
"""
