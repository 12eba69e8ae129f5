"""DuckDB reference queries for :mod:`tinetrack.plans.activity`."""

from tinetrack.plans.shared_sql import (
    CAPPED_HEIGHT,
    CAPPED_SPEED,
    READINGS_WITH_VEHICLE_ID,
    LOG_WINDOW,
    PARSED_LOGS_CTE,
    TIME_PARTS,
    fill_gaps_sql,
    motion_features_sql,
    label_runs_sql,
)

DAILY_UTILISATION = f"""
WITH {PARSED_LOGS_CTE},
gaps AS (
    SELECT *, lead(ts_ms) OVER log - ts_ms AS gap
    FROM usable JOIN fleet_manifest USING (file_name)
    WHERE ts_ms > 0 AND ts_ms < 253402300800000 {LOG_WINDOW}
),
timed AS (
    SELECT *, CASE WHEN gap <= 60000 THEN gap ELSE 0 END AS lasts,
        CASE WHEN speed > 0 THEN {CAPPED_SPEED} ELSE 0 END * lasts / 1000 AS metres
    FROM gaps
)
SELECT file_name, epoch_ms(ts_ms)::DATE AS log_date, category, count(*) AS readings,
    coalesce(sum(lasts) FILTER (on_duty = 1), 0)::BIGINT AS on_duty_ms,
    coalesce(sum(lasts) FILTER (on_duty = 1 AND loaded = 1), 0)::BIGINT AS loaded_ms,
    coalesce(sum(metres) FILTER (on_duty = 1 AND loaded = 1), 0) AS loaded_metres,
    coalesce(sum(metres) FILTER (on_duty = 1 AND loaded = 0), 0) AS empty_metres
FROM timed GROUP BY ALL
"""

_TIMESTAMPED_READINGS = (
    "(SELECT * FROM forklift_readings WHERE vehicle_id IS NOT NULL AND ts_ms > 0)"
)

TRIPS = f"""
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY run_no) AS trip_no,
    count(*) AS readings, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
    first(latitude ORDER BY ts_ms, row_id) AS start_latitude,
    first(longitude ORDER BY ts_ms, row_id) AS start_longitude,
    last(latitude ORDER BY ts_ms, row_id) AS end_latitude,
    last(longitude ORDER BY ts_ms, row_id) AS end_longitude,
    max({CAPPED_HEIGHT}) AS max_height, avg({CAPPED_SPEED}) AS mean_speed
FROM {label_runs_sql(fill_gaps_sql(_TIMESTAMPED_READINGS))}
WHERE loaded = 1 AND run_length >= 3 GROUP BY vehicle_id, run_no
"""

WEEKLY_PROFILE = f"""
SELECT weekday, hour, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
    count(*) FILTER (loaded IN (0, 1)) AS labelled,
    avg(loaded) FILTER (loaded IN (0, 1)) AS loaded_share, avg({CAPPED_SPEED}) AS mean_speed
FROM (SELECT *, {TIME_PARTS} FROM forklift_readings WHERE on_duty = 1 AND ts_ms > 0)
GROUP BY weekday, hour
"""

DIRECTION_PROFILE = f"""
SELECT vehicle_id, direction, count(*) AS readings, count(*) FILTER (loaded = 1) AS loaded_readings,
    count(*) FILTER (loaded = 0) AS empty_readings,
    count(*) / sum(count(*)) OVER (PARTITION BY vehicle_id) AS vehicle_share
FROM {motion_features_sql(READINGS_WITH_VEHICLE_ID, "ts_ms NULLS LAST, row_id")} GROUP BY vehicle_id, direction
"""
