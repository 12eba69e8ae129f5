"""DuckDB reference queries for :mod:`tinetrack.plans.logs`."""

from tinetrack.plans.shared_sql import (
    LOG_WINDOW,
    MARKED_LOGS_CTE,
    IS_NEAR_DUTY,
    PARSED_LOGS_CTE,
    READING_FIELDS,
    IS_STRICTLY_VALID,
    IS_ON_OR_ADJACENT_TO_DUTY,
    is_missing_sql,
)
from tinetrack.schema import READING_SCHEMA

PARSED_READINGS = (
    f"WITH {PARSED_LOGS_CTE} SELECT line_id, file_name, {READING_FIELDS} FROM usable"
)

QUARANTINED_LINES = f"""
WITH {PARSED_LOGS_CTE}
SELECT line_id, file_name,
    CASE WHEN len(f) > 8 THEN 'too_many_fields'
         WHEN present < 5 THEN 'incomplete'
         WHEN latitude IS NULL OR abs(latitude) > 90 THEN 'bad_position'
         WHEN longitude IS NULL OR abs(longitude) > 180 THEN 'bad_position'
         WHEN ts_ms IS NULL OR ts_ms <= 0 THEN 'bad_time' END AS reason,
    raw_line
FROM parsed WHERE reason IS NOT NULL
"""

FIELD_QUALITY = f"WITH {PARSED_LOGS_CTE}" + "UNION ALL".join(f"""
    SELECT file_name, '{name}' AS field_name,
        count(*) FILTER ({is_missing_sql(f"f[{index}]")}) AS missing_values,
        count(*) FILTER ({name} IS NULL AND NOT {is_missing_sql(f"f[{index}]")}) AS junk_values,
        count({name}) AS readable_values
    FROM parsed WHERE len(f) <= 8 GROUP BY file_name
    """ for index, name in enumerate(READING_SCHEMA, start=1))

MANIFEST_RECONCILIATION = """
WITH counted AS (SELECT file_name, count(*) AS lines FROM log_lines GROUP BY file_name)
SELECT file_name, category,
    CASE WHEN category IS NULL THEN 'unlisted'
         WHEN created_at IS NULL AND lines IS NULL THEN 'missing'
         WHEN lines IS NULL THEN 'empty' ELSE 'present' END AS status,
    coalesce(lines, 0) AS line_count
FROM fleet_manifest FULL JOIN log_files USING (file_name) FULL JOIN counted USING (file_name)
"""

RETENTION = f"""
WITH {MARKED_LOGS_CTE}
SELECT file_name, category, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
    floor(1000 * rows_after / rows_before + 0.5) / 10 AS kept_pct
FROM marked GROUP BY file_name, category
"""

_FORMATTED_TIMESTAMP = """CASE WHEN {0} BETWEEN -62135596800000 AND 253402300799999
    THEN strftime(epoch_ms({0}), '%Y-%m-%d %H:%M:%S') ELSE 'Invalid timestamp' END"""

CATEGORY_SUMMARY = f"""
WITH {MARKED_LOGS_CTE}
SELECT category, count(DISTINCT file_name) AS file_count, count(*) AS total_rows,
    floor(1000 * count(*) FILTER (on_duty = 1) / count(*) + 0.5) / 10 AS on_duty_pct,
    {_FORMATTED_TIMESTAMP.format("min(ts_ms)")} AS first_time,
    {_FORMATTED_TIMESTAMP.format("max(ts_ms)")} AS last_time
FROM marked WHERE kept GROUP BY category
"""

DUTY_TRANSITIONS = f"""
WITH {PARSED_LOGS_CTE},
paired AS (SELECT *, lag(on_duty) OVER log AS previous FROM usable {LOG_WINDOW})
SELECT line_id, file_name, ts_ms, if(on_duty = 1, 'start', 'end') AS transition
FROM paired
WHERE on_duty = 1 AND (previous IS NULL OR previous = 0) OR on_duty = 0 AND previous = 1
"""

DUTY_PERIODS = f"""
WITH {PARSED_LOGS_CTE},
placed AS (SELECT *, row_number() OVER log AS place FROM usable WHERE ts_ms > 0 {LOG_WINDOW}),
islands AS (
    SELECT *,
        place - row_number() OVER (PARTITION BY file_name ORDER BY place) AS period,
        place - row_number() OVER (PARTITION BY file_name, loaded ORDER BY place) AS run
    FROM placed WHERE on_duty = 1
),
runs AS (
    SELECT file_name, period, loaded, count(*) AS n, min(ts_ms) AS low, max(ts_ms) AS high
    FROM islands GROUP BY file_name, period, loaded, run
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY period) AS period_no,
    min(low) AS start_ms, max(high) AS last_ms, max(high) - min(low) AS duration_ms,
    sum(n)::BIGINT AS readings, coalesce(sum(n) FILTER (loaded = 1), 0)::BIGINT AS loaded_readings,
    count(*) FILTER (loaded = 1 AND n >= 3) AS load_runs
FROM runs GROUP BY file_name, period
"""

CLEANING_MODE_COUNTS = f"""
WITH {PARSED_LOGS_CTE},
lenient AS (SELECT line_id, file_name, {IS_NEAR_DUTY} AS a FROM usable {LOG_WINDOW}),
exacting AS (SELECT line_id, {IS_ON_OR_ADJACENT_TO_DUTY} AS b FROM usable WHERE {IS_STRICTLY_VALID} {LOG_WINDOW})
SELECT file_name,
    count(*) FILTER (a AND b) AS in_both,
    count(*) FILTER (a AND b IS NOT TRUE) AS default_only,
    count(*) FILTER (NOT a AND b) AS strict_only,
    count(*) FILTER (NOT a AND b IS NOT TRUE) AS in_neither
FROM lenient LEFT JOIN exacting USING (line_id) GROUP BY file_name
"""
