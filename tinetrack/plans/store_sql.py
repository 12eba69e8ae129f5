"""DuckDB reference queries for :mod:`tinetrack.plans.store`."""

from tinetrack.plans.shared_sql import (
    CONVERTED_STORE_CTE,
    PARSED_LOGS_CTE,
    READING_FIELDS,
    is_missing_sql,
)

FIRST_STORED_READINGS = "SELECT * FROM stored_readings ORDER BY reading_id LIMIT 5"

_CONFLICTING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT {name}) > 1 THEN '{name}' END"
    for name in ("height", "loaded", "onduty", "latitude", "longitude", "speed")
)

CONFLICTS = f"""
SELECT ffid, read_at, count(*) AS versions, min(reading_id) AS first_reading_id,
    max(reading_id) AS last_reading_id, concat_ws(',', {_CONFLICTING_FIELDS}) AS differing_fields
FROM stored_readings GROUP BY ffid, read_at HAVING count(*) > 1
"""

CLEANED_READINGS = f"""
WITH {CONVERTED_STORE_CTE}
SELECT row_id AS reading_id, {READING_FIELDS} FROM store
QUALIFY 1 = max(on_duty) OVER (
    PARTITION BY vehicle_id ORDER BY read_at, row_id ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)
"""

UNIFIED_TELEMETRY = f"""
WITH {PARSED_LOGS_CTE}, {CONVERTED_STORE_CTE}
SELECT 'log' AS origin, line_id AS source_id, category, {READING_FIELDS}
FROM usable LEFT JOIN fleet_manifest USING (file_name)
UNION ALL
SELECT 'training', row_id, 'Forklifts', {READING_FIELDS} FROM forklift_readings
UNION ALL
SELECT 'store', row_id, category, {READING_FIELDS}
FROM store LEFT JOIN fleet_manifest ON file_name = vehicle_id || '.csv'
"""

EXPORTED_READINGS = f"""
WITH {CONVERTED_STORE_CTE}
SELECT row_number() OVER (ORDER BY read_at, row_id) AS line_no,
    CASE WHEN NOT {is_missing_sql("vehicle_id")} THEN vehicle_id END AS vehicle_id,
    height, loaded, on_duty, ts_ms, latitude, longitude, speed
FROM store
"""
