"""DuckDB reference queries for the model-independent outputs of :mod:`tinetrack.plans.models`."""

from tinetrack.plans.features_sql import VEHICLE_FEATURES
from tinetrack.plans.ingestion_sql import new_rows_sql
from tinetrack.plans.shared_sql import (
    READINGS_WITH_VEHICLE_ID,
    PARSED_UPLOADS_CTE,
    fill_gaps_sql,
    label_runs_sql,
)

_LABELLED_FEATURES = f"(SELECT * FROM ({VEHICLE_FEATURES}) WHERE loaded IN (0, 1))"

# ts_ms holds microseconds here, which is safe because it is only used for ordering.
STORE_LABEL_COUNTS = f"""
WITH {PARSED_UPLOADS_CTE},
grown AS (
    SELECT * FROM stored_readings
    UNION ALL BY NAME ({new_rows_sql("valid", "stored_readings", "reading_id")})
),
kept AS (
    SELECT reading_id AS row_id, ffid AS vehicle_id, loaded::INTEGER AS loaded,
        epoch_us(read_at) AS ts_ms
    FROM grown JOIN fleet_manifest ON file_name = ffid || '.csv' AND category = 'Forklifts'
    QUALIFY bool_or(onduty) OVER (
        PARTITION BY ffid ORDER BY read_at, reading_id ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)
)
SELECT loaded, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles
FROM {label_runs_sql(fill_gaps_sql("kept"))} WHERE run_length >= 3 GROUP BY loaded
"""

KNOWN_VEHICLES = f"""
SELECT reading_id, ffid, loaded, ffid IN (SELECT vehicle_id FROM {_LABELLED_FEATURES}) AS known_vehicle
FROM stored_readings
"""

FOLD_SIZES = f"""
WITH dealt AS (SELECT *, (dense_rank() OVER (ORDER BY vehicle_id) - 1) % 5 AS fold FROM {_LABELLED_FEATURES})
SELECT fold, count(DISTINCT vehicle_id) AS test_vehicles,
    (SELECT count(*) FROM dealt) - count(*) AS train_rows, count(*) AS test_rows,
    count(*) FILTER (loaded = 1) AS test_positives
FROM dealt GROUP BY fold
"""

UNRELIABLE_LABELS = f"""
SELECT row_id, 'missing_label' AS reason FROM forklift_readings WHERE loaded IS NULL
UNION ALL
SELECT row_id, 'short_run' FROM {label_runs_sql(fill_gaps_sql(READINGS_WITH_VEHICLE_ID))}
WHERE run_length < 3 AND loaded IS NOT NULL
"""

PROMOTION_SIZES = f"""
WITH forklifts AS (
    SELECT reading_id AS row_id, ffid AS vehicle_id, loaded::INTEGER AS loaded,
        epoch_us(read_at) AS ts_ms
    FROM stored_readings
    JOIN fleet_manifest ON file_name = ffid || '.csv' AND category = 'Forklifts'
),
kept AS (
    SELECT loaded,
        row_number() OVER (ORDER BY ts_ms DESC, row_id DESC) <= ceil(count(*) OVER () / 5) AS latest
    FROM {label_runs_sql(fill_gaps_sql("forklifts"))} WHERE run_length >= 3
),
runs(model, experiment, train_rows) AS (
    SELECT 'current', 'forklifts_experiment', count(*) FROM {_LABELLED_FEATURES}
    UNION ALL SELECT 'candidate', 'forklifts_retraining', count(*) FROM kept WHERE NOT latest
)
SELECT *, (SELECT count(*) FROM kept WHERE latest) AS test_rows,
    (SELECT count(*) FROM kept WHERE latest AND loaded = 1) AS test_positives
FROM runs
"""
