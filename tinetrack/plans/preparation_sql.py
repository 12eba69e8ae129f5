"""DuckDB reference queries for :mod:`tinetrack.plans.preparation`."""

from tinetrack.model.settings import (
    INTERVAL_FEATURES,
    NUMERIC_FEATURES,
    SCALED_FEATURES,
)
from tinetrack.plans.features_sql import VEHICLE_FEATURES
from tinetrack.plans.shared_sql import (
    CAPPED_HEIGHT,
    CAPPED_SPEED,
    CONVERTED_STORE_CTE,
    READINGS_WITH_VEHICLE_ID,
    READING_FIELDS,
    TIME_PARTS,
)
from tinetrack.schema import MEASUREMENT_COLUMNS


def _impute_mean_sql(name: str) -> str:
    return f"coalesce({name}::DOUBLE, (SELECT avg({name}) FROM fitted))"


def _robust_scale_sql(name: str) -> str:
    q1, median, q3 = (
        f"(SELECT quantile_cont({_impute_mean_sql(name)}, {p}) FROM fitted)"
        for p in (0.25, 0.5, 0.75)
    )
    return f"({_impute_mean_sql(name)} - {median}) / coalesce(nullif({q3} - {q1}, 0), 1) AS {name}"


def _stddev_scale_sql(name: str) -> str:
    stddev = f"if(min({name}) = max({name}), 1, stddev_pop({_impute_mean_sql(name)}))"
    return f"{_impute_mean_sql(name)} / (SELECT {stddev} FROM fitted) AS {name}"


_COMBINED_READINGS_CTE = f"""{CONVERTED_STORE_CTE},
readings AS (
    SELECT 'training' AS origin, row_id AS source_id, {READING_FIELDS} FROM forklift_readings
    UNION ALL
    SELECT 'store', row_id, {READING_FIELDS}
    FROM (SELECT * REPLACE (nullif(vehicle_id, 'nan') AS vehicle_id) FROM store)
)"""

_CAPPED_READINGS_CTE = f"""{_COMBINED_READINGS_CTE},
capped AS (
    SELECT * REPLACE ({CAPPED_HEIGHT} AS height, {CAPPED_SPEED} AS speed), {TIME_PARTS}
    FROM readings
),
fitted AS (SELECT * FROM capped WHERE origin = 'training')"""

_IMPUTED_VEHICLE_ID = f"""coalesce(vehicle_id, (
    SELECT vehicle_id FROM {READINGS_WITH_VEHICLE_ID} GROUP BY 1 ORDER BY count(*) DESC, vehicle_id LIMIT 1))"""

IMPUTED_READINGS = f"""
WITH {_COMBINED_READINGS_CTE}, fitted AS (SELECT * FROM forklift_readings)
SELECT origin, source_id, {_IMPUTED_VEHICLE_ID} AS vehicle_id,
    {", ".join(f"{_impute_mean_sql(name)} AS {name}" for name in MEASUREMENT_COLUMNS)}
FROM readings
"""

VEHICLE_SLOTS = f"""
WITH {_COMBINED_READINGS_CTE},
vocabulary AS (
    SELECT vehicle_id AS word, (row_number() OVER (ORDER BY vehicle_id) - 1)::INTEGER AS slot
    FROM {READINGS_WITH_VEHICLE_ID} GROUP BY vehicle_id
)
SELECT origin, source_id, (SELECT count(*) FROM vocabulary)::INTEGER AS width, slot
FROM (SELECT *, {_IMPUTED_VEHICLE_ID} AS word FROM readings) LEFT JOIN vocabulary USING (word)
"""

ROBUST_SCALED = f"""
WITH {_CAPPED_READINGS_CTE}
SELECT origin, source_id, {", ".join(map(_robust_scale_sql, INTERVAL_FEATURES))} FROM capped
"""

VARIANCE_SCALED = f"""
WITH {_CAPPED_READINGS_CTE}
SELECT origin, source_id, {", ".join(map(_stddev_scale_sql, ("speed", "height", "weekday")))}
FROM capped
"""

MODEL_INPUTS = f"""
WITH fitted AS MATERIALIZED (SELECT * FROM ({VEHICLE_FEATURES}) WHERE loaded IN (0, 1))
SELECT row_id, loaded,
    (SELECT count(DISTINCT vehicle_id) + count(DISTINCT direction)
        + {" + ".join(f"least(count({name}), 1)" for name in SCALED_FEATURES)}
     FROM fitted)::INTEGER AS width,
    (dense_rank() OVER (ORDER BY vehicle_id) - 1)::INTEGER AS vehicle_slot,
    ((SELECT count(DISTINCT vehicle_id) FROM fitted)
        + dense_rank() OVER (ORDER BY direction) - 1)::INTEGER AS direction_slot,
    {", ".join(map(_robust_scale_sql, INTERVAL_FEATURES))},
    {", ".join(map(_stddev_scale_sql, NUMERIC_FEATURES))}
FROM fitted
"""
