"""DuckDB reference queries for :mod:`tinetrack.plans.features`."""

from tinetrack.model.settings import CATEGORICAL_FEATURES, SCALED_FEATURES
from tinetrack.plans.shared_sql import (
    CAPPED_HEIGHT,
    CAPPED_SPEED,
    CONVERTED_STORE_CTE,
    READINGS_WITH_VEHICLE_ID,
    TIME_PARTS,
    fill_gaps_sql,
    motion_features_sql,
    label_runs_sql,
)

_FEATURE_EXPRS = f"""{CAPPED_HEIGHT} AS height, {CAPPED_SPEED} AS speed,
    direction, angle, height_delta, speed_mean, height_mean, {TIME_PARTS}"""


def _feature_table_sql(across_vehicles: bool) -> str:
    runs_sql = label_runs_sql(fill_gaps_sql("forklift_readings", across_vehicles))
    long_runs_sql = f"(SELECT * FROM {runs_sql} WHERE run_length >= 3)"
    return f"""
    SELECT row_id, vehicle_id, ts_ms, loaded, latitude, longitude, {_FEATURE_EXPRS}
    FROM {motion_features_sql(long_runs_sql, "ts_ms NULLS LAST, row_id", across_vehicles)}
    """


FLEET_FEATURES = _feature_table_sql(across_vehicles=True)

VEHICLE_FEATURES = _feature_table_sql(across_vehicles=False)

SCORING_FEATURES = f"""
WITH {CONVERTED_STORE_CTE}
SELECT row_id AS reading_id, vehicle_id AS ffid, {_FEATURE_EXPRS}
FROM {motion_features_sql("store", "read_at, row_id")}
"""

PROFILE_BY_LABEL = f"WITH features AS ({VEHICLE_FEATURES})" + "UNION ALL".join(f"""
    SELECT '{name}' AS feature, loaded, count({name}) AS value_count,
        count(*) FILTER ({name} IS NULL) AS null_count, min({name})::DOUBLE AS min_value,
        max({name})::DOUBLE AS max_value, avg({name}) AS mean_value, stddev_pop({name}) AS std_value
    FROM features WHERE loaded IN (0, 1) GROUP BY loaded
    """ for name in SCALED_FEATURES)

CLIP_REPORT = f"""
SELECT vehicle_id, 'height' AS sensor, count(height) AS value_count,
    count(*) FILTER (height > 6.7) AS clipped_count, max(height) AS raw_max,
    avg(height) AS raw_mean, avg({CAPPED_HEIGHT}) AS capped_mean
FROM {READINGS_WITH_VEHICLE_ID} GROUP BY vehicle_id
UNION ALL
SELECT vehicle_id, 'speed', count(speed), count(*) FILTER (speed > 20), max(speed),
    avg(speed), avg({CAPPED_SPEED})
FROM {READINGS_WITH_VEHICLE_ID} GROUP BY vehicle_id
"""

_UNPIVOTED_FEATURES = " UNION ALL ".join(
    [
        f"SELECT period, '{n}', {n}, NULL::DOUBLE FROM sides"
        for n in CATEGORICAL_FEATURES
    ]
    + [
        f"SELECT period, '{n}', NULL, round({n}::DOUBLE, 6) FROM sides"
        for n in SCALED_FEATURES
    ]
)

MONTHLY_DRIFT = f"""
WITH {CONVERTED_STORE_CTE},
sides AS (
    SELECT strftime(read_at, '%Y-%m') AS period, vehicle_id, latitude, longitude, {_FEATURE_EXPRS}
    FROM {motion_features_sql("store", "read_at, row_id")}
    UNION ALL BY NAME SELECT * FROM ({VEHICLE_FEATURES}) WHERE loaded IN (0, 1)
),
long_form(period, feature, text, number) AS ({_UNPIVOTED_FEATURES}),
counted AS (
    SELECT months.period, feature, text, number, text IS NULL AND number IS NULL AS is_null,
        count(*) - count(long_form.period) AS old, count(long_form.period) AS new
    FROM (SELECT DISTINCT period FROM sides) months
    JOIN long_form ON coalesce(long_form.period, months.period) = months.period
    GROUP BY ALL
),
gaps AS (
    SELECT period, feature, text,
        abs(old / sum(old) OVER cell - new / sum(new) OVER cell) AS of_shares,
        abs(sum(old) OVER (cell ORDER BY number) / sum(old) OVER cell
            - sum(new) OVER (cell ORDER BY number) / sum(new) OVER cell) AS of_totals
    FROM counted WHERE NOT is_null WINDOW cell AS (PARTITION BY period, feature)
)
SELECT period, feature, training_values, period_values, period_nulls,
    if(training_values > 0 AND period_values > 0, distance, NULL) AS distance
FROM (
    SELECT period, feature, sum(if(is_null, 0, old))::BIGINT AS training_values,
        sum(if(is_null, 0, new))::BIGINT AS period_values,
        sum(if(is_null, new, 0))::BIGINT AS period_nulls
    FROM counted GROUP BY ALL)
LEFT JOIN (
    SELECT period, feature, if(count(text) > 0, sum(of_shares) / 2, max(of_totals)) AS distance
    FROM gaps GROUP BY ALL) USING (period, feature)
"""
