"""DuckDB reference queries for :mod:`tinetrack.plans.evaluation`."""

_BASELINE_CTE = """
baseline AS (
    SELECT vehicle_id, loaded AS actual, CASE WHEN height > 2 THEN 1 ELSE 0 END AS predicted
    FROM forklift_readings WHERE loaded IN (0, 1)
)"""

_ACCURACY = "coalesce(avg((actual = predicted)::INTEGER), 0)"
_PRECISION = "coalesce(avg((actual = {0})::INTEGER) FILTER (predicted = {0}), 0)"
_RECALL = "coalesce(avg((predicted = {0})::INTEGER) FILTER (actual = {0}), 0)"
_F1 = f"coalesce(2 * {_PRECISION} * {_RECALL} / nullif({_PRECISION} + {_RECALL}, 0), 0)"

CONFUSION_MATRIX = f"""
WITH {_BASELINE_CTE}
SELECT actual, predicted, count(baseline.actual) AS readings
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
LEFT JOIN baseline USING (actual, predicted) GROUP BY ALL
"""

_CLASS_METRICS = f"""SELECT '{{0}}' AS entry, {_PRECISION} AS precision_value, {_RECALL} AS recall_value,
    {_F1} AS f1, count(*) FILTER (actual = {{0}}) AS support FROM baseline"""

CLASSIFICATION_REPORT = f"""
WITH {_BASELINE_CTE}, classes AS ({_CLASS_METRICS.format(0)} UNION ALL {_CLASS_METRICS.format(1)})
SELECT * FROM classes
UNION ALL
SELECT 'accuracy', {_ACCURACY}, {_ACCURACY}, {_ACCURACY}, count(*) FROM baseline
UNION ALL
SELECT 'macro avg', avg(precision_value), avg(recall_value), avg(f1), sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'weighted avg', sum(precision_value * support) / greatest(sum(support), 1),
    sum(recall_value * support) / greatest(sum(support), 1),
    sum(f1 * support) / greatest(sum(support), 1), sum(support)::BIGINT
FROM classes
"""

_METRICS = f"""count(*) AS readings, {_ACCURACY} AS accuracy,
    {_PRECISION.format(1)} AS precision_1,
    {_RECALL.format(1)} AS recall_1, {_F1.format(1)} AS f1_1,
    CASE WHEN count(DISTINCT actual) = 2
         THEN ({_RECALL.format(0)} + {_RECALL.format(1)}) / 2 END AS auc"""

METRICS_BY_VEHICLE = f"""
WITH {_BASELINE_CTE}
SELECT 'vehicle' AS scope, vehicle_id, {_METRICS}
FROM baseline WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
UNION ALL
SELECT 'fleet', '', {_METRICS} FROM baseline
"""

# Compute AUC from the Mann-Whitney U statistic, using the mid-ranks of the positives.
SENSOR_AUC = "UNION ALL".join(f"""
    SELECT '{sensor}' AS sensor, count(*) FILTER (loaded = 1) AS positives,
        count(*) FILTER (loaded = 0) AS negatives,
        (sum(mid_rank) FILTER (loaded = 1) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT loaded,
            rank() OVER (ORDER BY {sensor})
                + (count(*) OVER (PARTITION BY {sensor}) - 1) / 2 AS mid_rank
        FROM forklift_readings WHERE loaded IN (0, 1) AND {sensor} IS NOT NULL)
    """ for sensor in ("height", "speed"))
