"""DuckDB reference query for :mod:`tinetrack.plans.refresh`."""

from tinetrack.plans.shared_sql import LOG_WINDOW, MARKED_LOGS_CTE, IS_NEAR_DUTY

# ``{since}`` is a placeholder for the cutoff timestamp: lines collected at or after it are new.
REFRESH_CHANGES = f"""
WITH {MARKED_LOGS_CTE},
earlier AS (
    SELECT line_id, {IS_NEAR_DUTY} AS was_kept
    FROM usable WHERE collected_at < TIMESTAMP '{{since}}' {LOG_WINDOW}
)
SELECT line_id, category, file_name, ts_ms, on_duty, if(kept, 'added', 'removed') AS change_kind
FROM marked LEFT JOIN earlier USING (line_id)
WHERE kept != coalesce(was_kept, false)
"""
