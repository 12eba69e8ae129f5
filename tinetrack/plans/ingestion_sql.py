"""DuckDB reference queries for :mod:`tinetrack.plans.ingestion`."""

from tinetrack.plans.shared_sql import (
    PARSED_UPLOADS_CTE,
    STORED_FIELDS,
    is_missing_sql,
    parse_upload_fields_sql,
)
from tinetrack.schema import STORED_READING_SCHEMA


def new_rows_sql(source: str, target: str, key_col: str) -> str:
    """Build SQL that selects deduplicated ``source`` rows not in ``target`` and assigns new keys."""
    return f"""
    SELECT upload_id, row_no,
        (SELECT coalesce(max({key_col}), 0) FROM {target})
            + row_number() OVER (ORDER BY upload_id, row_no) AS {key_col},
        {STORED_FIELDS}
    FROM (
        SELECT * FROM {source} ANTI JOIN {target} USING ({STORED_FIELDS})
        QUALIFY row_number() OVER (PARTITION BY {STORED_FIELDS} ORDER BY upload_id, row_no) = 1)
    """


_TEXT_FIELDS = ", ".join(
    f"if({is_missing_sql(f'f[{index}]')}, 'nan', f[{index}]) AS {name}"
    for index, name in enumerate(STORED_READING_SCHEMA, start=1)
)

TEXT_ROWS_CTE = f"texts AS (SELECT upload_id, row_no, {_TEXT_FIELDS} FROM data_rows WHERE NOT malformed)"

APPENDED_TEXT_ROWS = f"""
WITH {PARSED_UPLOADS_CTE}, {TEXT_ROWS_CTE}
{new_rows_sql("texts", "stored_text_readings", "text_id")}
"""

PROMOTION_OUTCOMES = f"""
WITH typed AS (
    SELECT text_id, {parse_upload_fields_sql("f")}
    FROM (SELECT text_id, [{STORED_FIELDS}] AS f FROM stored_text_readings)
),
judged AS (
    SELECT text_id, {STORED_FIELDS},
        CASE WHEN reading_id IS NOT NULL THEN 'known'
             WHEN text_id > min(text_id) OVER (PARTITION BY {STORED_FIELDS}) THEN 'repeated'
             ELSE 'inserted' END AS outcome
    FROM (SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL)
    LEFT JOIN stored_readings USING ({STORED_FIELDS})
)
SELECT text_id, coalesce(outcome, 'rejected') AS outcome, {STORED_FIELDS}
FROM (SELECT text_id FROM typed) LEFT JOIN judged USING (text_id)
"""

REBUILD_COMPARISON = f"""
WITH {PARSED_UPLOADS_CTE},
both_states AS (
    SELECT read_at, ffid, false AS is_after FROM stored_readings
    UNION ALL
    SELECT read_at, ffid, true FROM (SELECT DISTINCT {STORED_FIELDS} FROM valid)
)
SELECT read_at::DATE AS read_date, count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    count(DISTINCT ffid) FILTER (is_after) AS vehicles_after
FROM both_states GROUP BY read_date
"""
