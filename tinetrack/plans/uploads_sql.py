"""DuckDB reference queries for :mod:`tinetrack.plans.uploads`."""

from tinetrack.plans.shared_sql import PARSED_UPLOADS_CTE, STORED_FIELDS, is_missing_sql
from tinetrack.schema import STORED_READING_SCHEMA, UPLOAD_HEADER

DELIVERIES = f"""
WITH {PARSED_UPLOADS_CTE}
SELECT upload_id, files.file_name, files.received_at,
    concat_ws('/', 'files', upload_id // 10000, upload_id) AS landed_path,
    bytes AS byte_count, sha256(csv_text) AS content_sha256, status
FROM files JOIN uploads USING (upload_id)
"""

FILE_STATUSES = f"""
WITH {PARSED_UPLOADS_CTE}
SELECT upload_id, file_name, status,
    CASE WHEN status IN ('empty', 'accepted') THEN last_row END AS data_rows
FROM files
"""

REJECTED_ROWS = f"""
WITH {PARSED_UPLOADS_CTE},
faulty AS (
    SELECT *, list_position([{", ".join(f"{name} IS NULL" for name in STORED_READING_SCHEMA)}], true) AS place
    FROM typed ANTI JOIN valid USING (upload_id, row_no)
)
SELECT upload_id, row_no,
    CASE WHEN malformed THEN 'malformed' WHEN {is_missing_sql("f[place]")} THEN 'missing'
         ELSE 'junk' END AS reason,
    CASE WHEN NOT malformed THEN {list(UPLOAD_HEADER)}[place] END AS field_name,
    raw_row
FROM faulty
"""

RECEIPTS = f"""
WITH {PARSED_UPLOADS_CTE},
fates AS (
    SELECT upload_id, row_no,
        CASE WHEN reading_id IS NOT NULL THEN 'known'
             WHEN row_number() OVER (PARTITION BY {STORED_FIELDS} ORDER BY upload_id, row_no) > 1
             THEN 'repeated' ELSE 'stored' END AS fate
    FROM valid LEFT JOIN stored_readings USING ({STORED_FIELDS})
)
SELECT upload_id, files.status, count(row_no) AS rows_read,
    count(row_no) - count(fate) AS rows_rejected,
    count(*) FILTER (fate = 'known') AS rows_known,
    count(*) FILTER (fate = 'repeated') AS rows_repeated,
    count(*) FILTER (fate = 'stored') AS rows_stored
FROM files LEFT JOIN data_rows USING (upload_id) LEFT JOIN fates USING (upload_id, row_no)
GROUP BY upload_id, files.status
"""

# Exact distinct counts, for comparison with the approximate counts.
EXACT_DISTINCT_READINGS = f"""
WITH {PARSED_UPLOADS_CTE}
SELECT coalesce(month, 'all') AS period, count(*) AS valid_rows,
    count(DISTINCT ({STORED_FIELDS})) AS distinct_readings,
    count(DISTINCT ffid) AS distinct_vehicles
FROM (SELECT *, strftime(received_at, '%Y-%m') AS month FROM valid) GROUP BY ROLLUP (month)
"""
