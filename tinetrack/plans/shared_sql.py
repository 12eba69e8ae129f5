"""DuckDB CTEs and SQL fragments shared by the reference queries in the ``*_sql`` modules."""

from tinetrack.functions.parsing import FALSE_VALUES, MISSING_TOKENS, TRUE_VALUES
from tinetrack.schema import (
    MEASUREMENT_COLUMNS,
    READING_SCHEMA,
    STORED_READING_SCHEMA,
    UPLOAD_HEADER,
)

READING_FIELDS = ", ".join(READING_SCHEMA)
STORED_FIELDS = ", ".join(STORED_READING_SCHEMA)


def is_missing_sql(expr: str) -> str:
    """Build a predicate that is true when ``expr`` is null or a missing-value token."""
    return f"({expr} IS NULL OR {expr} IN {MISSING_TOKENS})"


def parse_upload_fields_sql(fields: str) -> str:
    """Build a select list that parses a list of upload fields into eight typed columns."""
    return f"""
        CASE WHEN NOT {is_missing_sql(f"{fields}[1]")} THEN {fields}[1] END AS ffid,
        {_parse_number_sql(f"{fields}[2]")} AS height,
        {_parse_boolean_sql(f"{fields}[3]")} AS loaded,
        {_parse_boolean_sql(f"{fields}[4]")} AS onduty,
        {_parse_timestamp_sql(f"{fields}[5]")} AS read_at,
        {_parse_number_sql(f"{fields}[6]")} AS latitude,
        {_parse_number_sql(f"{fields}[7]")} AS longitude,
        {_parse_number_sql(f"{fields}[8]")} AS speed"""


def _parse_number_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(try_cast({expr} AS DOUBLE))
                     THEN try_cast({expr} AS DOUBLE) END"""


def _parse_flag_sql(expr: str) -> str:
    return f"""CASE trim({expr}, ' ') WHEN 'True' THEN 1 WHEN 'False' THEN 0
               ELSE try_cast(trunc({_parse_number_sql(expr)}) AS INTEGER) END"""


def _parse_boolean_sql(expr: str) -> str:
    normalised = f"lower(trim({expr}, ' '))"
    return f"CASE WHEN {normalised} IN {TRUE_VALUES} THEN true WHEN {normalised} IN {FALSE_VALUES} THEN false END"


def _parse_timestamp_sql(expr: str) -> str:
    pattern = r" *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND trim({expr}, ' ') >= '0001'
               THEN try_cast(trim({expr}, ' ') AS TIMESTAMP) END"""


# Defines ``parsed`` (every log line, split into fields ``f``) and ``usable`` (usable readings).
PARSED_LOGS_CTE = f"""
parsed AS (
    SELECT *,
        len(list_filter(f, lambda x: NOT {is_missing_sql("x")})) AS present,
        CASE WHEN NOT {is_missing_sql("f[1]")} THEN f[1] END AS vehicle_id,
        {_parse_number_sql("f[2]")} AS height,
        {_parse_flag_sql("f[3]")} AS loaded,
        {_parse_flag_sql("f[4]")} AS on_duty,
        try_cast(trunc({_parse_number_sql("f[5]")}) AS BIGINT) AS ts_ms,
        {_parse_number_sql("f[6]")} AS latitude,
        {_parse_number_sql("f[7]")} AS longitude,
        {_parse_number_sql("f[8]")} AS speed
    FROM (SELECT *, string_split(raw_line, ';') AS f FROM log_lines)
),
usable AS (
    SELECT * REPLACE (coalesce(on_duty, 0) AS on_duty)
    FROM parsed WHERE len(f) <= 8 AND present >= 5
)"""

LOG_WINDOW = "WINDOW log AS (PARTITION BY file_name ORDER BY ts_ms NULLS LAST, line_id)"

IS_ON_OR_ADJACENT_TO_DUTY = """(on_duty = 1
    OR on_duty = 0 AND 1 IN (lag(on_duty) OVER log, lead(on_duty) OVER log)) IS TRUE"""

IS_NEAR_DUTY = f"""(({IS_ON_OR_ADJACENT_TO_DUTY})
    OR lag(on_duty) OVER log = 0 AND lag(on_duty, 2) OVER log = 1) IS TRUE"""

IS_STRICTLY_VALID = (
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND ts_ms > 0"
)

# Defines ``marked``: usable lines from files in the manifest, with ``category`` and ``kept``.
MARKED_LOGS_CTE = f"""{PARSED_LOGS_CTE},
marked AS (
    SELECT *, {IS_NEAR_DUTY} AS kept FROM usable JOIN fleet_manifest USING (file_name) {LOG_WINDOW}
)"""

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

# Defines ``files`` (status per upload), ``data_rows`` (rows of accepted uploads, split into
# fields ``f``), ``typed`` (their parsed values) and ``valid`` (rows that pass validation).
PARSED_UPLOADS_CTE = rf"""
upload_lines AS (
    SELECT upload_id, unnest(lines) AS raw_row, generate_subscripts(lines, 1) - 1 AS row_no
    FROM (
        SELECT upload_id, list_filter(
            regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n'),
            lambda line: trim(line, ' ') != '') AS lines
        FROM uploads)
),
split_lines AS (
    SELECT *,
        NOT regexp_full_match(raw_row, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{0,7}}') AS malformed,
        list_transform(regexp_extract_all(raw_row || ',', '{_FIELD_PATTERN},', 1),
            lambda x: if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x)) AS f
    FROM upload_lines
),
files AS (
    SELECT upload_id, file_name, received_at, strlen(csv_text) AS bytes, last_row,
        CASE WHEN NOT ends_with(file_name, '.csv') THEN 'bad_extension'
             WHEN good_header IS NOT TRUE THEN 'bad_header'
             WHEN last_row = 0 THEN 'empty' ELSE 'accepted' END AS status
    FROM uploads LEFT JOIN (
        SELECT upload_id, max(row_no) AS last_row,
            bool_or(row_no = 0 AND NOT malformed AND f = {list(UPLOAD_HEADER)}) AS good_header
        FROM split_lines GROUP BY upload_id) USING (upload_id)
),
data_rows AS (
    SELECT * FROM split_lines JOIN files USING (upload_id) WHERE status = 'accepted' AND row_no > 0
),
typed AS (SELECT *, {parse_upload_fields_sql("f")} FROM data_rows),
valid AS (
    SELECT * FROM typed
    WHERE NOT malformed AND {" AND ".join(f"{name} IS NOT NULL" for name in STORED_READING_SCHEMA)}
)"""

# Detect NaN by casting to text: DuckDB evaluates isnan() from Parquet statistics, which omit NaN.
_NAN_AS_NULL = "if({0}::VARCHAR IN ('nan', '-nan'), NULL, {0}) AS {0}"

# Defines ``store``: the typed store converted to the analysis schema.
CONVERTED_STORE_CTE = f"""
store AS (
    SELECT reading_id AS row_id, ffid AS vehicle_id, loaded::INTEGER AS loaded,
        onduty::INTEGER AS on_duty, floor(epoch_us(read_at) * 0.001)::BIGINT AS ts_ms, read_at,
        {", ".join(_NAN_AS_NULL.format(name) for name in MEASUREMENT_COLUMNS)}
    FROM stored_readings
)"""

VEHICLE_WINDOW = (
    "WINDOW vehicle AS (PARTITION BY vehicle_id ORDER BY ts_ms NULLS LAST, row_id)"
)

READINGS_WITH_VEHICLE_ID = (
    "(SELECT * FROM forklift_readings WHERE vehicle_id IS NOT NULL)"
)

CAPPED_HEIGHT = "CASE WHEN height > 6.7 THEN 6.7 ELSE height END"
CAPPED_SPEED = "CASE WHEN speed > 20 THEN 20 ELSE speed END"

TIME_PARTS = """hour(epoch_ms(ts_ms))::INTEGER AS hour, minute(epoch_ms(ts_ms))::INTEGER AS minute,
    second(epoch_ms(ts_ms))::INTEGER AS second, (isodow(epoch_ms(ts_ms)) - 1)::INTEGER AS weekday"""


def fill_gaps_sql(source: str, across_vehicles: bool = False) -> str:
    """Build a subquery that fills one-row gaps in ``loaded``; ``recorded`` is the original label."""
    window = (
        "WINDOW vehicle AS (ORDER BY row_id)" if across_vehicles else VEHICLE_WINDOW
    )
    return f"""(
        SELECT * REPLACE (
            CASE WHEN loaded = 0 AND lag(loaded) OVER vehicle = 1 AND lead(loaded) OVER vehicle = 1
                 THEN 1 ELSE loaded END AS loaded), loaded AS recorded
        FROM {source} {window})"""


def label_runs_sql(source: str) -> str:
    """Build a subquery that adds ``run_no`` and ``run_length`` to readings with a vehicle ID."""
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY vehicle_id, run_no) AS run_length
        FROM (
            SELECT *, (sum(starts) OVER vehicle)::BIGINT AS run_no
            FROM (
                SELECT *, CASE WHEN loaded = lag(loaded) OVER vehicle THEN 0 ELSE 1 END AS starts
                FROM {source} WHERE vehicle_id IS NOT NULL {VEHICLE_WINDOW})
            {VEHICLE_WINDOW}))"""


def motion_features_sql(
    source: str, order_by: str, across_vehicles: bool = False
) -> str:
    """Build a subquery that adds motion features, sorting each vehicle's rows by ``order_by``."""
    rolling_window_prefix = (
        "ORDER BY vehicle_id,"
        if across_vehicles
        else "PARTITION BY vehicle_id ORDER BY"
    )
    return f"""(
        SELECT *,
            CASE WHEN east > 0 THEN 'E' WHEN east < 0 THEN 'W' ELSE '' END
                || CASE WHEN north > 0 THEN 'N' WHEN north < 0 THEN 'S' ELSE '' END AS direction,
            CASE WHEN north = 0 THEN if(east < 0, 180, 0)
                 ELSE degrees(atan2(north, east)) END AS angle
        FROM (
            SELECT *,
                coalesce(longitude - lag(longitude) OVER vehicle, 0) AS east,
                coalesce(latitude - lag(latitude) OVER vehicle, 0) AS north,
                CASE WHEN row_number() OVER vehicle > 1
                     THEN coalesce(height - lag(height) OVER vehicle, 0) END AS height_delta,
                avg(speed) OVER recent AS speed_mean,
                avg(height) OVER recent AS height_mean
            FROM {source}
            WINDOW vehicle AS (PARTITION BY vehicle_id ORDER BY {order_by}),
                   recent AS ({rolling_window_prefix} {order_by} ROWS 2 PRECEDING)))"""
