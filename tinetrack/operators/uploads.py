"""Validation and parsing of uploaded CSV files.

The input has one row per file: ``upload_id``, ``file_name`` and ``csv_text``, which is null for a
file that could not be read. Other columns pass through. Lines end at LF or CRLF even inside quotes,
so an unbalanced quote invalidates one row, not the rest of its file. Spark's CSV reader is not used
because it accepts headers in the wrong case and silently repairs malformed quoting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tinetrack.functions.parsing import (
    MISSING_TEXT,
    is_missing,
    parse_as,
    to_identifier,
)
from tinetrack.operators.barrier import add_pushdown_barrier
from tinetrack.parallel import repartition_if_small
from tinetrack.schema import STORED_READING_SCHEMA, UPLOAD_HEADER

ACCEPTED = "accepted"

RECEIPT_SCHEMA = {
    "upload_id": "bigint",
    "file_name": "string",
    "status": "string",
    "rows_read": "bigint",
    "rows_rejected": "bigint",
    "rows_known": "bigint",
    "rows_repeated": "bigint",
    "rows_stored": "bigint",
}
REJECT_SCHEMA = {
    "upload_id": "bigint",
    "row_no": "bigint",
    "reason": "string",
    "field_name": "string",
    "raw_row": "string",
}

# Predicates on the output of parse_typed_rows and parse_text_rows.
IS_VALID = "row_no IS NOT NULL AND reason IS NULL"
IS_REJECTED = "row_no IS NOT NULL AND reason IS NOT NULL"

# 2**14 HyperLogLog registers estimate a distinct count with a standard error below 1%.
_SKETCH_BITS = 14

_FILE_COLUMNS = ("upload_id", "file_name", "status")
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_HEADER_PATTERN = ",".join(f'(?:{name}|"{name}")' for name in UPLOAD_HEADER)
_FIELD_PATTERN = '(?:"((?:[^"]++|"")*+)"|([^",]*+))'
_RAW_FIELD_EXPRS = {
    name: f"get(fields, {index})" for index, name in enumerate(STORED_READING_SCHEMA)
}
_IS_MALFORMED = f"fields IS NULL OR size(fields) > {len(UPLOAD_HEADER)}"


def get_file_statuses(uploads: DataFrame) -> DataFrame:
    """Replace each file's text with its ``status`` and, for a valid header, ``data_rows`` count."""
    data_row_count = F.expr(
        f"if(status IN ('empty', '{ACCEPTED}'), bigint(size(lines) - 1), NULL)"
    )
    return (
        _validate_files(uploads).withColumn("data_rows", data_row_count).drop("lines")
    )


def parse_typed_rows(uploads: DataFrame) -> DataFrame:
    """Parse the data rows of accepted files into typed values, with a ``reason`` if rejected.

    Every other file yields one row with its ``status`` and a null ``row_no``, so a single pass
    over the files accounts for all of them.
    """
    return parse_fields(_split_rows(uploads))


def parse_text_rows(uploads: DataFrame) -> DataFrame:
    """Like :func:`parse_typed_rows`, but keep values as strings and reject only malformed rows."""
    rows_df = _split_rows(uploads)
    return rows_df.selectExpr(
        *_get_columns_except(rows_df, "fields"),
        *(
            f"coalesce({to_identifier(expr)}, '{MISSING_TEXT}') AS {name}"
            for name, expr in _RAW_FIELD_EXPRS.items()
        ),
        f"if({_IS_MALFORMED}, 'malformed', NULL) AS reason",
        "string(NULL) AS field_name",
    )


def parse_fields(df: DataFrame) -> DataFrame:
    """Replace the string array ``fields`` with typed columns, ``reason`` and ``field_name``.

    The last two describe the first validation error in field order and are null for a valid row.
    """
    typed_exprs = [
        f"{parse_as(expr, STORED_READING_SCHEMA[name])} AS {name}"
        for name, expr in _RAW_FIELD_EXPRS.items()
    ]
    typed_df = add_pushdown_barrier(
        df.selectExpr("*", *typed_exprs), *STORED_READING_SCHEMA
    )
    null_cases = " ".join(
        f"WHEN {name} IS NULL THEN {i}" for i, name in enumerate(STORED_READING_SCHEMA)
    )
    header_sql = ", ".join(f"'{name}'" for name in UPLOAD_HEADER)
    return typed_df.selectExpr(
        "*", f"CASE WHEN {_IS_MALFORMED} THEN -1 {null_cases} END AS fault"
    ).selectExpr(
        *_get_columns_except(typed_df, "fields"),
        f"""CASE WHEN fault IS NULL THEN NULL
                 WHEN fault < 0 THEN 'malformed'
                 WHEN {is_missing('get(fields, fault)')} THEN 'missing'
                 ELSE 'junk' END AS reason""",
        f"get(array({header_sql}), fault) AS field_name",
    )


def select_valid_rows(df: DataFrame) -> DataFrame:
    """Select valid readings from :func:`parse_typed_rows` or :func:`parse_text_rows` output."""
    return df.where(IS_VALID).drop("status", "raw_row", "reason", "field_name")


def select_rejected_rows(df: DataFrame) -> DataFrame:
    """Select rejected rows with their raw text and rejection reason."""
    return df.where(IS_REJECTED).select(*REJECT_SCHEMA)


def parse_valid_readings(uploads: DataFrame) -> DataFrame:
    """Return the typed valid rows of all accepted files, including duplicates."""
    return select_valid_rows(parse_typed_rows(uploads))


def compute_file_stats(df: DataFrame, *group_by: Column) -> DataFrame:
    """Compute row counts and the time range of valid rows, per file and ``group_by`` columns."""
    return df.groupBy(*_FILE_COLUMNS, *group_by).agg(
        F.expr("count(row_no) AS rows_read"),
        F.expr(f"count_if({IS_REJECTED}) AS rows_rejected"),
        F.expr(f"min(read_at) FILTER (WHERE {IS_VALID}) AS earliest"),
        F.expr(f"max(read_at) FILTER (WHERE {IS_VALID}) AS latest"),
    )


def receipts(
    file_stats: DataFrame, existing_df: DataFrame, inserted_df: DataFrame
) -> DataFrame:
    """Count each file's rows by outcome, given the output of :func:`compute_file_stats`.

    ``existing_df`` holds the valid rows already in the store and ``inserted_df`` the newly added
    ones; the remaining valid rows are duplicates of an inserted row.
    """
    file_totals = file_stats.groupBy(*_FILE_COLUMNS).agg(
        F.expr("sum(rows_read) AS rows_read"),
        F.expr("sum(rows_rejected) AS rows_rejected"),
    )
    outcome_counts = (
        existing_df.selectExpr("upload_id", "true AS was_known")
        .union(inserted_df.selectExpr("upload_id", "false"))
        .groupBy("upload_id")
        .agg(
            F.expr("count_if(was_known) AS rows_known"),
            F.expr("count_if(NOT was_known) AS rows_stored"),
        )
    )
    return (
        file_totals.join(outcome_counts, "upload_id", "left")
        .fillna(0, ["rows_known", "rows_stored"])
        .selectExpr(
            *file_totals.columns,
            "rows_known",
            "rows_read - rows_rejected - rows_known - rows_stored AS rows_repeated",
            "rows_stored",
        )
    )


def summarise_daily_arrivals(uploads: DataFrame) -> DataFrame:
    """Count files, bytes, rows and invalid rows by ``received_at`` date and status."""
    parsed_df = parse_typed_rows(
        uploads.withColumn("bytes", F.octet_length("csv_text"))
    )
    is_first_row = "coalesce(row_no, 1) = 1"
    return parsed_df.groupBy(
        F.expr("date(received_at) AS received_date"), "status"
    ).agg(
        F.expr(f"count_if({is_first_row}) AS file_count"),
        F.expr(f"sum(if({is_first_row}, bytes, 0)) AS total_bytes"),
        F.expr("count(row_no) AS data_rows"),
        F.expr(f"count_if({IS_REJECTED}) AS invalid_rows"),
    )


def estimate_distinct_counts(readings: DataFrame) -> DataFrame:
    """Estimate distinct reading and vehicle counts per ``received_at`` month and overall."""
    monthly_sketches = readings.groupBy(
        F.expr("trunc(date(received_at), 'MONTH') AS month")
    ).agg(
        F.count("*").alias("valid_rows"),
        F.hll_sketch_agg(F.xxhash64(*STORED_READING_SCHEMA), _SKETCH_BITS).alias(
            "readings"
        ),
        F.hll_sketch_agg(F.xxhash64("ffid"), _SKETCH_BITS).alias("vehicles"),
    )
    period_sketches = monthly_sketches.selectExpr(
        "explode(array(substring_index(string(month), '-', 2), 'all')) AS period",
        "valid_rows",
        "readings",
        "vehicles",
    ).union(readings.sparkSession.sql("SELECT 'all', 0, NULL, NULL"))
    return period_sketches.groupBy("period").agg(
        F.sum("valid_rows").alias("valid_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("readings", True)).alias(
            "distinct_readings"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("vehicles", True)).alias(
            "distinct_vehicles"
        ),
    )


def _validate_files(uploads: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with its non-blank ``lines`` and add the file's ``status``."""
    text = (
        f"if(startswith(csv_text, '{_BYTE_ORDER_MARK}'), substr(csv_text, 2), csv_text)"
    )
    lines = (
        rf"filter(split(replace({text}, '\r\n', '\n'), '\n'), line -> trim(line) != '')"
    )
    status = rf"""CASE WHEN NOT endswith(file_name, '.csv') THEN 'bad_extension'
                       WHEN lines IS NULL THEN 'unreadable'
                       WHEN (get(lines, 0) RLIKE r'^{_HEADER_PATTERN}\z') IS NOT TRUE THEN 'bad_header'
                       WHEN size(lines) = 1 THEN 'empty'
                       ELSE '{ACCEPTED}' END"""
    lines_df = uploads.selectExpr(
        *_get_columns_except(uploads, "csv_text"), f"{lines} AS lines"
    )
    return add_pushdown_barrier(
        lines_df.selectExpr("*", f"{status} AS status"), "status"
    )


def _split_rows(uploads: DataFrame) -> DataFrame:
    """Explode files into data rows with unquoted ``fields``, null if the quoting is malformed."""
    files_df = _validate_files(uploads)
    data_rows = f"if(status = '{ACCEPTED}', slice(lines, 2, size(lines)), NULL)"
    rows_df = files_df.selectExpr(
        *_get_columns_except(files_df, "lines"),
        f"posexplode_outer({data_rows}) AS (row_index, raw_row)",
    )
    # Rows never contain a line feed, so it can safely replace the comma as the field delimiter.
    delimited = (
        rf"substr(regexp_replace(',' || raw_row, r',{_FIELD_PATTERN}', '\n$1$2'), 2)"
    )
    fields = rf"""CASE WHEN NOT contains(raw_row, '"')
                       THEN split(raw_row, ',', {len(UPLOAD_HEADER) + 1})
                       WHEN raw_row RLIKE r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'
                       THEN split(replace({delimited}, '""', '"'), '\n') END"""
    rows_df = repartition_if_small(rows_df, "upload_id", "row_index").selectExpr(
        *_get_columns_except(rows_df, "row_index"),
        "row_index + 1L AS row_no",
        f"{fields} AS fields",
    )
    return add_pushdown_barrier(rows_df, "fields")


def _get_columns_except(df: DataFrame, excluded: str) -> list[str]:
    return [name for name in df.columns if name != excluded]
