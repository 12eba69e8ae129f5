"""Parsing and validation of raw vehicle logs.

The input has one row per line: ``file_name``, ``line_id`` (any sortable value that gives the
order within the file) and ``raw_line``. A line holds the eight fields of a reading, separated
by semicolons, without header or quoting. Other columns pass through.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tinetrack.functions.parsing import is_missing, parse_as
from tinetrack.operators.barrier import add_pushdown_barrier
from tinetrack.parallel import repartition_if_small
from tinetrack.schema import READING_SCHEMA

# Minimum number of non-missing fields in a usable line. Unparseable values count as present.
MIN_PRESENT_FIELDS = 5

TOO_MANY_FIELDS = "too_many_fields"
INCOMPLETE = "incomplete"

HAS_VALID_POSITION = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
HAS_VALID_TIME = "ts_ms > 0"

_VALIDATED_COLUMNS = ("latitude", "longitude", "ts_ms")
_RAW_FIELD_EXPRS = {
    name: f"get(fields, {index})" for index, name in enumerate(READING_SCHEMA)
}
_WITHIN_FIELD_LIMIT = f"size(fields) <= {len(READING_SCHEMA)}"


def parse_lines(lines: DataFrame, *, already_spread: bool = False) -> DataFrame:
    """Add the eight typed fields and ``defect``, the reason a line is unusable.

    Missing and unparseable fields become null, except ``on_duty``, which defaults to 0. Small
    inputs are first repartitioned across all cores, unless ``already_spread`` is set.
    """
    present_count = " + ".join(
        f"int(NOT {is_missing(raw_expr)})" for raw_expr in _RAW_FIELD_EXPRS.values()
    )
    defect_expr = f"""CASE WHEN NOT {_WITHIN_FIELD_LIMIT} THEN '{TOO_MANY_FIELDS}'
                      WHEN {present_count} < {MIN_PRESENT_FIELDS} THEN '{INCOMPLETE}' END"""
    field_exprs = {
        name: parse_as(raw_expr, READING_SCHEMA[name])
        for name, raw_expr in _RAW_FIELD_EXPRS.items()
    }
    field_exprs["on_duty"] = f"coalesce({field_exprs['on_duty']}, 0)"
    return _split_fields(
        lines if already_spread else repartition_if_small(lines, "line_id")
    ).selectExpr(
        *lines.columns,
        *(f"{expr} AS {name}" for name, expr in field_exprs.items()),
        f"{defect_expr} AS defect",
    )


def select_usable_readings(parsed_df: DataFrame) -> DataFrame:
    """Return the typed readings from parsed lines that have no defect."""
    return parsed_df.where("defect IS NULL").drop("defect", "raw_line")


def parse_usable_readings(lines: DataFrame) -> DataFrame:
    """Parse each usable line into a typed reading."""
    return select_usable_readings(parse_lines(lines))


def filter_valid_time(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid timestamp."""
    return add_pushdown_barrier(readings, "ts_ms").where(HAS_VALID_TIME)


def apply_strict_validation(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid position and timestamp, and fill null ``loaded`` values with 0."""
    valid_df = add_pushdown_barrier(readings, *_VALIDATED_COLUMNS).where(
        f"{HAS_VALID_POSITION} AND {HAS_VALID_TIME}"
    )
    return valid_df.withColumn("loaded", F.expr("coalesce(loaded, 0)"))


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return parsed lines that fail strict validation, with the first failure as ``reason``."""
    reason_expr = f"""CASE WHEN defect IS NOT NULL THEN defect
                      WHEN ({HAS_VALID_POSITION}) IS NOT TRUE THEN 'bad_position'
                      WHEN ({HAS_VALID_TIME}) IS NOT TRUE THEN 'bad_time' END"""
    return (
        add_pushdown_barrier(parsed_df, "defect", *_VALIDATED_COLUMNS)
        .selectExpr("line_id", "file_name", f"{reason_expr} AS reason", "raw_line")
        .where("reason IS NOT NULL")
    )


def compute_field_quality(lines: DataFrame) -> DataFrame:
    """Count missing, unparseable and parseable values per file and field.

    Lines with too many fields are excluded.
    """
    count_exprs = [
        f"""named_struct('field_name', '{name}',
                         'missing_values', count_if({is_missing(raw_expr)}),
                         'readable_values', count({parse_as(raw_expr, READING_SCHEMA[name])}))"""
        for name, raw_expr in _RAW_FIELD_EXPRS.items()
    ]
    return (
        _split_fields(repartition_if_small(lines, "line_id"))
        .where(_WITHIN_FIELD_LIMIT)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"array({', '.join(count_exprs)}) AS counts"),
        )
        .selectExpr("file_name", "lines", "inline(counts)")
        .selectExpr(
            "file_name",
            "field_name",
            "missing_values",
            "lines - missing_values - readable_values AS junk_values",
            "readable_values",
        )
    )


def reconcile_manifest(
    manifest: DataFrame, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Classify each file as ``unlisted``, ``missing``, ``empty`` or ``present`` and count its lines.

    ``files`` is the directory listing, which unlike ``lines`` includes zero-byte files.
    """
    combined_df = (
        manifest.selectExpr("file_name", "category", "false AS found", "0 AS lines")
        .union(files.selectExpr("file_name", "NULL", "true", "0"))
        .union(lines.selectExpr("file_name", "NULL", "true", "1"))
    )
    status_expr = """CASE WHEN max(category) IS NULL THEN 'unlisted'
                     WHEN NOT bool_or(found) THEN 'missing'
                     WHEN sum(lines) = 0 THEN 'empty'
                     ELSE 'present' END"""
    # Pre-aggregate to avoid sorting every line: max() on a string needs a sort-based aggregate.
    counts_df = combined_df.groupBy("file_name", "category", "found").agg(
        F.sum("lines").alias("lines")
    )
    return counts_df.groupBy("file_name").agg(
        F.max("category").alias("category"),
        F.expr(status_expr).alias("status"),
        F.sum("lines").alias("line_count"),
    )


def _split_fields(lines: DataFrame) -> DataFrame:
    split_expr = f"split(raw_line, ';', {len(READING_SCHEMA) + 1}) AS fields"
    return add_pushdown_barrier(lines.selectExpr("*", split_expr), "fields")
