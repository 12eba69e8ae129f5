"""Shared test helpers for building small DataFrames and comparing results with DuckDB."""

import io
import math
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tinetrack.functions.vectors import read_vectors
from tinetrack.operators.slicing import MIN_SLICE_ROWS_SETTING
from tinetrack.schema import UPLOAD_HEADER
from tinetrack.scratch import new_scratch_path
from tinetrack.sources.records import from_records
from tinetrack.sources.tables import TABLES

HEADER = ",".join(UPLOAD_HEADER)
NOON = datetime(2026, 1, 5, 12)

# Force small tables through the large-scale code paths: sliced time series and shuffle joins.
LARGE_SCALE_CONF = {
    MIN_SLICE_ROWS_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}

_DEFAULTS = {
    "vehicle_id": "a",
    "ffid": "a",
    "file_name": "a.csv",
    "on_duty": 1,
    "onduty": True,
    "height": 0.5,
    "latitude": 48.0,
    "longitude": 11.0,
    "speed": 1.0,
    "collected_at": NOON,
    "created_at": NOON,
    "received_at": NOON,
    "read_at": NOON,
}


def data_dir(scale_factor: str) -> str:
    """Return the fleet test data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def table(spark: SparkSession, name: str, **columns: Sequence) -> DataFrame:
    """Create a DataFrame with a fleet table's schema. Bigint IDs and timestamps default to 1..n."""
    num_rows = len(next(iter(columns.values()), ()))
    values = []
    for column, sql_type in TABLES[name].items():
        default = (
            range(1, num_rows + 1)
            if sql_type == "bigint"
            else [_DEFAULTS.get(column)] * num_rows
        )
        values.append(columns.get(column, default))
    return from_records(spark, zip(*values, strict=True), TABLES[name])


def build_upload_csv(*rows: str) -> str:
    """Build the CSV text of an upload with a valid header."""
    return "\n".join([HEADER, *rows]) + "\n"


def upload_row(
    ffid: str = "a", time: str = "2026-01-05T12:00:00", speed: str = "1.0"
) -> str:
    """Build a valid CSV data row for an upload."""
    return f"{ffid},2.5,True,True,{time},48.0,11.0,{speed}"


def build_log_line(
    on_duty: object, ts_ms: object, loaded: object = 0, latitude: object = 48
) -> str:
    """Build a vehicle log line with all fields."""
    return f"a;0.5;{loaded};{on_duty};{ts_ms};{latitude};11;1.0"


def collect_column(df: DataFrame, name: str, order_by: str | None = None) -> list:
    """Collect a column's values, sorted by ``order_by`` (default: the column itself)."""
    return [row[name] for row in df.orderBy(order_by or name).collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only ``columns`` if given."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def round_trip_vectors(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to Parquet and read column ``name`` back as Spark ML vectors."""
    path = new_scratch_path(df.sparkSession, "vectors")
    df.write.parquet(path)
    return read_vectors(df.sparkSession, path, name)


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the file scan locations of every DataFrame written or collected in this context.

    Plans containing ``CollectLimit`` are ignored, as they only fetch the first rows.
    """
    locations = []
    dataframe_cls = type(spark.range(0))

    def with_scan_recording(action):
        def wrapper(df):
            if "CollectLimit" not in (plan := get_physical_plan(df)):
                locations.extend(re.findall(r"Location: [^[]*\[([^],]*)", plan))
            return action(df)

        return wrapper

    with (
        configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}),
        patch.object(
            dataframe_cls, "collect", with_scan_recording(dataframe_cls.collect)
        ),
        patch.object(
            dataframe_cls,
            "write",
            property(with_scan_recording(dataframe_cls.write.fget)),
        ),
    ):
        yield locations


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each fleet table registered as a view."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that ``df`` matches the DuckDB result of ``sql`` on the tables in ``tables_dir``."""
    with connect_duckdb(tables_dir) as connection:
        assert_same_rows(df.toArrow(), connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that column names and values match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.columns
    actual_rows = _sort_rows(zip(*(values.to_pylist() for values in actual.columns)))
    expected_rows = _sort_rows(expected.fetchall())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(0,) if v is None else (2,) if v != v else (1, v) for v in row]

    return sorted(rows, key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
