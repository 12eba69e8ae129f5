"""Column names and SQL types for the eight fields of a reading in each storage format."""

from collections.abc import Mapping

# Schema of a reading in vehicle logs, training tables and all analysis.
READING_SCHEMA = {
    "vehicle_id": "string",
    "height": "double",
    "loaded": "int",
    "on_duty": "int",
    "ts_ms": "bigint",
    "latitude": "double",
    "longitude": "double",
    "speed": "double",
}

# Schema of a reading in the typed store.
STORED_READING_SCHEMA = {
    "ffid": "string",
    "height": "double",
    "loaded": "boolean",
    "onduty": "boolean",
    "read_at": "timestamp_ntz",
    "latitude": "double",
    "longitude": "double",
    "speed": "double",
}

# Schema of a reading in the text store, where every column is a string.
TEXT_READING_SCHEMA = dict.fromkeys(STORED_READING_SCHEMA, "string")

MEASUREMENT_COLUMNS = ("height", "latitude", "longitude", "speed")

# Header of an uploaded file, in STORED_READING_SCHEMA order.
UPLOAD_HEADER = (
    "ffid",
    "height",
    "loaded",
    "onduty",
    "timeStamp",
    "latitude",
    "longitude",
    "speed",
)

# Header of a consolidated CSV, in READING_SCHEMA order. The "Longtitude" typo is part of the format.
CONSOLIDATED_HEADER = (
    "Identifier",
    "Height",
    "Loaded",
    "Onduty",
    "TimeStamp",
    "Latitude",
    "Longtitude",
    "Speed",
)

FORKLIFTS = "Forklifts"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
