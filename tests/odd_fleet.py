"""A small set of fleet tables covering edge cases. All names, lines and uploads are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import HEADER
from tinetrack.sources.tables import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

LOG_NAMES = [
    "a.csv",
    "A.csv",
    "b c+d%41.csv",
    "ü[1]*.csv",
    "_x:y.csv",
    ".z.csv",
    "old.csv.gz",
]
VEHICLES = [
    "a",
    "a ",
    " a",
    "A",
    "007",
    "nan",
    "NA ",
    "ä",
    "a\u0308",
    "\U0001f69c",
    "～",
    'say "hi"',
    "x,y",
    "x;y",
    "back\\slash",
    "it's",
    "#1",
    "${x}",
    "\ufeffa",
    "a\rb",
    "tab\t",
    "v" * 300,
]
_NUMBERS = [
    "0",
    "-0.0",
    "2.5",
    "2.50",
    " 25e-1 ",
    "7.5",
    "21",
    "90",
    "-90.0001",
    "181",
    ".5",
    "5.",
]
_INVALID_VALUES = [
    "",
    " ",
    "NA",
    "nan",
    "na",
    "3d",
    "1,75",
    "1e999",
    "0x1F",
    "１２",
    "1\u2028",
    "1\t",
    "\0",
]
_TIMESTAMPS = [
    "2026-03-08T02:30:00",
    "2026-03-08 02:30:00.000",
    "2026-03-08T02:59:59.999999",
    "2025-12-31T23:59:59",
    "0001-01-01T00:00:00",
    "9999-12-31T23:59:59",
    "1969-12-31T23:59:59.9995",
]
_INVALID_TIMESTAMPS = [
    "2025-02-29T00:00:00",
    "2026-01-01",
    "2026-01-01T00:00:00Z",
    "0000-01-01T00:00:00",
]
_START = datetime(2025, 6, 20)
_START_MS = 1_750_377_600_000


def write_edge_case_fleet(output_dir: Path, seed: int = 1) -> str:
    """Generate all fleet tables and write them to ``output_dir``."""
    rng = random.Random(seed)
    tables = {
        "log_lines": _generate_log_lines(rng),
        "log_files": [(name, _START) for name in [*LOG_NAMES, "empty.csv"]],
        "fleet_manifest": [
            (name, "Forklifts" if index % 3 < 2 else "TowTrucks")
            for index, name in enumerate(
                [LOG_NAMES[0], *LOG_NAMES[2:], "empty.csv", "gone.csv"]
            )
        ],
        "forklift_readings": _assign_ids_and_shuffle(
            rng, _generate_training_readings(rng)
        ),
        "uploads": _assign_ids_and_shuffle(
            rng, [_generate_upload(rng) for _ in range(60)]
        ),
        "stored_readings": _assign_ids_and_shuffle(rng, _generate_stored_readings(rng)),
        "stored_text_readings": _assign_ids_and_shuffle(
            rng,
            sorted(
                {
                    tuple(text or "nan" for text in _generate_upload_fields(rng))
                    for _ in range(300)
                }
            ),
        ),
    }
    return write_tables(output_dir, tables)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each fleet table as Parquet; those missing from ``tables`` are written empty."""
    for name, columns in TABLES.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
        )
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _assign_ids_and_shuffle(rng, rows):
    """Assign increasing, non-contiguous IDs (possibly negative), then shuffle the rows."""
    ids = sorted(rng.sample(range(-20, 5 * len(rows)), len(rows)))
    return rng.sample([(i, *row) for i, row in zip(ids, rows)], len(rows))


def _choose_with_edge_cases(rng, typical_values, edge_cases, edge_case_rate=0.06):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _random_vehicle_id(rng):
    return _choose_with_edge_cases(rng, VEHICLES[:2], VEHICLES, 0.4)


def _generate_log_lines(rng):
    lines = []
    for _ in range(900):
        typical_timestamp = (
            _START_MS + rng.randrange(45) * 86_400_000 + rng.randrange(4) * 30_000
        )
        edge_case_timestamps = [
            "0",
            "-1",
            "",
            "1.75e12",
            f"{_START_MS}000",
            "9e18",
            "1e19",
            "253402300799999",
        ]
        fields = [
            _random_vehicle_id(rng).replace("\r", ""),
            _choose_with_edge_cases(rng, _NUMBERS, _INVALID_VALUES),
            _choose_with_edge_cases(
                rng, "011", ["True", "1.9", "2", "-1", *_INVALID_VALUES], 0.15
            ),
            _choose_with_edge_cases(
                rng,
                "001",
                ["True", " False", "1.0", "2", "3e9", *_INVALID_VALUES],
                0.15,
            ),
            _choose_with_edge_cases(
                rng, [str(typical_timestamp)], edge_case_timestamps, 0.15
            ),
            *(
                _choose_with_edge_cases(rng, _NUMBERS, _INVALID_VALUES)
                for _ in range(3)
            ),
            "",
            "glued",
        ]
        line = ";".join(fields[: _choose_with_edge_cases(rng, [8], range(11), 0.15)])
        collected_at = _START + timedelta(days=rng.choice([0, 1, 2, 2, 2, 2, 2, 3]))
        lines.append(
            (
                _choose_with_edge_cases(rng, LOG_NAMES[:1], LOG_NAMES, 0.6),
                collected_at,
                line,
            )
        )
    return _assign_ids_and_shuffle(rng, lines)


def _generate_training_readings(rng):
    readings, label = [], 0
    edge_case_timestamps = [None, 0, -1, _START_MS * 1000]
    for step in range(900):
        label = (
            1 - label if rng.random() < (0.9 if step % 200 < 50 else 0.05) else label
        )
        readings.append(
            (
                _choose_with_edge_cases(
                    rng, ["a"], [None, *VEHICLES], 0.05 if step < 400 else 0.8
                ),
                _choose_with_edge_cases(
                    rng, [0.1 + 3 * label, 2.0, 6.7], [None, -1.0, 30.0], 0.2
                ),
                _choose_with_edge_cases(rng, [label], [None, 2, -1]),
                _choose_with_edge_cases(rng, [1], [0, 2], 0.2),
                _choose_with_edge_cases(
                    rng, [_START_MS + step // 2 * 600_000], edge_case_timestamps, 0.1
                ),
                _choose_with_edge_cases(
                    rng, [48.0, 48.5], [None, 0.0, -0.0, 999.0], 0.3
                ),
                _choose_with_edge_cases(rng, [11.0], [None, 0.0, -0.0, -181.0], 0.2),
                _choose_with_edge_cases(
                    rng, [0.0, 3.5, 20.0], [None, -2.0, 140.0], 0.2
                ),
            )
        )
    return readings


def _generate_stored_readings(rng):
    readings = {}
    for step in range(400):
        reading = (
            _choose_with_edge_cases(
                rng,
                [_random_vehicle_id(rng)],
                ["", "line\nbreak", "cr\r\nlf", '"', "\0"],
            ),
            _choose_with_edge_cases(
                rng, [2.5], [float("nan"), 0.0, 7.5, 1e-7, 0.1 + 0.2], 0.3
            ),
            rng.random() < 0.5,
            rng.random() < 0.3,
            _choose_with_edge_cases(
                rng,
                [_START + timedelta(microseconds=400 * (step // 2))],
                [datetime.fromisoformat(text) for text in _TIMESTAMPS],
                0.02 if step < 250 else 0.9,
            ),
            *(
                _choose_with_edge_cases(rng, [2.5], [float("nan"), 0.0, 21.0], 0.2)
                for _ in range(3)
            ),
        )
        readings[repr(reading)] = reading
    return list(readings.values())


def _generate_upload_fields(rng):
    def random_number():
        return _choose_with_edge_cases(
            rng, ["2.5", "2.50"], _NUMBERS + _INVALID_VALUES, 0.1
        )

    def random_boolean():
        return _choose_with_edge_cases(
            rng,
            ["True", "t", " YES", "0", "False"],
            ["2", "tru", *_INVALID_VALUES],
            0.04,
        )

    timestamp = _choose_with_edge_cases(
        rng, _TIMESTAMPS, _INVALID_TIMESTAMPS + _INVALID_VALUES
    )
    return [
        _random_vehicle_id(rng),
        random_number(),
        random_boolean(),
        random_boolean(),
        timestamp,
        random_number(),
        random_number(),
        random_number(),
    ]


def _generate_upload(rng):
    def maybe_quote(text):
        return '"' + text.replace('"', '""') + '"' if rng.random() < 0.3 else text

    def generate_row():
        fields = [*map(maybe_quote, _generate_upload_fields(rng)), "", "extra"]
        line = ",".join(fields[: _choose_with_edge_cases(rng, [8], range(11), 0.1)])
        return _choose_with_edge_cases(
            rng, [line], ["", "  ", "\t", '"' + line, line + '"', line + "\r", HEADER]
        )

    edge_case_headers = [
        HEADER.lower(),
        HEADER + ",",
        " " + HEADER,
        HEADER + "\r",
        "\ufeff" + HEADER,
        "",
    ]
    header = _choose_with_edge_cases(
        rng, [",".join(map(maybe_quote, HEADER.split(",")))], edge_case_headers, 0.15
    )
    line_ending = rng.choice(["\n", "\r\n"])
    lines = [header, *(generate_row() for _ in range(rng.choice([0, 1, 15, 30, 40])))]
    text = rng.choice(["", "", "\ufeff", " " + line_ending])
    text += line_ending.join(lines) + rng.choice(["", line_ending])
    file_name = _choose_with_edge_cases(
        rng, ["a.csv", ".csv", "dir/ü:1.csv"], ["a.CSV", "a.csv ", "a.csv\n", ""], 0.15
    )
    received_at = _START + timedelta(days=rng.randrange(15), hours=23)
    return (
        file_name,
        received_at,
        _choose_with_edge_cases(rng, [text], ["", "\ufeff", "\n"]),
    )
