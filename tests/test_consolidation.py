"""Tests for the log folder jobs and the consolidated CSV format, using synthetic logs."""

import csv
import gzip
import os
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.support import (
    collect_column,
    configured,
    build_log_line,
    recorded_scans,
    table,
    collect_tuples,
)
from tinetrack.operators import duty, logs
from tinetrack.operators.readings import join_manifest
from tinetrack.plans.consolidation import clean_folder, consolidate_folder
from tinetrack.plans.refresh import ConsolidatedLogs
from tinetrack.schema import CONSOLIDATED_HEADER
from tinetrack.scratch import materialise
from tinetrack.sources.consolidated_csv import read_consolidated, write_consolidated
from tinetrack.sources.log_folder import read_logs

DAY_MS = 86_400_000
NEW_YEAR_MS = 1_735_689_600_000
SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def raw_logs(tmp_path):
    raw_dir = tmp_path / "raw lögs"
    raw_dir.mkdir()
    contents = {
        "a.csv": [
            build_log_line(flag, ts_ms)
            for ts_ms, flag in zip(range(10, 70, 10), "001000")
        ],
        "b.csv": [
            build_log_line(1, 35),
            build_log_line(1, 5) + ";glued",
            build_log_line(1, ""),
            build_log_line(1, 0),
        ],
        "idle.csv": [build_log_line(0, 1)],
        "unlisted.csv": [build_log_line(1, 1)],
        "empty.csv": [],
    }
    for name, lines in contents.items():
        (raw_dir / name).write_text("\r\n".join(lines))
    return str(raw_dir)


def create_manifest_df(spark, **categories):
    file_names = [f"{name}.csv" for name in categories]
    return table(
        spark,
        "fleet_manifest",
        file_name=file_names,
        category=list(categories.values()),
    )


def read_csv_rows(csv_dir):
    rows = []
    for part_file in sorted(csv_dir.glob("part-*")):
        header, *data_rows = csv.reader(
            part_file.read_text().splitlines(), delimiter=";"
        )
        assert tuple(header) == CONSOLIDATED_HEADER
        rows += data_rows
    return rows


def test_consolidation_writes_each_category_in_time_order(spark, raw_logs, tmp_path):
    forklifts = dict.fromkeys(["a", "b", "empty", "gone"], "Forklifts")
    manifest = create_manifest_df(spark, **forklifts, idle="TowTrucks")
    for _ in range(2):
        result = consolidate_folder(spark, raw_logs, str(tmp_path), manifest)

    output_rows = read_csv_rows(tmp_path / "forklifts_combined")
    assert [row[4] for row in output_rows] == ["0", "20", "30", "35", "40", "50", ""]
    assert not (tmp_path / "towtrucks_combined").exists()
    assert collect_tuples(result.retention.drop("category")) == [
        ("a.csv", 6, 4, 66.7),
        ("b.csv", 3, 3, 100.0),
        ("idle.csv", 1, 0, 0.0),
    ]
    epoch = "1970-01-01 00:00:00"
    assert collect_tuples(result.summary) == [("Forklifts", 2, 7, 57.1, epoch, epoch)]
    assert collect_tuples(result.skipped_files) == [
        ("gone.csv", "Forklifts", "missing", None)
    ]
    assert collect_tuples(result.set_aside) == [
        ("b.csv", build_log_line(1, 5) + ";glued")
    ]


def test_strict_cleaning_drops_invalid_timestamps_and_uses_narrower_margin(
    spark, raw_logs, tmp_path
):
    result = clean_folder(spark, raw_logs, str(tmp_path))
    assert collect_column(result.readings, "ts_ms") == [1, 20, 30, 35, 40]
    assert ("b.csv", 1, 1, 100.0) in collect_tuples(result.retention)
    assert result.set_aside.count() == 1


def test_rejects_path_traversal_in_category(spark, raw_logs, tmp_path):
    with pytest.raises(ValueError, match="cannot name an output folder"):
        consolidate_folder(
            spark, raw_logs, str(tmp_path), create_manifest_df(spark, a="../elsewhere")
        )


def test_empty_input_folder_produces_only_reports(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    manifest = create_manifest_df(spark, a="Forklifts")
    result = consolidate_folder(spark, f"{tmp_path}/raw", f"{tmp_path}/out", manifest)
    assert result.summary.isEmpty()
    assert result.skipped_files.count() == 1


def test_skips_unreadable_logs_entirely_and_never_opens_unlisted_logs(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    line = build_log_line(1, 5).encode() + b"\n"
    raw_dir.mkdir()
    # The last three files are deliberately corrupt.
    contents = {
        "_b.csv": line,
        "shift 12:00.csv": "\ufffd".encode() + line * 2,
        "idle.csv": b"",
        "late damage.csv": line * 60_000 + b"\xff",
        "cut.gz": gzip.compress(line * 1000)[:-9],
        "old.gz": b"not an archive",
    }
    for name, content in contents.items():
        (raw_dir / name).write_bytes(content)
    # This FIFO has no writer, so opening it would block forever.
    os.mkfifo(raw_dir / "unlisted.gz")
    file_names = [*contents, "gone.csv", "../raw/_b.csv"]
    manifest = table(
        spark, "fleet_manifest", file_name=file_names, category=["Forklifts"] * 8
    )

    result = consolidate_folder(spark, str(raw_dir), str(tmp_path), manifest)
    outcomes = {row.file_name: row for row in result.outcomes.collect()}
    assert [outcomes[name][2:4] for name in file_names] == [
        ("consolidated", 1),
        ("consolidated", 2),
        ("no_rows", 0),
        *[("unreadable", 0)] * 3,
        *[("missing", 0)] * 2,
    ]
    assert all(
        bool(row.error) == (row.outcome == "unreadable") for row in outcomes.values()
    )
    assert spark.read.parquet(f"{tmp_path}/skipped_files").count() == 5
    assert len(read_csv_rows(tmp_path / "forklifts_combined")) == 3


def test_rerun_clears_stale_rows_when_category_becomes_empty(spark, raw_logs, tmp_path):
    for manifest in (
        create_manifest_df(spark, a="TowTrucks"),
        create_manifest_df(spark, idle="TowTrucks"),
    ):
        consolidate_folder(spark, raw_logs, str(tmp_path), manifest)
    assert read_csv_rows(tmp_path / "towtrucks_combined") == []


@pytest.mark.parametrize("split_bytes", [7, 2000])
def test_preserves_line_order_across_splits_and_segments(spark, tmp_path, split_bytes):
    lines = [build_log_line(1, n) for n in range(600)]
    (tmp_path / "one +%.csv").write_text("\n".join(lines))
    (tmp_path / "rotated.csv").mkdir()
    (tmp_path / "rotated.csv" / "1.gz").write_bytes(
        gzip.compress("\n".join(lines[:50]).encode())
    )
    (tmp_path / "rotated.csv" / "2").write_text("\n".join(lines[50:]))
    (tmp_path / "windows.csv").write_text("\ufeff" + "\r\n".join(lines) + "\r\n")
    lines_df = materialise(
        read_logs(spark, f"file://{tmp_path}/", split_bytes=split_bytes), "lines"
    )
    assert lines_df.count() == 3 * len(lines)
    for name in ("one +%.csv", "rotated.csv", "windows.csv"):
        assert (
            collect_column(
                lines_df.where(F.col("file_name") == name), "raw_line", "line_id"
            )
            == lines
        )


def test_csv_round_trip_is_lossless_across_part_files_and_splits(spark, tmp_path):
    rng = random.Random(3)
    vehicle_ids = [rng.choice([" a ", 'b;"c"', "ä\\", "#", None]) for _ in range(800)]
    speeds = [
        rng.choice([rng.random() * 10 ** rng.randint(-300, 300), None])
        for _ in vehicle_ids
    ]
    readings = table(spark, "forklift_readings", vehicle_id=vehicle_ids, speed=speeds)
    with configured(spark, SMALL_PARTITIONS_CONF):
        write_consolidated(readings.repartition(5), str(tmp_path), ["row_id"])
        round_trip_df = read_consolidated(spark, str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert collect_tuples(round_trip_df) == collect_tuples(readings)


def test_reads_external_csv_with_integers_formatted_as_decimals(spark, tmp_path):
    path = tmp_path / "combined.csv"
    path.write_text(";".join(CONSOLIDATED_HEADER) + "\r\nnan;1;1.0;0.0;17.0;;x;2\r\n")
    assert collect_tuples(read_consolidated(spark, str(path))) == [
        (1, None, 1, 1, 0, 17, None, None, 2)
    ]


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    path = tmp_path / "combined.csv"
    path.write_text(
        ";".join(reversed(CONSOLIDATED_HEADER)) + "\n" + build_log_line(1, 1)
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_consolidated(spark, str(path))


def test_late_arriving_line_removes_row_from_much_older_partition(spark, tmp_path):
    timestamps = [
        NEW_YEAR_MS,
        NEW_YEAR_MS + 200 * DAY_MS,
        NEW_YEAR_MS + DAY_MS,
        NEW_YEAR_MS + 100 * DAY_MS,
    ]
    lines = table(
        spark,
        "log_lines",
        raw_line=[
            build_log_line(flag, ts_ms) for flag, ts_ms in zip("0110", timestamps)
        ],
        file_name=["a.csv", "a.csv", "b.csv", "a.csv"],
    )
    manifest = create_manifest_df(spark, a="Forklifts", b="Forklifts")
    consolidated = ConsolidatedLogs(spark, str(tmp_path))
    consolidated.merge(lines.where("line_id < 4"), manifest)
    files_before = set(tmp_path.glob("consolidated/*/part-*"))

    changes = consolidated.merge(lines.where("line_id = 4"), manifest)
    assert collect_tuples(changes, "line_id", "change_kind") == [
        (1, "removed"),
        (4, "added"),
    ]
    assert consolidated.merge(lines, manifest).isEmpty()
    assert collect_column(consolidated.read(), "line_id") == [2, 3, 4]
    rewritten_files = files_before - set(tmp_path.glob("consolidated/*/part-*"))
    assert [path.parent.name for path in rewritten_files] == ["log_day=20250101"]


def test_out_of_order_merges_match_full_consolidation(spark, tmp_path):
    rng = random.Random(5)
    daily_timestamps = [
        NEW_YEAR_MS + day * DAY_MS for day in rng.sample(range(150), 150)
    ] * 4
    timestamps = [
        rng.choice(["", 0, ts_ms * 1000]) if rng.random() < 0.03 else ts_ms
        for ts_ms in daily_timestamps
    ]
    lines = table(
        spark,
        "log_lines",
        raw_line=[build_log_line(rng.choice("000112"), ts_ms) for ts_ms in timestamps],
        file_name=[f"{name}.csv" for name in "abcd" for _ in range(150)],
        line_id=rng.sample(range(600), 600),
    )
    manifest = create_manifest_df(spark, **dict.fromkeys("abcd", "Forklifts"))
    consolidated = ConsolidatedLogs(spark, str(tmp_path))
    for start, end in ((0, 500), (500, 540), (530, 600)):
        consolidated.merge(
            lines.where(f"line_id >= {start} AND line_id < {end}"), manifest
        )
        cumulative_df = join_manifest(
            logs.parse_usable_readings(lines.where(f"line_id < {end}")), manifest
        )
        expected_df = duty.filter_kept_readings(duty.mark_kept(cumulative_df))
        assert collect_tuples(consolidated.read()) == collect_tuples(
            expected_df, *consolidated.read().columns
        )


def test_merge_scans_archive_and_consolidated_table_once(spark, tmp_path, both_layouts):
    lines = table(
        spark,
        "log_lines",
        raw_line=[build_log_line(1, NEW_YEAR_MS + n) for n in range(30)],
    )
    manifest = create_manifest_df(spark, a="Forklifts")
    consolidated = ConsolidatedLogs(spark, str(tmp_path))
    consolidated.merge(lines.where("line_id <= 20"), manifest)
    with recorded_scans(spark) as scans:
        changes = consolidated.merge(lines.where("line_id > 10"), manifest)
    assert collect_column(changes, "line_id") == list(range(21, 31))
    for path_fragment, expected in {
        "/archive/": 1,
        "/consolidated/": 1,
        "-arrivals-": 2,
    }.items():
        assert (
            sum(path_fragment in location for location in scans) == expected
        ), path_fragment


def test_merge_computes_removed_rows_once(spark, tmp_path):
    lines = table(
        spark,
        "log_lines",
        raw_line=[build_log_line(0, 10), build_log_line(1, 30), build_log_line(0, 20)],
    )
    manifest = create_manifest_df(spark, a="Forklifts")
    consolidated = ConsolidatedLogs(spark, str(tmp_path))
    consolidated.merge(lines.where("line_id < 3"), manifest)
    with recorded_scans(spark) as scans:
        consolidated.merge(lines.where("line_id = 3"), manifest)
    assert collect_column(consolidated.read(), "line_id") == [2, 3]
    # Expect one scan each for the removed, added and newly archived lines.
    assert sum("-merge-" in location for location in scans) == 3


def test_merge_deduplicates_only_against_archived_line_ids(spark, tmp_path):
    consolidated = ConsolidatedLogs(spark, str(tmp_path))

    def merge_batch(line_ids, raw_lines):
        lines = table(spark, "log_lines", line_id=line_ids, raw_line=raw_lines)
        changes = consolidated.merge(lines, create_manifest_df(spark, a="Forklifts"))
        return collect_tuples(changes, "line_id", "ts_ms")

    first_batch = [
        build_log_line(2, 10),
        build_log_line(1, 20),
        build_log_line(1, 20),
        None,
    ]
    assert merge_batch([None, 1, 1, 2], first_batch) == [(1, 20), (1, 20)]
    second_batch = [*(build_log_line(1, ts_ms) for ts_ms in (30, 40, 50, 60)), ""]
    assert merge_batch([None, 1, 2, 2, 3], second_batch) == [
        (None, 30),
        (2, 50),
        (2, 60),
    ]
    assert merge_batch([], []) == []
    assert collect_column(consolidated.read(), "ts_ms") == [20, 20, 30, 50, 60]


def test_merge_recovers_from_failure_before_archiving_without_duplicates(
    spark, tmp_path
):
    lines = table(
        spark,
        "log_lines",
        raw_line=[build_log_line(1, NEW_YEAR_MS + n) for n in range(2)],
    )
    manifest = create_manifest_df(spark, a="Forklifts")
    consolidated = ConsolidatedLogs(spark, str(tmp_path))
    consolidated._kept.append(
        join_manifest(logs.parse_usable_readings(lines), manifest)
    )
    consolidated.merge(lines, manifest)
    assert collect_column(consolidated.read(), "line_id") == [1, 2]
    assert collect_column(consolidated._archive.read(), "line_id") == [1, 2]
