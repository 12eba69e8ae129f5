"""Tests for delivery to a landing folder, using synthetic uploads."""

import hashlib
from datetime import date

from tests.support import NOON, table, collect_tuples
from tinetrack.sources.landing import LandingFolder
from tinetrack.streaming.uploads import UploadMonitor

FILE_NAMES = [
    "shift.csv",
    "shift.csv",
    "_x.csv",
    ".x.csv",
    "shift 12:00.csv",
    "../../ü.csv",
    "7__a.csv",
]


def get_landed_file_mtimes(landing_dir):
    return {path: path.stat().st_mtime_ns for path in landing_dir.glob("files/*/*")}


def test_delivery_is_idempotent_and_accepts_any_file_name(spark, tmp_path):
    landing_dir = tmp_path / "lånding 1"
    landing = LandingFolder(spark, str(landing_dir))
    csv_texts = ["", *["﻿ä\r\n"] * 6]
    uploads = table(spark, "uploads", file_name=FILE_NAMES, csv_text=csv_texts)
    landing.deliver(uploads.where("upload_id < 4"))
    mtimes_before = get_landed_file_mtimes(landing_dir)
    (landing_dir / "files/0/4").write_text("half of an interrupted delivery")
    landing.deliver(uploads.union(uploads))

    assert (
        mtimes_before.items() < get_landed_file_mtimes(landing_dir).items()
        and len(get_landed_file_mtimes(landing_dir)) == 7
    )
    records = landing.deliveries().orderBy("upload_id").collect()
    for record, name, content in zip(
        records, FILE_NAMES, map(str.encode, csv_texts), strict=True
    ):
        assert (record.file_name, record.received_at) == (name, NOON)
        assert (
            (landing_dir / record.landed_path).read_bytes() == record.content == content
        )
        assert record.byte_count == len(content)
        assert record.content_sha256 == hashlib.sha256(content).hexdigest()


def test_upload_monitor_counts_empty_files(spark, tmp_path):
    landing = LandingFolder(spark, f"{tmp_path}/landing")
    landing.deliver(table(spark, "uploads", csv_text=["", ""]))
    monitor = UploadMonitor(spark, f"{tmp_path}/output")
    monitor.catch_up(landing.watch())
    assert collect_tuples(monitor.read()) == [
        (date(2026, 1, 5), "bad_header", 2, 0, 0, 0)
    ]
