"""Tests for streaming jobs across restarts and failures. All uploads are synthetic."""

import os
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    HEADER,
    NOON,
    collect_column,
    build_upload_csv,
    build_log_line,
    table,
    collect_tuples,
    upload_row,
)
from tinetrack.operators.features import build_training_features
from tinetrack.plans.models import score_store
from tinetrack.sources.tables import read_table
from tinetrack.streaming.logs import ContinuousConsolidation
from tinetrack.streaming.readings import MotionFeatures
from tinetrack.streaming.uploads import (
    HourlyActivity,
    LatestVehicleState,
    UploadMonitor,
)


def fail_before_commit_and_restart(job_factory, source):
    """Inject a failure between writing and committing a micro-batch, then restart the job."""
    job = job_factory()
    write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    job.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up(source)
    job = job_factory()
    job.catch_up(source)
    return job


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a job on one micro-batch per filter, replaying each batch after an injected failure."""

    def run_batches(job_factory, df, *batch_filters):
        for batch_filter in batch_filters:
            df.where(batch_filter).write.mode("append").parquet(f"{tmp_path}/inbox")
            source = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/inbox")
            job = fail_before_commit_and_restart(
                lambda: job_factory(f"{tmp_path}/output"), source
            )
        return job

    return run_batches


def test_older_readings_do_not_overwrite_latest_state(spark, deliver):
    csv_texts = [
        build_upload_csv(
            upload_row("a", speed="1"), upload_row("b", speed="2"), upload_row("c")
        ),
        build_upload_csv(
            upload_row("a", "2025-01-01T00:00:00", "3"), upload_row("b", speed="4")
        ),
    ]
    uploads = table(spark, "uploads", csv_text=csv_texts)
    job = deliver(
        partial(LatestVehicleState, spark), uploads, "upload_id = 1", "upload_id = 2"
    )
    states = collect_tuples(job.read(), "ffid", "speed", "upload_id")
    assert states == [("a", 1, 1), ("b", 4, 2), ("c", 1, 1)]


def test_batch_rewrites_only_affected_buckets(spark, deliver, tmp_path):
    csv_texts = [
        build_upload_csv(*map(upload_row, "abcdefgh")),
        build_upload_csv(upload_row("a", speed="2")),
    ]
    uploads = table(spark, "uploads", csv_text=csv_texts)
    file_snapshots = []
    for batch_filter in ("upload_id = 1", "upload_id = 2"):
        deliver(partial(LatestVehicleState, spark), uploads, batch_filter)
        file_snapshots.append(set(tmp_path.glob("output/vehicles/*/part-*")))
    assert (
        len(file_snapshots[0]) > 5 and len(file_snapshots[0] - file_snapshots[1]) == 1
    )
    with pytest.raises(ValueError, match="is not a table partitioned by bucket_of_8"):
        LatestVehicleState(spark, f"{tmp_path}/output", buckets=8)


def test_hourly_activity_includes_late_readings_and_ignores_duplicates(spark, deliver):
    end_of_hour = "2026-01-05T12:59:59.999999"
    next_hour = "2026-01-05T13:00:00"
    csv_texts = [
        build_upload_csv(
            upload_row(),
            upload_row(time=end_of_hour, speed="3"),
            upload_row(time=next_hour),
        ),
        build_upload_csv(
            upload_row(speed="1.00"), upload_row(time="2026-01-05T12:30:00", speed="50")
        ),
    ]
    uploads = table(spark, "uploads", csv_text=csv_texts)
    job = deliver(
        partial(HourlyActivity, spark), uploads, "upload_id = 1", "upload_id = 2"
    )
    assert collect_tuples(job.read(), "hour_start", "readings", "mean_speed") == [
        (NOON, 3, 8.0),
        (NOON + timedelta(hours=1), 1, 1.0),
    ]


def test_monitor_counts_each_upload_exactly_once(spark, deliver):
    csv_text = build_upload_csv(upload_row("ü"), "bad")
    uploads = table(spark, "uploads", csv_text=[csv_text, HEADER, csv_text, ""])
    job = deliver(
        partial(UploadMonitor, spark), uploads, "upload_id <= 2", "upload_id > 2"
    )
    assert collect_tuples(job.read()) == [
        (date(2026, 1, 5), "accepted", 2, 2 * len(csv_text.encode()), 4, 2),
        (date(2026, 1, 5), "bad_header", 1, 0, 0, 0),
        (date(2026, 1, 5), "empty", 1, len(HEADER), 0, 0),
    ]


def test_consolidation_retracts_lines_superseded_by_late_data(spark, deliver):
    raw_lines = [build_log_line(0, 10), build_log_line(1, 30), build_log_line(0, 20)]
    lines = table(spark, "log_lines", raw_line=raw_lines)
    manifest = table(spark, "fleet_manifest", category=["Forklifts"])
    job = deliver(
        partial(ContinuousConsolidation, spark, manifest),
        lines,
        "line_id < 3",
        "line_id = 3",
    )
    assert collect_column(job.read(), "ts_ms") == [20, 30]


def test_state_persists_across_restarts_and_batches_without_the_vehicle(spark, deliver):
    readings = table(
        spark,
        "stored_readings",
        ffid=list("aaabaaa"),
        loaded=[False] * 7,
        read_at=[NOON + timedelta(microseconds=n) for n in (1, 3, 2, 0, 2, 3, 4)],
        height=[1.0, 2.0, 50.0, 7.0, 60.0, 6.0, 10.0],
    )
    batch_filters = ("reading_id <= 3", "reading_id = 4", "reading_id > 4")
    job = deliver(partial(MotionFeatures, spark), readings, *batch_filters)
    assert collect_tuples(
        job.read(), "reading_id", "is_late", "height_delta", "height_mean"
    ) == [
        (1, False, None, 1.0),
        (2, False, 1.0, 1.5),
        (3, True, None, None),
        (4, False, None, 7.0),
        (5, True, None, None),
        (6, False, 4.0, 3.0),
        (7, False, 4.0, 6.0),
    ]
