"""Tests that AQE can split skewed join partitions when the other side is too large to broadcast."""

import pytest

from tests.support import configured, get_physical_plan, table
from tinetrack.operators import categories, duty, uploads
from tinetrack.operators.readings import join_manifest
from tinetrack.operators.slicing import MIN_SLICE_ROWS_SETTING
from tinetrack.scratch import materialise

SKEWED_KEY_EXPR = "if(id % 3 = 0, 'hot', string(id))"


@pytest.fixture(autouse=True)
def small_thresholds(spark):
    """Scale Spark's default skew join thresholds down to the size of the test data."""
    settings = {
        MIN_SLICE_ROWS_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, settings):
        yield


def test_manifest_join_splits_skewed_partition(spark):
    readings = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS line_id",
        f"{SKEWED_KEY_EXPR} AS file_name",
        "id AS ts_ms",
        "int(id % 7 = 0) AS on_duty",
    )
    entries = readings.selectExpr("file_name", "'Forklifts' AS category").distinct()
    manifest = materialise(entries, "manifest")
    report = duty.compute_log_totals(
        duty.mark_kept(join_manifest(readings, manifest)), "category"
    )
    assert report.collect()[0].rows_before == 30_000
    assert "skew=true" in get_physical_plan(report)


def test_vocabulary_join_splits_skewed_partition(spark):
    readings = spark.range(30_000, numPartitions=8).selectExpr(
        "id", f"{SKEWED_KEY_EXPR} AS vehicle_id"
    )
    vocabulary = materialise(
        categories.fit_vocabulary(readings, "vehicle_id"), "vehicles"
    )
    indexed = categories.add_category_index(readings, "vehicle_id", vocabulary, "slot")
    assert len({row.slot for row in indexed.collect()}) == 20_001
    assert "skew=true" in get_physical_plan(indexed)
