"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest

from tests.support import collect_column, configured, data_dir, get_physical_plan
from tinetrack.operators.features import build_training_features
from tinetrack.operators.slicing import MIN_SLICE_ROWS_SETTING
from tinetrack.plans import (
    activity,
    evaluation,
    features,
    labels,
    logs,
    preparation,
    store,
    uploads,
)
from tinetrack.sources.tables import read_table

REPORTS = [
    activity.daily_vehicle_utilisation,
    activity.direction_load_profile,
    activity.load_trips,
    features.scoring_features,
    labels.drop_short_runs,
    labels.load_runs,
    labels.smooth_labels_until_stable,
    logs.compare_cleaning_modes,
    logs.duty_periods,
    logs.log_retention_report,
]


def get_job_plan(spark, job):
    return get_physical_plan(job(spark, data_dir("sf0.01")))


@pytest.mark.parametrize("job", REPORTS, ids=lambda job: job.__name__)
def test_long_series_are_partitioned_by_slice_without_python_udfs(
    spark, as_if_large, job
):
    plan = get_job_plan(spark, job)
    assert re.search(r"Exchange hashpartitioning\(\w+#\d+, _slice", plan)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_all_feature_steps_share_one_shuffle(spark):
    readings = read_table(spark, data_dir("sf0.01"), "forklift_readings")
    assert get_physical_plan(build_training_features(readings)).count("Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [
        preparation.stratified_split,
        preparation.robust_scale_features,
        store.preview_stored_readings,
    ],
    ids=lambda job: job.__name__,
)
def test_readings_are_not_shuffled(spark, job):
    assert "Exchange" not in get_job_plan(spark, job)


def test_lines_are_split_once_and_unused_fields_are_not_parsed(spark):
    plan = get_job_plan(spark, logs.duty_transitions)
    assert plan.count("split(") == 1
    assert not re.search("height|latitude|collected_at", plan)


def get_plan_with_long_series(spark, job, table, key, n_long):
    sizes = collect_column(
        read_table(spark, data_dir("sf0.01"), table).groupBy(key).count(), "count"
    )
    settings = {
        MIN_SLICE_ROWS_SETTING: str(sizes[-n_long] - 1),
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with configured(spark, settings):
        return get_job_plan(spark, job)


@pytest.mark.parametrize("n_long", [1, 3])
@pytest.mark.parametrize("job", [logs.duty_periods, logs.compare_cleaning_modes])
def test_long_logs_are_not_reparsed_for_boundaries_or_cross_slice_state(
    spark, job, n_long
):
    plan = get_plan_with_long_series(spark, job, "log_lines", "file_name", n_long)
    assert "_slice" in plan and plan.count("split(") == 1


@pytest.mark.parametrize("n_long", [1, 3])
def test_smoothing_does_not_rescan_readings_for_cross_slice_state(spark, n_long):
    job = labels.smooth_labels_until_stable
    plan = get_plan_with_long_series(
        spark, job, "forklift_readings", "vehicle_id", n_long
    )
    assert "_slice" in plan and plan.count("forklift_readings.parquet") == 1


def test_cross_slice_state_scan_pushes_down_long_series_filter(spark):
    plan = get_plan_with_long_series(
        spark, labels.load_runs, "forklift_readings", "vehicle_id", 3
    )
    assert re.search(r"PushedFilters: \[[^\n]*In\(vehicle_id", plan)


def test_upload_validation_does_not_parse_rows(spark):
    assert "raw_row" not in get_job_plan(spark, uploads.validate_uploads)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = get_job_plan(spark, evaluation.load_confusion_matrix)
    assert "PushedFilters: [In(loaded, [0,1])]" in plan
    assert "ReadSchema: struct<height:double,loaded:int>" in plan
