"""Tests for the row counts that jobs log."""

import logging

from tests.support import data_dir
from tinetrack.plans import features, labels
from tinetrack.sources.tables import read_table


def test_label_repair_logs_changed_label_count(spark, caplog):
    with caplog.at_level(logging.INFO, "tinetrack"):
        repaired = labels.fill_label_gaps(spark, data_dir("sf0.001"))
    changed_count = repaired.where("repaired != loaded").count()
    assert changed_count and f"'labels_changed': {changed_count}}}" in caplog.text


def test_feature_building_logs_row_counts_before_and_after_cleaning(spark, caplog):
    with caplog.at_level(logging.INFO, "tinetrack"):
        output_count = features.vehicle_load_features(
            spark, data_dir("sf0.001")
        ).count()
    input_count = read_table(spark, data_dir("sf0.001"), "forklift_readings").count()
    assert (
        output_count < input_count
        and f"kept {output_count} of {input_count} readings" in caplog.text
    )
