"""Tests for classification metrics against hand-computed values and a brute-force pairwise AUC."""

import random
from itertools import product
from statistics import mean

import pytest

from tests.support import collect_tuples
from tinetrack.operators import metrics
from tinetrack.sources.records import from_records


def compute_outcome_counts(spark, label_prediction_pairs):
    predictions = from_records(
        spark, label_prediction_pairs, {"loaded": "int", "prediction": "int"}
    )
    return metrics.count_outcomes(predictions)


def test_classification_metrics_match_hand_computed_values(spark):
    counts = compute_outcome_counts(
        spark, [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
    )
    assert collect_tuples(metrics.build_confusion_matrix(counts)) == [
        (0, 0, 4),
        (0, 1, 2),
        (1, 0, 1),
        (1, 1, 3),
    ]
    report = {
        entry: values
        for entry, *values in collect_tuples(
            metrics.build_classification_report(counts)
        )
    }
    assert report["1"] == pytest.approx([0.6, 0.75, 2 / 3, 4])
    assert report["0"] == pytest.approx([0.8, 2 / 3, 8 / 11, 6])
    assert report["accuracy"] == pytest.approx([0.7, 0.7, 0.7, 10])
    assert report["weighted avg"][2] == pytest.approx(0.703030)
    assert metrics.add_metrics(counts).first().auc == pytest.approx(17 / 24)


def test_missing_class_has_zero_scores_and_null_auc(spark):
    metrics_row = metrics.add_metrics(compute_outcome_counts(spark, [(0, 0)])).first()
    assert (
        metrics_row.precision_1,
        metrics_row.recall_1,
        metrics_row.f1_1,
        metrics_row.auc,
    ) == (0, 0, 0, None)


def test_auc_equals_fraction_of_correctly_ranked_pairs(spark, both_layouts):
    rng = random.Random(2)
    positive_scores, negative_scores = (
        [round(rng.gauss(mu, 1), 1) for _ in range(150)] for mu in (1, 0)
    )
    records = [("mixed", 1, s) for s in positive_scores] + [
        ("mixed", 0, s) for s in negative_scores
    ]
    records.append(("pure", 1, 0.0))
    scored_df = from_records(
        spark, records, {"curve": "string", "loaded": "int", "score": "double"}
    )
    expected = mean(
        (pos > neg) + (pos == neg) / 2
        for pos, neg in product(positive_scores, negative_scores)
    )
    assert collect_tuples(metrics.compute_roc_auc(scored_df, "curve")) == [
        ("mixed", 150, 150, pytest.approx(expected)),
        ("pure", 1, 0, None),
    ]
