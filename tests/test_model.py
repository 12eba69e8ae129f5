"""Tests for the load classifier: held-out evaluation and model persistence."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.odd_fleet import write_tables
from tests.support import (
    assert_matches_sql,
    collect_column,
    data_dir,
    table,
    collect_tuples,
)
from tinetrack.model.history import read_history
from tinetrack.model.settings import FEATURES, QUICK_SETTINGS
from tinetrack.model.training import (
    get_history_path,
    load_latest_model,
    load_production_model,
    run_training,
)
from tinetrack.operators import metrics
from tinetrack.operators.features import (
    build_training_features,
    build_unlabelled_features,
)
from tinetrack.plans import models, models_sql
from tinetrack.plans.features_sql import FLEET_FEATURES
from tinetrack.sources.tables import read_table

TINY_MODEL_CONFIG = replace(QUICK_SETTINGS, trees=2, max_depth=2)


def f1(true_pos, false_pos, false_neg):
    return 2 * true_pos / (2 * true_pos + false_pos + false_neg)


def create_separable_features(spark, vehicles=("a", "b")):
    """Build training features where fork height perfectly separates the two classes."""
    labels = ([0] * 10 + [1] * 5) * 2 * len(vehicles)
    vehicle_ids = [vehicle_id for vehicle_id in vehicles for _ in range(30)]
    heights = [0.1 + 3.0 * label for label in labels]
    return build_training_features(
        table(
            spark,
            "forklift_readings",
            loaded=labels,
            vehicle_id=vehicle_ids,
            height=heights,
        )
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_training_beats_majority_baseline_and_records_run(spark, tmp_path, scale):
    predictions = models.train_load_classifier(spark, data_dir(scale), str(tmp_path))
    labelled_sql = (
        f"SELECT row_id, loaded FROM ({FLEET_FEATURES}) WHERE loaded IN (0, 1)"
    )
    assert_matches_sql(
        predictions.select("row_id", "loaded"), labelled_sql, data_dir(scale)
    )

    pdf = predictions.toPandas()
    test = pdf[pdf["split"] == "test"]
    true_pos = (test.loaded & test.prediction).sum()
    held_out_f1 = f1(
        true_pos, test.prediction.sum() - true_pos, test.loaded.sum() - true_pos
    )
    assert len(test) == math.ceil(len(pdf) / 5)
    assert (pdf.prediction == (pdf.probability > 0.5)).all()
    assert (test.loaded == test.prediction).mean() > test.loaded.value_counts(
        normalize=True
    ).max()
    assert held_out_f1 >= 0.7

    (record,) = read_history(spark, get_history_path(f"{tmp_path}/models")).collect()
    assert (record.train_rows, record.test_rows) == (len(pdf) - len(test), len(test))
    assert record.f1 == record.f1_1 == pytest.approx(held_out_f1)
    assert record.positive_weight == pytest.approx(
        (pdf.loaded == 0).sum() / pdf.loaded.sum()
    )
    assert record.feature_count == 13
    matrix = spark.read.parquet(
        f"{tmp_path}/models/runs/{record.run_id}/confusion_matrix"
    )
    assert (1, 1, true_pos) in collect_tuples(matrix)


def test_runs_with_same_name_are_not_overwritten(spark, tmp_path):
    first = run_training(
        create_separable_features(spark), str(tmp_path), "nightly", TINY_MODEL_CONFIG
    )
    first_record = collect_tuples(first.record())
    second = run_training(
        create_separable_features(spark),
        str(tmp_path),
        "nightly",
        replace(TINY_MODEL_CONFIG, trees=3),
    )
    assert first.run_id != second.run_id
    assert collect_tuples(first.record()) == first_record
    first_split = collect_column(first.predictions, "split", "row_id")
    assert collect_column(second.predictions, "split", "row_id") == first_split
    assert (
        load_latest_model(spark, str(tmp_path), "nightly").stages[-1].getNumTrees == 3
    )
    with pytest.raises(LookupError):
        load_latest_model(spark, str(tmp_path), "weekly")


def test_run_record_and_saved_model_match_training_settings(spark, tmp_path):
    (record,) = models.training_run_record(
        spark, data_dir("sf0.001"), str(tmp_path)
    ).collect()
    run_dir = f"{tmp_path}/models/runs/{record.run_id}"
    pdf = spark.read.parquet(f"{run_dir}/predictions").toPandas()
    train, test = (pdf[pdf["split"] == split_name] for split_name in ("train", "test"))
    pos_weight = (1 - pdf.loaded).sum() / pdf.loaded.sum()
    true_pos = test.loaded @ test.prediction
    held_out_f1 = 2 * true_pos / (test.loaded.sum() + test.prediction.sum())
    expected = {
        "experiment": "forklifts_experiment",
        "run_name": "test_run_forklifts_01",
        "run_id": record.run_id,
        "train_rows": len(train),
        "test_rows": len(test),
        "feature_count": 13,
        "learning_rate": 0.1,
        "row_sampling": 0.8,
        "feature_sampling": 0.8,
        "positive_weight": pos_weight,
        "trees": QUICK_SETTINGS.trees,
        "max_depth": QUICK_SETTINGS.max_depth,
        "categorical_features": "vehicle_id,direction",
        "interval_features": "latitude,longitude,hour,minute",
        "numeric_features": "speed,height,weekday,angle,height_delta,speed_mean,height_mean",
        "precision_1": true_pos / test.prediction.sum(),
        "recall_1": true_pos / test.loaded.sum(),
        "f1_1": held_out_f1,
        "f1": held_out_f1,
    }
    assert list(record.asDict()) == list(expected) and record.asDict() == pytest.approx(
        expected
    )

    gbt = PipelineModel.load(f"{run_dir}/model").stages[-1]
    total_weight = (1 - train.loaded).sum() + pos_weight * train.loaded.sum()
    assert (gbt.getSubsamplingRate(), gbt.getFeatureSubsetStrategy()) == (0.8, "0.8")
    assert (gbt.getLossType(), gbt.getStepSize()) == ("logistic", 0.1)
    assert gbt.getMinWeightFractionPerNode() * total_weight == pytest.approx(3)


def test_promotes_model_with_higher_f1(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    report = models.promote_load_model(
        spark, input_dir, str(tmp_path), replace(QUICK_SETTINGS, trees=3)
    )
    sizes = report.select(
        "model", "experiment", "train_rows", "test_rows", "test_positives"
    )
    assert_matches_sql(sizes, models_sql.PROMOTION_SIZES, input_dir)
    rows = report.collect()
    (promoted,) = [row for row in rows if row.promoted]
    false_neg = promoted.test_positives - promoted.true_pos
    assert promoted.f1 == max(row.f1 for row in rows) >= 0.7
    assert promoted.f1 == pytest.approx(
        f1(promoted.true_pos, promoted.false_pos, false_neg)
    )
    saved_model = PipelineModel.load(f"{tmp_path}/models/runs/{promoted.run_id}/model")
    assert load_production_model(spark, f"{tmp_path}/models").uid == saved_model.uid


def test_training_without_labels_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no labelled readings"):
        run_training(
            create_separable_features(spark).where("false"),
            str(tmp_path),
            settings=TINY_MODEL_CONFIG,
        )


def test_retraining_from_uploads(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    for _ in range(2):
        summary = models.uploads_to_load_model(spark, input_dir, str(tmp_path))
        counts = summary.select("loaded", "readings", "vehicles")
        assert_matches_sql(counts, models_sql.STORE_LABEL_COUNTS, input_dir)
    empty, loaded = summary.orderBy("loaded").collect()
    error_counts = (
        empty.test_rows - empty.test_correct,
        loaded.test_rows - loaded.test_correct,
    )
    assert f1(loaded.test_correct, *error_counts) >= 0.7
    assert empty.test_correct + loaded.test_correct > max(
        empty.test_rows, loaded.test_rows
    )


def test_model_generalises_to_stored_readings(spark):
    input_dir = data_dir("sf0.01")
    scored = models.score_stored_readings(spark, input_dir)
    assert_matches_sql(
        scored.drop("probability", "prediction"), models_sql.KNOWN_VEHICLES, input_dir
    )
    roc_input = scored.selectExpr(
        "known_vehicle", "int(loaded) AS loaded", "probability AS score"
    )
    auc_scores = collect_column(
        metrics.compute_roc_auc(roc_input, "known_vehicle"), "auc"
    )
    assert len(auc_scores) == 2 and min(auc_scores) >= 0.65


def test_tuning_saves_best_candidate(spark, tmp_path):
    candidates = models.tune_load_classifier(
        spark, data_dir("sf0.001"), str(tmp_path)
    ).collect()
    (best,) = [row for row in candidates if row.chosen]
    assert best == min(
        candidates, key=lambda row: (-row.f1, row.max_depth, row.learning_rate)
    )
    assert best.f1 == pytest.approx(f1(best.true_pos, best.false_pos, best.false_neg))
    assert best.f1 >= 0.7
    assert (
        len(candidates) == 4
        and len({row.true_pos + row.false_neg for row in candidates}) == 1
    )
    gbt = PipelineModel.load(f"{tmp_path}/tuned_model").stages[-1]
    assert (gbt.getMaxDepth(), gbt.getStepSize()) == (
        best.max_depth,
        best.learning_rate,
    )


def test_cross_validation_holds_out_each_vehicle_once(spark):
    folds = models.cross_validate_by_vehicle(spark, data_dir("sf0.01"))
    sizes = folds.drop("true_pos", "false_pos", "f1")
    assert_matches_sql(sizes, models_sql.FOLD_SIZES, data_dir("sf0.01"))
    total = folds.toPandas().sum()
    assert (
        f1(total.true_pos, total.false_pos, total.test_positives - total.true_pos)
        >= 0.7
    )


def test_train_auc_improves_with_more_trees(spark):
    curve = (
        models.boosting_learning_curve(spark, data_dir("sf0.001"))
        .orderBy("trees")
        .collect()
    )
    assert [row.trees for row in curve] == list(range(1, 21))
    assert curve[-1].train_auc > curve[0].train_auc
    assert curve[-1].test_auc >= 0.8


def test_fork_height_has_highest_feature_importance(spark):
    ranking = (
        models.load_feature_importance(spark, data_dir("sf0.01"))
        .orderBy("rank")
        .collect()
    )
    assert sorted(row.feature for row in ranking) == sorted(FEATURES)
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert ranking[0].feature in ("height", "height_mean")
    assert ranking[0].f1_drop > 0


def test_inferred_labels_match_masked_ground_truth(spark, tmp_path):
    readings = read_table(spark, data_dir("sf0.01"), "forklift_readings")
    is_masked = "pmod(xxhash64(row_id), 25) = 0"
    masked = readings.withColumn("loaded", F.expr(f"if({is_masked}, NULL, loaded)"))
    input_dir = write_tables(tmp_path, {"forklift_readings": masked.collect()})

    inferred = models.predict_missing_labels(spark, input_dir)
    assert_matches_sql(
        inferred.select("row_id", "reason"), models_sql.UNRELIABLE_LABELS, input_dir
    )
    ground_truth = readings.where(is_masked).select("row_id", "loaded")
    counts = metrics.count_outcomes(
        inferred.drop("loaded").join(ground_truth, "row_id")
    )
    assert metrics.add_metrics(counts).first().f1_1 >= 0.7
