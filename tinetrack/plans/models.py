"""Jobs that train, evaluate and apply the load classifier.

Jobs that read ``data_dir`` default to ``QUICK_SETTINGS`` or a variant; pass
``settings=FULL_SETTINGS`` for the production model, the default for jobs over files and stores.
"""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tinetrack.model import classifier, promotion, selection
from tinetrack.model.history import RUN_SUMMARY_SCHEMA
from tinetrack.model.settings import FULL_SETTINGS, QUICK_SETTINGS, BoostingSettings
from tinetrack.model.training import (
    DEFAULT_EXPERIMENT,
    DEFAULT_RUN_NAME,
    TrainingRun,
    run_training,
)
from tinetrack.operators import duty, features
from tinetrack.operators.labels import repair_and_flag_labels
from tinetrack.operators.readings import (
    STORE_ORDER,
    convert_stored_readings,
    join_manifest,
    add_log_file_name,
)
from tinetrack.plans.consolidation import get_category_path, consolidate_folder
from tinetrack.plans.ingestion import ingest, typed_store_from_snapshot
from tinetrack.plans.outputs import (
    resolve_output_path,
    require_unused_output_path,
    write_output,
)
from tinetrack.schema import FORKLIFTS
from tinetrack.scratch import materialise
from tinetrack.sources.consolidated_csv import read_consolidated
from tinetrack.sources.tables import read_table

# Deep trees are slow to train, so tuning uses small ensembles.
TUNING_SETTINGS = replace(QUICK_SETTINGS, trees=3)
LEARNING_CURVE_SETTINGS = replace(QUICK_SETTINGS, trees=20)


def train_from_readings(
    readings: DataFrame,
    model_dir: str,
    run_name: str = DEFAULT_RUN_NAME,
    settings: BoostingSettings = FULL_SETTINGS,
    experiment: str = DEFAULT_EXPERIMENT,
    *,
    across_vehicles: bool = True,
) -> TrainingRun:
    """Clean consolidated readings, build features, train a model and record the run."""
    features_df = features.build_training_features(
        readings, across_vehicles=across_vehicles
    )
    return run_training(features_df, model_dir, run_name, settings, experiment)


def train_from_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    manifest: DataFrame,
    run_name: str = DEFAULT_RUN_NAME,
    settings: BoostingSettings = FULL_SETTINGS,
    experiment: str = DEFAULT_EXPERIMENT,
) -> TrainingRun:
    """Consolidate raw logs, then train only on the resulting forklift CSV."""
    summary = consolidate_folder(spark, input_dir, output_dir, manifest).summary
    if summary.where(F.col("category") == FORKLIFTS).isEmpty():
        raise ValueError("the logs hold no forklift readings to train on")
    readings = read_consolidated(spark, get_category_path(output_dir, FORKLIFTS))
    return train_from_readings(
        readings, f"{output_dir}/models", run_name, settings, experiment
    )


def train_from_store(
    stored: DataFrame,
    manifest: DataFrame,
    model_dir: str,
    run_name: str = DEFAULT_RUN_NAME,
    settings: BoostingSettings = FULL_SETTINGS,
    experiment: str = DEFAULT_EXPERIMENT,
) -> TrainingRun:
    """Train on stored readings in and around duty periods, for forklifts in the manifest."""
    readings = convert_stored_readings(stored)
    forklifts = _filter_manifest_forklifts(readings, manifest)
    duty_readings = materialise(
        duty.filter_kept_readings(
            duty.mark_kept(forklifts, STORE_ORDER, sized_by=readings)
        ),
        "kept",
    )
    features_df = features.build_training_features(duty_readings, STORE_ORDER)
    return run_training(features_df, model_dir, run_name, settings, experiment)


def score_store(model: PipelineModel, stored: DataFrame) -> DataFrame:
    """Return the load ``probability`` and ``prediction`` for every stored reading."""
    features_df = features.build_unlabelled_features(
        convert_stored_readings(stored), STORE_ORDER
    )
    return convert_to_store_schema(classifier.score(model, features_df))


def convert_to_store_schema(scored: DataFrame) -> DataFrame:
    """Rename and cast the columns of scored rows to match the store schema."""
    return scored.selectExpr(
        "row_id AS reading_id",
        "vehicle_id AS ffid",
        "boolean(loaded) AS loaded",
        "probability",
        "prediction",
    )


def train_load_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = QUICK_SETTINGS,
) -> DataFrame:
    """Train, save, reload and evaluate the classifier; return its prediction for each reading."""
    return _train(spark, data_dir, output_dir, settings).predictions.drop("vehicle_id")


def training_run_record(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = QUICK_SETTINGS,
) -> DataFrame:
    """Train a model and return its parameters and metrics from the run history."""
    return (
        _train(spark, data_dir, output_dir, settings)
        .record()
        .select(*RUN_SUMMARY_SCHEMA)
    )


def uploads_to_load_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = QUICK_SETTINGS,
) -> DataFrame:
    """Ingest the uploads into a copy of the typed store, retrain from it and summarise by label."""
    store = typed_store_from_snapshot(spark, data_dir, output_dir)
    ingest(
        read_table(spark, data_dir, "uploads"),
        store,
        resolve_output_path(spark, output_dir, "reports"),
    )
    manifest = read_table(spark, data_dir, "fleet_manifest")
    model_dir = resolve_output_path(spark, output_dir, "models")
    return train_from_store(
        store.read(), manifest, model_dir, settings=settings
    ).label_summary()


def score_stored_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = QUICK_SETTINGS,
) -> DataFrame:
    """Train on all labelled readings and write the saved model's score for each stored reading."""
    labelled = classifier.labelled_table(_build_vehicle_features(spark, data_dir))
    model_path = require_unused_output_path(spark, output_dir, "model")
    model = classifier.save_and_reload(classifier.fit(labelled, settings), model_path)
    known_vehicles = labelled.selectExpr(
        "vehicle_id AS ffid", "true AS known_vehicle"
    ).distinct()
    predictions = (
        score_store(model, read_table(spark, data_dir, "stored_readings"))
        .join(materialise(known_vehicles, "vehicles"), "ffid", "left")
        .fillna({"known_vehicle": False})
        .select(
            "reading_id", "ffid", "loaded", "known_vehicle", "probability", "prediction"
        )
    )
    return write_output(predictions, output_dir, "predictions")


def promote_load_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = QUICK_SETTINGS,
) -> DataFrame:
    """Retrain on stored forklift readings and promote the model that scores best on recent data."""
    stored = convert_stored_readings(read_table(spark, data_dir, "stored_readings"))
    forklifts = _filter_manifest_forklifts(
        stored, read_table(spark, data_dir, "fleet_manifest")
    )
    stored_features = features.build_training_features(
        materialise(forklifts, "forklifts"), STORE_ORDER
    )
    timestamped_features = stored_features.join(
        stored.select("row_id", "ts_us"), "row_id"
    )
    model_dir = resolve_output_path(spark, output_dir, "models")
    original_features = _build_vehicle_features(spark, data_dir)
    return promotion.challenge(
        original_features, timestamped_features, STORE_ORDER.by, model_dir, settings
    )


def predict_missing_labels(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = QUICK_SETTINGS
) -> DataFrame:
    """Predict the load state where the label is missing or its run is too short to be reliable.

    ``reason`` is ``missing_label`` or ``short_run``, and ``loaded`` is the original label.
    Features are computed before filtering, so they are consistent between the readings used for
    training and those being scored.
    """
    readings = read_table(spark, data_dir, "forklift_readings")
    flagged = features.add_motion_features(repair_and_flag_labels(readings))
    null_vehicle_df = readings.where("vehicle_id IS NULL AND loaded IS NULL")
    null_vehicle_df = null_vehicle_df.selectExpr(
        "*", "loaded AS recorded", "false AS trusted"
    )
    combined = flagged.unionByName(
        features.add_default_motion_features(null_vehicle_df)
    )
    features_df = materialise(features.cap_and_add_time(combined), "features")
    model = classifier.fit(
        classifier.labelled_table(features_df.where("trusted")), settings
    )
    return classifier.score(model, features_df.where("NOT trusted")).selectExpr(
        "row_id",
        "vehicle_id",
        "ts_ms",
        "recorded AS loaded",
        "if(recorded IS NULL, 'missing_label', 'short_run') AS reason",
        "probability",
        "prediction",
    )


def tune_load_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = TUNING_SETTINGS,
) -> DataFrame:
    """Tune tree depth and learning rate on held-out readings and save the best model."""
    model_path = require_unused_output_path(spark, output_dir, "tuned_model")
    return selection.tune_hyperparameters(
        _build_vehicle_features(spark, data_dir), model_path, settings
    )


def cross_validate_by_vehicle(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = QUICK_SETTINGS
) -> DataFrame:
    """Cross-validate with folds grouped by vehicle to avoid leakage between adjacent readings."""
    return selection.cross_validate(_build_vehicle_features(spark, data_dir), settings)


def boosting_learning_curve(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = LEARNING_CURVE_SETTINGS,
) -> DataFrame:
    """Track train and held-out AUC as trees are added, to decide how many are needed."""
    return selection.compute_learning_curve(
        _build_vehicle_features(spark, data_dir), settings
    )


def load_feature_importance(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = QUICK_SETTINGS
) -> DataFrame:
    """Rank the thirteen features by their importance in a trained model."""
    return selection.compute_feature_importance(
        _build_vehicle_features(spark, data_dir), settings
    )


def _train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: BoostingSettings,
) -> TrainingRun:
    readings = read_table(spark, data_dir, "forklift_readings")
    model_dir = resolve_output_path(spark, output_dir, "models")
    return train_from_readings(readings, model_dir, settings=settings)


def _filter_manifest_forklifts(readings: DataFrame, manifest: DataFrame) -> DataFrame:
    return join_manifest(
        add_log_file_name(readings), manifest.where(F.col("category") == FORKLIFTS)
    )


def _build_vehicle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_training_features(
        read_table(spark, data_dir, "forklift_readings")
    )
