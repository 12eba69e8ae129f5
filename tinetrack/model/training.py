"""Tracked training runs: split, fit, save, reload and evaluate.

A model directory contains ``history``, ``promotions`` and, under ``runs/<run_id>``, each run's
``model``, ``predictions``, ``confusion_matrix`` and ``classification_report``.
"""

import logging
import uuid
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tinetrack.model import classifier
from tinetrack.model.history import append_run, read_history
from tinetrack.model.settings import (
    CATEGORICAL_FEATURES,
    FEATURES,
    FULL_SETTINGS,
    INTERVAL_FEATURES,
    NUMERIC_FEATURES,
    BoostingSettings,
)
from tinetrack.operators import metrics
from tinetrack.operators.split import Split, split_by_label
from tinetrack.parallel import run_concurrently, repartition_if_small
from tinetrack.scratch import save
from tinetrack.sources.ledger import Ledger
from tinetrack.sources.records import from_records

log = logging.getLogger(__name__)

DEFAULT_EXPERIMENT = "forklifts_experiment"
DEFAULT_RUN_NAME = "test_run_forklifts_01"


@dataclass(frozen=True)
class TrainingRun:
    """A completed run. ``predictions`` holds the reloaded model's output on train and test rows."""

    run_id: str
    model_dir: str
    model: PipelineModel
    predictions: DataFrame

    def record(self) -> DataFrame:
        """Read this run's row from the history table."""
        history = read_history(
            self.predictions.sparkSession, get_history_path(self.model_dir)
        )
        return history.where(F.col("run_id") == self.run_id)

    def label_summary(self) -> DataFrame:
        """Count readings, vehicles, train and test rows, and correct test predictions per label."""
        return self.predictions.groupBy("loaded").agg(
            F.expr("count(*) AS readings"),
            F.expr("count(DISTINCT vehicle_id) AS vehicles"),
            F.expr("count_if(split = 'train') AS train_rows"),
            F.expr("count_if(split = 'test') AS test_rows"),
            F.expr("count_if(split = 'test' AND prediction = loaded) AS test_correct"),
        )


def run_training(
    features: DataFrame,
    model_dir: str,
    run_name: str = DEFAULT_RUN_NAME,
    settings: BoostingSettings = FULL_SETTINGS,
    experiment: str = DEFAULT_EXPERIMENT,
) -> TrainingRun:
    """Train on 80% of a feature table, evaluate the saved model on the rest and record the run."""
    split = split_by_label(classifier.labelled_table(features), seed=settings.seed)
    positive_weight = classifier.positive_weight(split.label_rows)
    return run_training_on_split(
        split, positive_weight, model_dir, run_name, settings, experiment
    )


def run_training_on_split(
    split: Split,
    positive_weight: float,
    model_dir: str,
    run_name: str,
    settings: BoostingSettings,
    experiment: str,
) -> TrainingRun:
    """Train, evaluate and record a run on an existing train/test split.

    ``positive_weight`` is the class weight for loaded readings.
    """
    spark = split.rows.sparkSession
    run_id = uuid.uuid4().hex
    run_dir = f"{model_dir}/runs/{run_id}"

    fitted_model = classifier.fit(split.train, settings, positive_weight)
    model = classifier.save_and_reload(fitted_model, f"{run_dir}/model")

    scored = classifier.score(model, repartition_if_small(split.rows, "row_id"))
    predictions = save(
        scored.select(
            "row_id", "vehicle_id", "loaded", "split", "probability", "prediction"
        ),
        f"{run_dir}/predictions",
    )
    outcomes = metrics.count_outcomes(predictions.where("split = 'test'")).collect()
    counts = from_records(spark, outcomes, dict.fromkeys(metrics.OUTCOMES, "bigint"))
    test_metrics, *_ = run_concurrently(
        spark,
        lambda: metrics.add_metrics(counts).first().asDict(),
        lambda: save(
            metrics.build_confusion_matrix(counts), f"{run_dir}/confusion_matrix"
        ),
        lambda: save(
            metrics.build_classification_report(counts),
            f"{run_dir}/classification_report",
        ),
    )
    log.info("run %s (%s) on its test rows: %s", run_name, run_id, test_metrics)

    record = {
        "experiment": experiment,
        "run_name": run_name,
        "run_id": run_id,
        "model_path": f"{run_dir}/model",
        "finished_at": datetime.now(UTC),
        "train_rows": split.train_rows,
        "test_rows": split.test_rows,
        "positive_weight": positive_weight,
        "feature_count": len(FEATURES),
        "categorical_features": ",".join(CATEGORICAL_FEATURES),
        "interval_features": ",".join(INTERVAL_FEATURES),
        "numeric_features": ",".join(NUMERIC_FEATURES),
        "test_positives": test_metrics["support_1"],
        "f1": test_metrics["f1_1"],
    }
    append_run(
        spark, get_history_path(model_dir), record | asdict(settings) | test_metrics
    )
    return TrainingRun(run_id, model_dir, model, predictions)


def promote_model(spark: SparkSession, model_dir: str, run_id: str) -> None:
    """Promote a run's model to production by appending it to the promotion log."""
    promotions = _get_promotion_log(spark, model_dir)
    promotions.add(
        from_records(spark, [(datetime.now(UTC), run_id)], promotions.columns)
    )


def load_production_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the most recently promoted model, or the latest model if none has been promoted."""
    latest_promotion = (
        _get_promotion_log(spark, model_dir)
        .read()
        .orderBy(F.desc("promoted_at"))
        .first()
    )
    if latest_promotion is None:
        return load_latest_model(spark, model_dir)
    return PipelineModel.load(f"{model_dir}/runs/{latest_promotion.run_id}/model")


def get_history_path(model_dir: str) -> str:
    """Return the path of the run history table in ``model_dir``."""
    return f"{model_dir}/history"


def load_latest_model(
    spark: SparkSession, model_dir: str, run_name: str | None = None
) -> PipelineModel:
    """Load the model from the latest run, optionally filtered by ``run_name``."""
    runs = read_history(spark, get_history_path(model_dir))
    if run_name:
        runs = runs.where(F.col("run_name") == run_name)
    latest_run = runs.orderBy(F.desc("finished_at")).select("run_id").first()
    if latest_run is None:
        raise LookupError(f"{model_dir} has no run called {run_name}")
    return PipelineModel.load(f"{model_dir}/runs/{latest_run.run_id}/model")


def _get_promotion_log(spark: SparkSession, model_dir: str) -> Ledger:
    columns = {"promoted_at": "timestamp", "run_id": "string"}
    return Ledger(spark, f"{model_dir}/promotions", columns, list(columns))
