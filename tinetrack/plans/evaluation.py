"""Baselines for model evaluation, computed on the labelled training readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tinetrack.operators import metrics
from tinetrack.operators.labels import IS_LABELLED
from tinetrack.sources.records import from_records
from tinetrack.sources.tables import read_table

# The baseline predicts "loaded" when the fork height exceeds this threshold (m).
BASELINE_HEIGHT = 2

_SENSORS = ["height", "speed"]


def load_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of load states for the height baseline."""
    return metrics.build_confusion_matrix(
        metrics.count_outcomes(_predict_baseline(spark, data_dir))
    )


def load_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support of the height baseline."""
    return metrics.build_classification_report(
        metrics.count_outcomes(_predict_baseline(spark, data_dir))
    )


def load_metrics_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the height baseline for the fleet and for each vehicle."""
    return metrics.compute_metrics_by_vehicle(_predict_baseline(spark, data_dir))


def sensor_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of height and speed as individual predictors of load state."""
    labelled = read_table(spark, data_dir, "forklift_readings").where(IS_LABELLED)
    scores = labelled.unpivot("loaded", _SENSORS, "sensor", "score").where(
        "score IS NOT NULL"
    )
    sensors = from_records(spark, zip(_SENSORS), {"sensor": "string"})
    auc_by_sensor = sensors.join(
        metrics.compute_roc_auc(scores, "sensor"), "sensor", "left"
    )
    return auc_by_sensor.fillna(0, ["positives", "negatives"])


def _predict_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = read_table(spark, data_dir, "forklift_readings").where(IS_LABELLED)
    return labelled.withColumn(
        "prediction", F.expr(f"if(height > {BASELINE_HEIGHT}, 1, 0)")
    )
