"""Jobs that build feature tables, and reports on sensors and features."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tinetrack.functions.times import epoch_day
from tinetrack.model.settings import CATEGORICAL_FEATURES, SCALED_FEATURES
from tinetrack.operators import features, profiles
from tinetrack.operators.drift import compute_drift
from tinetrack.operators.labels import IS_LABELLED
from tinetrack.operators.readings import STORE_ORDER, convert_stored_readings
from tinetrack.plans.outputs import write_output
from tinetrack.sources.tables import read_table

log = logging.getLogger(__name__)


def write_features(
    readings: DataFrame, output_dir: str | None = None, *, across_vehicles: bool = False
) -> DataFrame:
    """Write the training feature table and log the input and output row counts.

    ``readings`` may come from a table or from
    :func:`tinetrack.sources.consolidated_csv.read_consolidated`.
    """
    features_df = features.build_training_features(
        readings, across_vehicles=across_vehicles
    )
    output_df = write_output(features_df, output_dir, "features")
    log.info(
        "label cleaning kept %d of %d readings", output_df.count(), readings.count()
    )
    return output_df


def build_load_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table, with label repair and rolling means computed across vehicles."""
    readings = read_table(spark, data_dir, "forklift_readings")
    return write_features(readings, output_dir, across_vehicles=True)


def vehicle_load_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table, with every step partitioned by vehicle."""
    return write_features(read_table(spark, data_dir, "forklift_readings"), output_dir)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the model's motion and time features for every stored reading."""
    stored = convert_stored_readings(read_table(spark, data_dir, "stored_readings"))
    return features.build_unlabelled_features(stored, STORE_ORDER).selectExpr(
        "row_id AS reading_id",
        "vehicle_id AS ffid",
        "height",
        "speed",
        *features.MOTION_FEATURES,
        *features.TIME_FEATURES,
    )


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric feature, grouped by label."""
    features_df = features.build_training_features(
        read_table(spark, data_dir, "forklift_readings")
    )
    return profiles.profile_by_label(features_df.where(IS_LABELLED), SCALED_FEATURES)


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training data and each month's stored readings."""
    training = features.build_training_features(
        read_table(spark, data_dir, "forklift_readings")
    )
    stored = convert_stored_readings(read_table(spark, data_dir, "stored_readings"))
    date = F.date_from_unix_date(epoch_day("ts_ms").cast("int")).cast("string")
    stored_features = features.build_unlabelled_features(stored, STORE_ORDER)
    monthly = stored_features.withColumn("period", F.substring_index(date, "-", 2))
    return compute_drift(
        training.where(IS_LABELLED), monthly, CATEGORICAL_FEATURES, SCALED_FEATURES
    )


def sensor_clip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per vehicle how often height and speed exceed their caps."""
    return profiles.build_clip_report(read_table(spark, data_dir, "forklift_readings"))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate height and speed quantiles per vehicle, for reviewing the caps."""
    return profiles.estimate_sensor_quantiles(
        read_table(spark, data_dir, "forklift_readings")
    )
