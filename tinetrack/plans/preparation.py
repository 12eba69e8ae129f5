"""Jobs for the individual model preprocessing steps.

Statistics are fitted on the training readings only and applied to both training and stored
readings. ``origin`` and ``source_id`` identify the source reading of each row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tinetrack.functions.parsing import MISSING_TEXT
from tinetrack.model.inputs import InputEncoder
from tinetrack.model.settings import FEATURES, INTERVAL_FEATURES, SCALED_FEATURES
from tinetrack.operators import categories, scaling
from tinetrack.operators.features import cap_and_add_time, build_training_features
from tinetrack.operators.labels import IS_LABELLED
from tinetrack.operators.readings import convert_stored_readings
from tinetrack.operators.split import split_by_label
from tinetrack.parallel import run_concurrently
from tinetrack.plans.outputs import resolve_output_path, write_output
from tinetrack.schema import MEASUREMENT_COLUMNS, READING_SCHEMA
from tinetrack.scratch import materialise
from tinetrack.sources.tables import read_table

_KEY_COLUMNS = ("origin", "source_id")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled readings 80/20 into train and test sets, stratified by label."""
    split = split_by_label(
        read_table(spark, data_dir, "forklift_readings").where(IS_LABELLED)
    )
    test_count_expr = f"bigint(if(loaded = 1, {split.label_test_rows[1]}, {split.label_test_rows[0]}))"
    return split.rows.selectExpr(
        "row_id", "loaded", f"{test_count_expr} AS label_test_rows", "split"
    )


def impute_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing vehicle IDs with the training mode and measurements with the training means."""
    training, combined = _read_training_and_combined(spark, data_dir)
    vehicle_id_mode, means = run_concurrently(
        spark,
        lambda: categories.compute_mode(training, "vehicle_id"),
        lambda: scaling.fit_scalings(training, by_deviation=MEASUREMENT_COLUMNS),
    )
    imputed = scaling.fill_missing(
        categories.fill_nulls(combined, "vehicle_id", vehicle_id_mode), means
    )
    return imputed.select(*_KEY_COLUMNS, "vehicle_id", *MEASUREMENT_COLUMNS)


def one_hot_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one-hot encoded vehicle IDs and return each vector's size and active index."""
    training, combined = _read_training_and_combined(spark, data_dir)
    vehicle_id_mode, vocabulary = run_concurrently(
        spark,
        lambda: categories.compute_mode(training, "vehicle_id"),
        lambda: categories.fit_vocabulary(training, "vehicle_id"),
    )
    vocabulary = write_output(vocabulary, output_dir, "vehicle_vocabulary")
    imputed = categories.fill_nulls(combined, "vehicle_id", vehicle_id_mode)
    encoded = categories.one_hot_encode(imputed, "vehicle_id", vocabulary).select(
        *_KEY_COLUMNS, "indicator"
    )
    vector = F.col("indicator")
    return write_output(encoded, output_dir, "indicators").select(
        *_KEY_COLUMNS,
        vector["size"].alias("width"),
        F.get(vector["indices"], 0).alias("slot"),
    )


def robust_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale position and time of day using the training median and interquartile range."""
    training, combined = map(
        cap_and_add_time, _read_training_and_combined(spark, data_dir)
    )
    scalings = scaling.fit_scalings(training, robust=INTERVAL_FEATURES)
    return scaling.scale(combined, scalings).select(*_KEY_COLUMNS, *INTERVAL_FEATURES)


def variance_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide capped speed, capped height and weekday by their training standard deviation."""
    feature_cols = ("speed", "height", "weekday")
    training, combined = map(
        cap_and_add_time, _read_training_and_combined(spark, data_dir)
    )
    scalings = scaling.fit_scalings(training, by_deviation=feature_cols)
    return scaling.scale(combined, scalings).select(*_KEY_COLUMNS, *feature_cols)


def approx_robust_scale_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for robust scaling when exact ones are too expensive."""
    training = cap_and_add_time(read_table(spark, data_dir, "forklift_readings"))
    return scaling.estimate_quartiles(training, INTERVAL_FEATURES)


def assemble_model_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the input encoder, write the feature vectors and return their components."""
    training = build_training_features(read_table(spark, data_dir, "forklift_readings"))
    features_df = materialise(
        training.where(IS_LABELLED).select("row_id", "loaded", *FEATURES), "features"
    )
    encoder = InputEncoder.fit(
        features_df, resolve_output_path(spark, output_dir, "encoder")
    )
    encoded = encoder.transform(features_df).select(
        "row_id",
        "loaded",
        F.col("inputs.size").alias("width"),
        F.col("vehicle_id_slot").alias("vehicle_slot"),
        "direction_slot",
        *SCALED_FEATURES,
        "inputs",
    )
    return write_output(encoded, output_dir, "model_inputs").drop("inputs")


def _read_training_and_combined(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    training = read_table(spark, data_dir, "forklift_readings")
    stored = convert_stored_readings(
        read_table(spark, data_dir, "stored_readings")
    ).withColumn("vehicle_id", F.expr(f"nullif(vehicle_id, '{MISSING_TEXT}')"))
    tagged = training.selectExpr(
        "'training' AS origin", "row_id AS source_id", *READING_SCHEMA
    )
    return training, tagged.union(
        stored.selectExpr("'store'", "row_id", *READING_SCHEMA)
    )
