"""Label cleaning jobs and reports for the training readings."""

from pyspark.sql import DataFrame, SparkSession

from tinetrack.operators import labels
from tinetrack.parallel import run_concurrently
from tinetrack.plans.outputs import write_output
from tinetrack.sources.tables import read_table

_LABEL_COLUMNS = ("row_id", "vehicle_id", "loaded")


def fill_label_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill single-reading gaps in the load flag and log the number of changed labels."""
    filled = labels.fill_gaps(read_table(spark, data_dir, "forklift_readings"))
    return write_output(
        filled.select(*_LABEL_COLUMNS, "repaired"),
        output_dir,
        "repaired_labels",
        labels_changed="count_if(repaired != loaded)",
    )


def remove_label_spikes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove single-reading spikes in the load flag and log the number of changed labels."""
    despiked = labels.remove_spikes(read_table(spark, data_dir, "forklift_readings"))
    return write_output(
        despiked.select(*_LABEL_COLUMNS, "despiked"),
        output_dir,
        "despiked_labels",
        labels_changed="count_if(despiked != loaded)",
    )


def smooth_labels_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that repeated gap filling and spike removal converge to."""
    readings = read_table(spark, data_dir, "forklift_readings").select(
        *_LABEL_COLUMNS, "ts_ms"
    )
    return labels.smooth_until_stable(readings).select(*_LABEL_COLUMNS, "smoothed")


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and summarise each vehicle's runs of consecutive readings with the same load state."""
    return labels.find_label_runs(read_table(spark, data_dir, "forklift_readings"))


def drop_short_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings in label runs shorter than the minimum run length."""
    return labels.without_short_runs(read_table(spark, data_dir, "forklift_readings"))


def label_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-vehicle counts of labels repaired and rows dropped by label cleaning."""
    return labels.build_cleaning_report(
        read_table(spark, data_dir, "forklift_readings")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and weights before cleaning and after fleet-wide or per-vehicle cleaning."""
    raw = read_table(spark, data_dir, "forklift_readings")
    fleet_cleaned, vehicle_cleaned = run_concurrently(
        spark,
        lambda: labels.repair_and_flag_labels(raw, across_vehicles=True)
        .where("trusted")
        .result(),
        lambda: labels.repair_and_flag_labels(raw).where("trusted").result(),
    )
    return (
        labels.compute_class_balance(raw)
        .selectExpr("'raw' AS stage", "*")
        .union(labels.compute_class_balance(fleet_cleaned).selectExpr("'cleaned'", "*"))
        .union(
            labels.compute_class_balance(vehicle_cleaned).selectExpr(
                "'cleaned_per_vehicle'", "*"
            )
        )
    )
