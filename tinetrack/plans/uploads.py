"""Jobs that deliver uploaded files and report on them. None of them modifies a store."""

from pyspark.sql import DataFrame, SparkSession

from tinetrack.operators import uploads
from tinetrack.plans.ingestion import screen
from tinetrack.plans.outputs import resolve_output_path, write_output
from tinetrack.sources.landing import LandingFolder
from tinetrack.sources.tables import read_table


def deliver_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each archived upload to its own landing file, read it back and report its status."""
    landing = LandingFolder(spark, resolve_output_path(spark, output_dir, "landing"))
    landing.deliver(read_table(spark, data_dir, "uploads"))
    landed_files = landing.deliveries().selectExpr(
        "upload_id",
        "file_name",
        "received_at",
        "landed_path",
        "bigint(length(content)) AS byte_count",
        "sha2(content, 256) AS content_sha256",
        "string(content) AS csv_text",
    )
    return uploads.get_file_statuses(landed_files).drop("data_rows")


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's extension and header, and check that it has data rows."""
    statuses = uploads.get_file_statuses(read_table(spark, data_dir, "uploads"))
    return statuses.select("upload_id", "file_name", "status", "data_rows")


def upload_row_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows of accepted files that fail typed store validation, with the reject reason."""
    typed_rows = uploads.parse_typed_rows(read_table(spark, data_dir, "uploads"))
    return write_output(uploads.select_rejected_rows(typed_rows), output_dir, "rejects")


def upload_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, already stored, duplicate and new rows in each upload."""
    typed_rows = uploads.parse_typed_rows(read_table(spark, data_dir, "uploads"))
    stored = read_table(spark, data_dir, "stored_readings")
    return screen(typed_rows, lambda _: stored).receipts.drop("file_name")


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct readings uploaded per month, to size the store and measure duplication."""
    readings = uploads.parse_valid_readings(read_table(spark, data_dir, "uploads"))
    return uploads.estimate_distinct_counts(readings)
