"""Helpers for resolving output paths, writing job outputs and logging their metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tinetrack import folders
from tinetrack.scratch import new_scratch_path, save

log = logging.getLogger(__name__)


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for output ``name``, or a new scratch path if ``output_dir`` is not set."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


def require_unused_output_path(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return the path for a write-once output, such as a model; raise if it already exists."""
    path = resolve_output_path(spark, output_dir, name)
    if folders.exists(spark, path):
        raise FileExistsError(f"{path} exists already; name another output folder")
    return path


def write_output(
    df: DataFrame, output_dir: str | None, name: str, **metric_exprs: str
) -> DataFrame:
    """Overwrite table ``name``, log the SQL aggregates in ``metric_exprs`` and return the table."""
    path = resolve_output_path(df.sparkSession, output_dir, name)
    output_df = save(df, path)
    log.info("wrote %s", path)
    if metric_exprs:
        metrics = output_df.agg(
            *(F.expr(sql).alias(alias) for alias, sql in metric_exprs.items())
        )
        log.info("%s: %s", name, metrics.first().asDict())
    return output_df
