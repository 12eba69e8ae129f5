"""SparkSession setup for the CLI and tests. The jobs themselves run in any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A micro-batch overflows the default codegen cache, forcing every class to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site adds milliseconds to every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Set the master and resources through ``spark-submit``."""
    builder = SparkSession.builder.appName("tinetrack")
    return builder.config(
        map={**_DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    ).getOrCreate()
