"""Training run history, stored as an append-only Parquet table with one row per run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tinetrack.schema import to_ddl
from tinetrack.sources.records import from_records

RUN_SUMMARY_SCHEMA = {
    "experiment": "string",
    "run_name": "string",
    "run_id": "string",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "feature_count": "int",
    "learning_rate": "double",
    "row_sampling": "double",
    "feature_sampling": "double",
    "positive_weight": "double",
    "trees": "int",
    "max_depth": "int",
    "categorical_features": "string",
    "interval_features": "string",
    "numeric_features": "string",
    "precision_1": "double",
    "recall_1": "double",
    "f1_1": "double",
    "f1": "double",
}

RUN_RECORD_SCHEMA = {
    **RUN_SUMMARY_SCHEMA,
    "accuracy": "double",
    "auc": "double",
    "test_positives": "bigint",
    "true_pos": "bigint",
    "false_pos": "bigint",
    "min_leaf_weight": "int",
    "max_bins": "int",
    "max_fit_rows": "bigint",
    "fit_rows_per_task": "bigint",
    "slots_per_task": "bigint",
    "seed": "bigint",
    "model_path": "string",
    "finished_at": "timestamp",
}


def append_run(spark: SparkSession, path: str, record: Mapping[str, object]) -> None:
    """Append one run, selecting the :data:`RUN_RECORD_SCHEMA` columns from ``record``."""
    row = [record[name] for name in RUN_RECORD_SCHEMA]
    from_records(spark, [row], RUN_RECORD_SCHEMA).write.mode("append").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all runs recorded at ``path``."""
    return spark.read.schema(to_ddl(RUN_RECORD_SCHEMA)).parquet(path)
