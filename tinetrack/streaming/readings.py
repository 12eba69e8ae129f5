"""Features and predictions for a stream of stored readings that arrive in ``reading_id`` order.

A reading is late if its vehicle has already sent one with a later timestamp. Late readings get no
features and are excluded from lookback windows, so existing output never needs updating.

The only state needed per vehicle is its last two on-time readings. They are persisted in a table
between batches, which lets each micro-batch use the same distributed operators as the batch
jobs; a stateful function would pass each vehicle's readings through a single task.
"""

from abc import abstractmethod

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tinetrack.model import classifier
from tinetrack.operators.features import (
    MOTION_LOOKBACK_ROWS,
    add_motion_features,
    cap_and_add_time,
)
from tinetrack.operators.ordered import OrderedRows, Ordering, RunningAggregate
from tinetrack.operators.readings import convert_stored_readings
from tinetrack.parallel import run_concurrently
from tinetrack.plans.models import convert_to_store_schema
from tinetrack.schema import READING_SCHEMA
from tinetrack.scratch import save, materialise
from tinetrack.streaming.batch_log import BatchLog
from tinetrack.streaming.job import StreamJob

_ARRIVAL_ORDERING = Ordering("vehicle_id", ("row_id",))
_OUTPUT_COLUMN_RENAMES = {"row_id": "reading_id", "vehicle_id": "ffid"}

_FEATURES_SCHEMA = {
    "reading_id": "bigint",
    "ffid": "string",
    "is_late": "boolean",
    "direction": "string",
    "angle": "double",
    "height_delta": "double",
    "speed_mean": "double",
    "height_mean": "double",
}
_PREDICTION_SCHEMA = {
    "reading_id": "bigint",
    "ffid": "string",
    "loaded": "boolean",
    "probability": "double",
    "prediction": "int",
}


class _MotionJob(StreamJob):
    """Derives ``is_late`` and the motion features for each batch and passes them to ``emit``."""

    @abstractmethod
    def emit(self, features_df: DataFrame, batch_id: int) -> None:
        """Write the outputs for one batch's readings."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = convert_stored_readings(batch_df)
        readings_df = incoming_df.withColumn("is_new", F.lit(True))
        if batch_id:
            history_df = self.spark.read.schema(incoming_df.schema).parquet(
                self._history(batch_id - 1)
            )
            readings_df = readings_df.union(
                history_df.withColumn("is_new", F.lit(False))
            )
        features_df = materialise(_derive_motion_features(readings_df), "motion")
        recent_df = features_df.where("is_recent").select(*incoming_df.columns)
        run_concurrently(
            self.spark,
            lambda: self.emit(features_df.where("is_new"), batch_id),
            lambda: save(recent_df, self._history(batch_id)),
        )

    def _history(self, batch_id: int) -> str:
        # Alternate between two folders so the previous batch's history is intact on a replay.
        return f"{self.output_dir}/history/{'odd' if batch_id % 2 else 'even'}"


class MotionFeatures(_MotionJob):
    """Appends each reading's direction, heading, height change and trailing means."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._features = BatchLog(spark, f"{output_dir}/features", _FEATURES_SCHEMA)

    def emit(self, features_df: DataFrame, batch_id: int) -> None:
        self._features.append(
            features_df.withColumnsRenamed(_OUTPUT_COLUMN_RENAMES), batch_id
        )

    def read(self) -> DataFrame:
        return self._features.read()


class LiveScoring(_MotionJob):
    """Scores on-time readings with a saved model and writes late readings to a separate table."""

    def __init__(self, spark: SparkSession, model: PipelineModel, output_dir: str):
        super().__init__(spark, output_dir)
        self._model = model
        self._predictions = BatchLog(
            spark, f"{output_dir}/predictions", _PREDICTION_SCHEMA
        )
        self.late = BatchLog(
            spark, f"{output_dir}/late", {"reading_id": "bigint", **READING_SCHEMA}
        )

    def emit(self, features_df: DataFrame, batch_id: int) -> None:
        scored_df = classifier.score(
            self._model, cap_and_add_time(features_df.where("NOT is_late"))
        )
        late_df = features_df.where("is_late").withColumnRenamed("row_id", "reading_id")
        run_concurrently(
            self.spark,
            lambda: self._predictions.append(
                convert_to_store_schema(scored_df), batch_id
            ),
            lambda: self.late.append(late_df, batch_id),
        )

    def read(self) -> DataFrame:
        return self._predictions.read()


def _derive_motion_features(readings_df: DataFrame) -> DataFrame:
    """Add ``is_late``, the motion features and ``is_recent`` (rows retained for the next batch)."""
    ordered_rows = (
        OrderedRows.of(readings_df, _ARRIVAL_ORDERING)
        .with_running(newest_us=RunningAggregate.max(F.col("ts_us")))
        .with_columns(is_late=F.expr("ts_us < newest_us"))
    )
    on_time_rows = ordered_rows.where("NOT is_late").renewed(MOTION_LOOKBACK_ROWS)
    is_recent = (
        F.lead("row_id", MOTION_LOOKBACK_ROWS).over(on_time_rows.window).isNull()
    )
    features_df = add_motion_features(on_time_rows.with_columns(is_recent=is_recent))
    return features_df.unionByName(
        ordered_rows.where("is_late").result(), allowMissingColumns=True
    )
