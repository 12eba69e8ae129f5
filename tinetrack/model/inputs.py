"""Build a table of the model's input vectors, for inspection or for training other models.

The layout matches :mod:`tinetrack.model.classifier`: one-hot vehicle, one-hot direction, then the
scaled features. Here the vocabularies are lookup tables applied with joins. After writing the
result, read it back with :func:`tinetrack.functions.vectors.read_vectors`.
"""

from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tinetrack.functions.vectors import sparse_vector
from tinetrack.model.settings import (
    CATEGORICAL_FEATURES,
    INTERVAL_FEATURES,
    NUMERIC_FEATURES,
    SCALED_FEATURES,
)
from tinetrack.operators.categories import (
    fill_nulls,
    fit_vocabulary,
    add_category_index,
)
from tinetrack.operators.scaling import Scaling, fit_scalings, scale
from tinetrack.parallel import run_concurrently
from tinetrack.schema import to_ddl
from tinetrack.scratch import save
from tinetrack.sources.records import from_records

_SCALING_SCHEMA = {
    "feature": "string",
    "fill": "double",
    "centre": "double",
    "scale": "double",
}
_VOCABULARY_SCHEMA = {"value": "string", "count": "bigint", "slot": "int"}


@dataclass(frozen=True)
class InputEncoder:
    """Encodes feature rows as vectors using fitted vocabularies and scaling statistics."""

    vocabularies: dict[str, DataFrame]
    scalings: dict[str, Scaling]

    @classmethod
    def fit(cls, features: DataFrame, path: str) -> "InputEncoder":
        """Fit the encoder on a materialised feature table and save it under ``path``."""
        spark = features.sparkSession

        def save_scalings() -> None:
            scalings = fit_scalings(features, INTERVAL_FEATURES, NUMERIC_FEATURES)
            records = [(name, *astuple(scaling)) for name, scaling in scalings.items()]
            save(from_records(spark, records, _SCALING_SCHEMA), f"{path}/scalings")

        def save_vocabulary(name: str) -> None:
            save(fit_vocabulary(features, name), f"{path}/{name}")

        vocabulary_jobs = [
            partial(save_vocabulary, name) for name in CATEGORICAL_FEATURES
        ]
        run_concurrently(spark, save_scalings, *vocabulary_jobs)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "InputEncoder":
        """Load an encoder saved by :meth:`fit`."""
        scalings = (
            spark.read.schema(to_ddl(_SCALING_SCHEMA))
            .parquet(f"{path}/scalings")
            .collect()
        )
        reader = spark.read.schema(to_ddl(_VOCABULARY_SCHEMA))
        return cls(
            {name: reader.parquet(f"{path}/{name}") for name in CATEGORICAL_FEATURES},
            {name: Scaling(*statistics) for name, *statistics in scalings},
        )

    def transform(self, features: DataFrame) -> DataFrame:
        """Replace the numeric features with their scaled values and add the ``inputs`` vector.

        ``vehicle_id_slot`` and ``direction_slot`` hold the one-hot indices, and are null for
        categories not seen during fitting.
        """
        encoded, offset = scale(features, self.scalings), 0
        for name, vocabulary in self.vocabularies.items():
            mode = F.expr("min_by(value, struct(-count, value))")
            size, mode = vocabulary.agg(F.count("*"), mode).first()
            shifted_vocabulary = vocabulary.withColumn("slot", F.col("slot") + offset)
            encoded = add_category_index(
                fill_nulls(encoded, name, mode),
                name,
                shifted_vocabulary,
                f"{name}_slot",
            )
            offset += size

        slots = [f"{name}_slot" for name in self.vocabularies]
        indices = [f"if({slot} IS NULL, array(), array({slot}))" for slot in slots]
        values = [f"if({slot} IS NULL, array(), array(1D))" for slot in slots]
        fitted_features = [
            name for name in SCALED_FEATURES if self.scalings[name].fill is not None
        ]
        indices.append(
            f"array({', '.join(str(offset + i) for i in range(len(fitted_features)))})"
        )
        values.append(f"array({', '.join(fitted_features)})")
        vector = sparse_vector(
            offset + len(fitted_features),
            F.expr(" || ".join(indices)),
            F.expr(" || ".join(values)),
        )
        return encoded.withColumn("inputs", vector)
