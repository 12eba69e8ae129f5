"""Conversion between ordinary columns and sparse Spark ML vectors.

Spark SQL cannot cast a struct to a vector, but both have the same Parquet representation, so
vectors are written as structs and read back as vectors. Spark ML's encoders do not scale to a
large fleet because they store a name for every vector slot in the schema.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector's storage struct from arrays of ascending indices and their values."""
    return F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )


def read_vectors(spark: SparkSession, path: str, vector_col: str) -> DataFrame:
    """Read a Parquet table, loading a :func:`sparse_vector` column as Spark ML vectors."""
    schema = spark.read.parquet(path).schema
    fields = [
        StructField(vector_col, VectorUDT()) if f.name == vector_col else f
        for f in schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)
