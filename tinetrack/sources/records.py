"""Create small DataFrames from in-memory records."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tinetrack.schema import to_ddl


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame via Arrow, so that reading it does not start Python workers."""
    column_values = list(zip(*records)) or [()] * len(schema)
    table = pa.table([list(column) for column in column_values], names=list(schema))
    return spark.createDataFrame(table, to_ddl(schema))
