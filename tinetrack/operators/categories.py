"""Mode imputation and one-hot encoding of categorical features.

Vehicle ID cardinality grows with the fleet, so a vocabulary is stored as a table and applied with
a join. Spark broadcasts it only if its size on disk allows, and otherwise splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tinetrack.functions.vectors import sparse_vector
from tinetrack.operators.ordered import OrderedRows, Ordering, RunningAggregate
from tinetrack.scratch import materialise


def get_values_by_frequency(df: DataFrame, column: str) -> list[str]:
    """Collect distinct values by descending frequency, for models that need the full vocabulary."""
    counts = _count_values(df, column).toArrow()
    return counts.sort_by([("count", "descending"), ("value", "ascending")])[
        "value"
    ].to_pylist()


def compute_mode(df: DataFrame, column: str) -> str | None:
    """Return the most frequent value, if any, breaking ties in ascending code point order."""
    mode_row = _count_values(df, column).orderBy(F.desc("count"), "value").first()
    return mode_row and mode_row.value


def fill_nulls(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Replace nulls in ``column`` with ``value``."""
    return df.withColumn(column, F.coalesce(column, F.lit(value)))


def fit_vocabulary(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct ``value``, its ``count`` and its 0-based ``slot`` in code point order."""
    counts_df = materialise(_count_values(df, column), "vocabulary")
    series = OrderedRows.of(counts_df, Ordering(None, ("value",)))
    numbered_df = series.with_running(number=RunningAggregate.count()).result()
    return numbered_df.selectExpr("value", "count", "int(number - 1) AS slot")


def add_category_index(
    df: DataFrame, column: str, vocabulary: DataFrame, index_col: str
) -> DataFrame:
    """Add each value's vocabulary index as ``index_col``, or null for unseen values."""
    lookup_df = vocabulary.selectExpr(f"value AS {column}", f"slot AS {index_col}")
    return df.join(lookup_df, column, "left")


def one_hot_encode(df: DataFrame, column: str, vocabulary: DataFrame) -> DataFrame:
    """Add ``indicator``, a one-hot vector in storage format; all zeros for unseen values."""
    indicator = sparse_vector(
        vocabulary.count(),
        F.expr("if(slot IS NULL, array(), array(slot))"),
        F.expr("if(slot IS NULL, array(), array(1D))"),
    )
    indexed_df = add_category_index(df, column, vocabulary, "slot")
    return indexed_df.withColumn("indicator", indicator).drop("slot")


def _count_values(df: DataFrame, column: str) -> DataFrame:
    values_df = df.selectExpr(f"{column} AS value").where("value IS NOT NULL")
    return values_df.groupBy("value").count()
