"""Predicate pushdown barrier that avoids re-evaluating expensive expressions."""

from pyspark.sql import DataFrame


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so downstream filters reuse the computed ``columns``.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse the same text once per reference. Filters on a generator's output are not pushed down,
    and a generator that emits exactly one row leaves the data unchanged.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    barrier_df = df.selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(columns)})))"
    )
    return barrier_df.selectExpr(*df.columns)
