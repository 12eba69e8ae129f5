"""Skew handling: split sorted series that are too large for one task into overlapping slices.

1. A count per key identifies the skewed series.
2. A sample of those gives evenly spaced split points. These compare on a row's full *position*,
   its key and sort columns, so even many rows with equal or null timestamps can be split.
3. Rows between a split point and the ``context_rows``-th sampled row on either side go to both
   slices. Sampled rows are actual rows, so each slice is guaranteed ``context_rows`` neighbours
   at both ends.

The sample only affects partitioning; no result depends on it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tinetrack.parallel import get_parallelism
from tinetrack.scratch import materialise

# Series up to this many rows are never split: finding boundaries would cost more than it saves.
MIN_SLICE_ROWS_SETTING = "spark.tinetrack.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

# Bounds the number of skewed keys, sampled rows and boundaries, regardless of input size.
MAX_SLICES = 16_384

SLICE_COLUMN = "_slice"
EXCLUDED_COLUMN = "_set_aside"

_HOME_SLICE_COLUMN = "_home_slice"
_SLICES_PER_PARTITION = 4

# Sampled rows per slice and context row. About 2 in 32 rows of a sliced series are duplicated.
_SAMPLES_PER_SLICE = 32

# Preserve microsecond timestamp precision in a JSON round trip.
_LOSSLESS_JSON_OPTIONS = """map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX',
                     'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"""


@dataclass(frozen=True)
class SkewedSeries:
    """A predicate matching the rows of skewed series, and the target slice size."""

    predicate: Column
    slice_rows: int

    def set_aside(self, df: DataFrame) -> DataFrame:
        """Return all rows, with skewed series materialised and flagged in :data:`EXCLUDED_COLUMN`.

        The flag is a literal on each side of the union, so filtering on it avoids a source rescan.
        """
        non_skewed_df = df.where(~self.predicate.eqNullSafe(True)).withColumn(
            EXCLUDED_COLUMN, F.lit(False)
        )
        skewed_df = materialise(df.where(self.predicate), "long_series")
        return non_skewed_df.union(skewed_df.withColumn(EXCLUDED_COLUMN, F.lit(True)))

    def among(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows of the skewed series."""
        return df.where(
            EXCLUDED_COLUMN if EXCLUDED_COLUMN in df.columns else self.predicate
        )


@dataclass(frozen=True)
class SliceBoundaries:
    """Ascending positions as JSON, three per split: overlap start, split point and overlap end."""

    long_series: SkewedSeries | None = None
    marks: Sequence[str] = ()
    overlapping: bool = False


def find_skewed_series(df: DataFrame, key: str | None) -> SkewedSeries | None:
    """Find series that would cause straggler tasks. Without a ``key``, all rows are one series."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    max_slices = min(MAX_SLICES, _SLICES_PER_PARTITION * get_parallelism(spark))
    if key is None:
        row_count = df.count()
        slice_rows = max(min_rows, row_count // max_slices)
        return SkewedSeries(F.lit(True), slice_rows) if row_count > slice_rows else None

    # Any series beyond the take() limit is at most half the resulting slice size.
    key_counts = df.groupBy(key).count().where(f"count > {min_rows}")
    largest = key_counts.orderBy(F.desc("count")).take(2 * max_slices)
    slice_rows = max(min_rows, sum(size for _, size in largest) // max_slices)
    skewed_keys = [value for value, size in largest if size > slice_rows]
    if not skewed_keys:
        return None
    predicate = F.col(key).isin(skewed_keys)
    if None in skewed_keys:
        predicate |= F.col(key).isNull()
    return SkewedSeries(predicate, slice_rows)


def choose_slice_boundaries(
    df: DataFrame,
    position: Column,
    skewed_series: SkewedSeries | None,
    context_rows: int,
) -> SliceBoundaries:
    """Sample the skewed series and place a split point about every ``slice_rows`` rows."""
    if skewed_series is None:
        return SliceBoundaries()
    margin = max(context_rows, 1)
    stride = max(
        2 * margin + 1, min(_SAMPLES_PER_SLICE * margin, skewed_series.slice_rows)
    )
    positions_df = skewed_series.among(df).select(position.alias("position"))
    # The sample has about ``stride`` rows per slice, so it fits in one task.
    sample_df = positions_df.sample(min(1.0, stride / skewed_series.slice_rows), seed=0)
    is_boundary = (
        f"i >= {stride - margin} AND i % {stride} IN ({stride - margin}, 0, {margin})"
    )
    boundaries_sql = (
        f"filter(sort_array(collect_list(position)), (p, i) -> {is_boundary})"
    )
    boundaries_json = sample_df.selectExpr(
        f"transform({boundaries_sql}, p -> to_json(p, {_LOSSLESS_JSON_OPTIONS}))"
    ).first()[0]
    return SliceBoundaries(skewed_series, boundaries_json, overlapping=context_rows > 0)


def assign_slices(
    df: DataFrame, position: Column, boundaries: SliceBoundaries
) -> DataFrame:
    """Add :data:`SLICE_COLUMN`, duplicating overlap rows into the adjacent slice."""
    if boundaries.long_series:
        position = F.when(boundaries.long_series.predicate, position)
    indexed_df = _add_boundary_index(
        df.withColumn("_position", position), boundaries.marks
    )
    home_slice_sql = "int((_passed + 1) div 3)"
    if not boundaries.overlapping:
        return indexed_df.selectExpr(*df.columns, f"{home_slice_sql} AS {SLICE_COLUMN}")
    slices_sql = "explode(sequence(int(_passed div 3), int((_passed + 2) div 3)))"
    return indexed_df.selectExpr(
        *df.columns,
        f"{home_slice_sql} AS {_HOME_SLICE_COLUMN}",
        f"{slices_sql} AS {SLICE_COLUMN}",
    )


def drop_overlap_rows(df: DataFrame) -> DataFrame:
    """Drop any remaining duplicates added by :func:`assign_slices`."""
    return (
        df.where(f"{SLICE_COLUMN} = {_HOME_SLICE_COLUMN}").drop(_HOME_SLICE_COLUMN)
        if _HOME_SLICE_COLUMN in df.columns
        else df
    )


def _add_boundary_index(df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add ``_passed``, the number of boundaries at or before ``_position``; 0 for a null position.

    The binary search is unrolled into one projection per level so that it uses code generation.
    Each level's pivots enter the plan as JSON and are constant-folded into an array literal.
    """
    array_type = ArrayType(df.schema["_position"].dataType).simpleString()
    df = df.withColumn("_passed", F.lit(0))
    for level in reversed(range(max(len(boundaries).bit_length(), 1))):
        step = 1 << level
        pivots_json = F.lit(f"[{','.join(boundaries[step - 1 :: 2 * step])}]")
        pivots = F.call_function(
            "from_json", pivots_json, F.lit(array_type), F.expr(_LOSSLESS_JSON_OPTIONS)
        )
        at_or_after_pivot = F.get(pivots, "_passed") <= F.col("_position")
        df = df.withColumn(
            "_passed", F.expr("2 * _passed") + F.when(at_or_after_pivot, 1).otherwise(0)
        )
    return df
