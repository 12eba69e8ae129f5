"""Exact, skew-tolerant window computations over series of any length.

``Window.partitionBy(vehicle)`` sends all readings of a vehicle to one task, and a global ordering
sends everything to one task. :class:`OrderedRows` splits oversized series into overlapping slices
(:mod:`tinetrack.operators.slicing`). The overlap keeps ``lag``, ``lead`` and sliding frames exact.
Running aggregates are computed within each slice and combined with the partial aggregates of the
other slices. If no series is oversized, the plan is an ordinary window.

The input is read more than once and must be deterministic.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tinetrack.operators.slicing import (
    EXCLUDED_COLUMN,
    SLICE_COLUMN,
    SliceBoundaries,
    assign_slices,
    choose_slice_boundaries,
    find_skewed_series,
    drop_overlap_rows,
)


@dataclass(frozen=True)
class Ordering:
    """Partition ``key`` (None for one global series) and ``by`` sort columns, ascending, nulls last.

    The ``by`` columns must uniquely identify a row within its series.
    """

    key: str | None
    by: tuple[str, ...]

    @property
    def keys(self) -> list[str]:
        return [self.key] if self.key else []

    def position(self) -> Column:
        """Return a struct sort key that matches this ordering."""
        fields = [
            *self.keys,
            *(f"{name} IS NULL AS {name}_absent, {name}" for name in self.by),
        ]
        return F.expr(f"struct({', '.join(fields)})")


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate from one end of the series up to and including the current row."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    from_end: bool = False

    @classmethod
    def count(cls, condition: Column | None = None) -> RunningAggregate:
        """Build a running count of all rows, or of those matching ``condition``."""
        increment = F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
        return cls.sum(increment)

    @classmethod
    def sum(cls, value: Column) -> RunningAggregate:
        return cls(
            value,
            F.sum,
            lambda partial, carry: F.coalesce(partial + carry, partial, carry),
        )

    @classmethod
    def max(cls, value: Column) -> RunningAggregate:
        return cls(value, F.max, F.greatest)

    @classmethod
    def min_from_end(cls, value: Column) -> RunningAggregate:
        return cls(value, F.min, F.least, from_end=True)


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned so that :attr:`window` is exact and no window partition is oversized.

    >>> series = OrderedRows.of(readings, Ordering("vehicle_id", ("ts_ms", "row_id")), max_offset=1)
    >>> series.with_columns(before=F.lag("speed").over(series.window)).result()
    """

    rows: DataFrame
    ordering: Ordering
    cuts: SliceBoundaries

    @classmethod
    def of(
        cls,
        df: DataFrame,
        ordering: Ordering,
        max_offset: int = 0,
        sized_by: DataFrame | None = None,
    ) -> OrderedRows:
        """Partition ``df`` for expressions that look up to ``max_offset`` rows back or ahead.

        The offsets of chained window expressions add up. ``sized_by`` is an optional DataFrame
        with about as many rows per key that is cheaper to count, such as the lines ``df`` is
        parsed from. When it is given, the skewed series in ``df`` are materialised once to a
        scratch table, from which slice boundaries and partial aggregates are computed.
        """
        skewed_series = find_skewed_series(
            df if sized_by is None else sized_by, ordering.key
        )
        if skewed_series and sized_by is not None:
            df = skewed_series.set_aside(df)
        boundaries = choose_slice_boundaries(
            df, ordering.position(), skewed_series, max_offset
        )
        return cls(df, ordering, boundaries).applied_to(df)

    @property
    def window(self) -> WindowSpec:
        """The window spec for ``lag``, ``lead`` and sliding frames of up to ``max_offset`` rows."""
        return self._window(F.asc_nulls_last)

    def with_columns(self, **columns: Column) -> OrderedRows:
        """Add or replace columns, which may use :attr:`window`."""
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: Column | str) -> OrderedRows:
        """Filter rows. This changes which rows are adjacent, so the slice overlap is dropped."""
        return replace(self, rows=drop_overlap_rows(self.rows).where(condition))

    def renewed(
        self, max_offset: int, by: tuple[str, ...] | None = None
    ) -> OrderedRows:
        """Rebuild the slices with a new ``max_offset`` and, optionally, new sort columns.

        No shuffle is needed when no series is sliced.
        """
        df = drop_overlap_rows(self.rows).drop(SLICE_COLUMN)
        ordering = replace(self.ordering, by=by or self.ordering.by)
        boundaries = choose_slice_boundaries(
            df, ordering.position(), self.cuts.long_series, max_offset
        )
        return OrderedRows(df, ordering, boundaries).applied_to(df)

    def applied_to(self, df: DataFrame) -> OrderedRows:
        """Apply this partitioning to the same rows with different columns, without scanning them."""
        if self.cuts.long_series or not self.ordering.key:
            # Rows already partitioned by key would satisfy the window and stay in one task.
            sliced_df = assign_slices(df, self.ordering.position(), self.cuts)
            df = sliced_df.repartition(*self.ordering.keys, SLICE_COLUMN)
        return replace(self, rows=df)

    def with_running(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add running aggregates. This drops the slice overlap, so compute offset expressions first."""
        values_df = drop_overlap_rows(self.rows).withColumns(
            {c: agg.value for c, agg in aggregates.items()}
        )
        partial_exprs = {}
        for name, agg in aggregates.items():
            window = self._window(
                F.desc_nulls_first if agg.from_end else F.asc_nulls_last
            )
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            partial_exprs[name] = agg.aggregate(name).over(frame)
        df = values_df.withColumns(partial_exprs)
        if self.cuts.long_series:
            df = self._add_other_slices(df, values_df, aggregates)
        return replace(self, rows=df)

    def result(self) -> DataFrame:
        """Return the rows with their added columns, dropping overlap rows and internal columns."""
        return drop_overlap_rows(self.rows).drop(SLICE_COLUMN, EXCLUDED_COLUMN)

    def _window(self, sort_fn: Callable[[str], Column]) -> WindowSpec:
        sort_exprs = [sort_fn(name) for name in self.ordering.by]
        # EXCLUDED_COLUMN never splits a series. It is included because only filters on partition
        # keys can be pushed down through a window.
        slice_cols = [
            name
            for name in (SLICE_COLUMN, EXCLUDED_COLUMN)
            if name in self.rows.columns
        ]
        return Window.partitionBy(*self.ordering.keys, *slice_cols).orderBy(*sort_exprs)

    def _add_other_slices(
        self,
        df: DataFrame,
        values_df: DataFrame,
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        keys = self.ordering.keys
        per_slice_df = (
            self.cuts.long_series.among(values_df)
            .groupBy(*keys, SLICE_COLUMN)
            .agg(*(agg.aggregate(name).alias(name) for name, agg in aggregates.items()))
        )
        carry_exprs = []
        for name, agg in aggregates.items():
            slice_order = F.desc(SLICE_COLUMN) if agg.from_end else F.asc(SLICE_COLUMN)
            window = Window.partitionBy(*keys).orderBy(slice_order)
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            carry_exprs.append(agg.aggregate(name).over(frame).alias(name))
        join_key = F.struct(*keys, SLICE_COLUMN).alias("_place")
        # One row per slice of a skewed series, so MAX_SLICES bounds the window and the broadcast.
        carry_df = F.broadcast(
            per_slice_df.select(join_key, F.struct(*carry_exprs).alias("_carry"))
        )
        combined_exprs = {
            c: agg.combine(F.col(c), F.col(f"_carry.{c}"))
            for c, agg in aggregates.items()
        }
        return (
            df.select("*", join_key)
            .join(carry_df, "_place", "left")
            .withColumns(combined_exprs)
            .drop("_place", "_carry")
        )
