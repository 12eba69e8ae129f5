"""Expressions for label smoothing and run detection over an ordered window.

A run is a maximal sequence of consecutive equal labels. Each null is its own run of length one.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Minimum number of consecutive readings for a load state to be considered valid.
MIN_RUN_LENGTH = 3


def is_isolated(label_col: str, value: int, window: WindowSpec) -> Column:
    """Return true where the label is ``value`` (0 or 1) and both neighbours are the opposite."""
    return (
        F.col(label_col).eqNullSafe(value)
        & F.lag(label_col).over(window).eqNullSafe(1 - value)
        & F.lead(label_col).over(window).eqNullSafe(1 - value)
    )


def gap_filled(label_col: str, window: WindowSpec) -> Column:
    """Return the label, replacing a 0 between two 1s with 1."""
    return F.when(is_isolated(label_col, 0, window), 1).otherwise(F.col(label_col))


def despiked(label_col: str, window: WindowSpec) -> Column:
    """Return the label, replacing a 1 between two 0s with 0."""
    return F.when(is_isolated(label_col, 1, window), 0).otherwise(F.col(label_col))


def is_run_start(label_col: str, window: WindowSpec, min_length: int = 1) -> Column:
    """Return true for the first row of each run of at least ``min_length`` rows."""
    lead_matches = [
        _has_same_label(label_col, window, offset) for offset in range(1, min_length)
    ]
    return reduce(and_, lead_matches, ~_has_same_label(label_col, window, -1))


def is_in_long_run(
    label_col: str, window: WindowSpec, min_length: int = MIN_RUN_LENGTH
) -> Column:
    """Return true for rows in a run of at least ``min_length`` rows.

    Checks whether any frame of ``min_length`` rows containing the row has a constant label. This
    needs only ``min_length - 1`` neighbours on either side, regardless of the actual run length.
    """
    matches = {
        n: _has_same_label(label_col, window, n)
        for n in range(1 - min_length, min_length)
        if n
    }
    frame_conditions = [
        reduce(
            and_,
            (matches[n] for n in range(start, start + min_length) if n),
            F.lit(True),
        )
        for start in range(1 - min_length, 1)
    ]
    return reduce(or_, frame_conditions)


def _has_same_label(label_col: str, window: WindowSpec, offset: int) -> Column:
    return F.coalesce(
        F.lead(label_col, offset).over(window) == F.col(label_col), F.lit(False)
    )
