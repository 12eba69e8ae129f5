"""Array column expressions that have no built-in Spark equivalent."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` function.

    Each pass doubles the stride (Hillis-Steele scan). This is O(n log n), whereas appending to
    an array inside ``aggregate`` would be O(n^2).
    """

    def scan_step(acc: Column, pass_idx: Column) -> Column:
        stride = F.pow(2, pass_idx).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def get_pass_indices(array: Column) -> Column:
        return F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)).cast("int"))

    return let(
        values, lambda array: F.aggregate(get_pass_indices(array), array, scan_step)
    )


def array_literal(values: list, sql_type: str) -> Column:
    """Encode a large list as one literal; ``F.lit`` would build an expression per element."""
    return F.from_json(F.lit(json.dumps(values)), sql_type)
