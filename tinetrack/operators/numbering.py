"""Global row numbering using a single range-partitioned sort."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tinetrack.scratch import materialise

# monotonically_increasing_id() stores the row index in this many low bits, below the partition ID.
_ROW_BITS = 33


def add_row_numbers(df: DataFrame, sort_cols: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a 1-based ``number`` ordered by ``sort_cols`` and return the result with its row count.

    The rows are sorted once into a scratch table, so the result is cheap to read again. Only the
    partition sizes are collected to the driver.
    """
    sorted_df = df.orderBy(*sort_cols).withColumn(
        "number", F.monotonically_increasing_id()
    )
    scratch_df = materialise(sorted_df, "numbered")
    partition_id = F.shiftright("number", _ROW_BITS).cast("int")
    partition_sizes = dict(scratch_df.groupBy(partition_id).count().collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    *offsets, row_count = accumulate(
        (partition_sizes.get(i, 0) for i in partition_ids), initial=0
    )
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[partition_id]
    return (
        scratch_df.withColumn(
            "number", offset + F.col("number") % (1 << _ROW_BITS) + 1
        ),
        row_count,
    )
