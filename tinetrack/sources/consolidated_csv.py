"""Read and write the semicolon-delimited, time-ordered CSV used to export training readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tinetrack import folders
from tinetrack.functions.parsing import parse_as
from tinetrack.operators.ordered import OrderedRows, Ordering, RunningAggregate
from tinetrack.schema import CONSOLIDATED_HEADER, READING_SCHEMA, to_ddl
from tinetrack.scratch import materialise

_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_COLUMN_TO_HEADER = dict(zip(READING_SCHEMA, CONSOLIDATED_HEADER))


def write_consolidated(readings: DataFrame, path: str, order: Sequence[str]) -> None:
    """Overwrite the part files at ``path`` with readings globally sorted by ``order``.

    Reading the files in name order preserves the sort. If the path contains anything else,
    raise an error without modifying it.
    """
    folders.check_replaceable(readings.sparkSession, path)
    ordered = readings.orderBy(*map(F.asc_nulls_last, order))
    renamed = ordered.selectExpr(
        *(f"{name} AS {header}" for name, header in _COLUMN_TO_HEADER.items())
    )
    renamed.write.mode("overwrite").options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_consolidated(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Read a file or a folder of part files, assigning a 1-based ``row_id`` in file order.

    A header mismatch raises an error; missing and unparseable values become null. ``multi_line``
    allows line breaks inside quoted identifiers, but limits parallelism to one task per file.
    """
    reader = spark.read.schema(to_ddl(dict.fromkeys(CONSOLIDATED_HEADER, "string")))
    reader = reader.options(**_CSV_OPTIONS, enforceSchema=False)
    if multi_line:
        reader = reader.options(multiLine=True, lineSep="\n")
    rows_with_position = reader.csv(path).selectExpr(
        "_metadata.file_name AS part",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        *(
            f"{parse_as(header, READING_SCHEMA[name])} AS {name}"
            for name, header in _COLUMN_TO_HEADER.items()
        ),
    )
    return _number_lines(materialise(rows_with_position, "consolidated"))


def _number_lines(rows_with_position: DataFrame) -> DataFrame:
    """Assign a sequential ``row_id`` across all file blocks.

    ``line`` values are consecutive within a block, so one offset per block is enough.
    """
    blocks = rows_with_position.groupBy("part", "block").agg(
        F.count("*").alias("lines"), F.max("line").alias("last_line")
    )
    # Spark zero-pads part numbers to only five digits, so sort them numerically first.
    blocks = blocks.withColumn(
        "part_no", F.expr("try_cast(regexp_extract(part, '^part-([0-9]+)') AS BIGINT)")
    )
    ordered_blocks = OrderedRows.of(
        blocks, Ordering(None, ("part_no", "part", "block"))
    )
    cumulative_counts = ordered_blocks.with_running(
        lines_so_far=RunningAggregate.sum(F.col("lines"))
    ).result()
    offsets = cumulative_counts.selectExpr(
        "part", "block", "lines_so_far - last_line AS shift"
    )
    rows_with_offset = rows_with_position.join(
        materialise(offsets, "blocks"), ["part", "block"]
    )
    return rows_with_offset.selectExpr("line + shift AS row_id", *READING_SCHEMA)
