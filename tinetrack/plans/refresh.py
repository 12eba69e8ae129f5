"""Incrementally merge new and late-arriving log lines into the consolidated table.

A new line can change whether the preceding line and the two following lines are retained, and
those may be months old. All usable lines are therefore archived, with an index of the days on
which each log has data. A merge reads and re-evaluates only the days that received new lines and
their neighbours, and rewrites only the daily partitions that have deletions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tinetrack.functions.times import DAY_MS, epoch_day
from tinetrack.operators import duty, logs
from tinetrack.operators.readings import join_manifest
from tinetrack.parallel import run_concurrently
from tinetrack.plans.outputs import resolve_output_path
from tinetrack.schema import READING_SCHEMA
from tinetrack.scratch import materialise
from tinetrack.sources.partitioned import PartitionedTable, Partitioning
from tinetrack.sources.tables import read_table

_CONSOLIDATED_SCHEMA = {
    "line_id": "bigint",
    "category": "string",
    "file_name": "string",
    **READING_SCHEMA,
}
_LOG_DAY_KEYS = ["file_name", "day"]

# Days are clamped to the range 1999-12-31 to 2100-01-01; null timestamps map to the upper bound.
# This preserves each log's sort order and limits it to fewer than 37,000 distinct days.
_FIRST_DAY, _LAST_DAY = 10_956, 47_482


class ConsolidatedLogs:
    """Manages the ``consolidated``, ``archive`` and ``log_days`` tables under one path."""

    def __init__(self, spark: SparkSession, path: str):
        daily = Partitioning.by_day(
            "log_day", _epoch_day_to_date_sql(f"ts_ms div {DAY_MS}"), "file_name"
        )
        monthly = partial(
            Partitioning.by_month, "log_month", _epoch_day_to_date_sql("day")
        )
        archive_schema = {**_CONSOLIDATED_SCHEMA, "day": "int"}
        index_schema = {"file_name": "string", "day": "int"}
        self._spark = spark
        self._kept = PartitionedTable(
            spark, f"{path}/consolidated", _CONSOLIDATED_SCHEMA, daily
        )
        self._archive = PartitionedTable(
            spark, f"{path}/archive", archive_schema, monthly("day")
        )
        self._days = PartitionedTable(
            spark, f"{path}/log_days", index_schema, monthly("file_name")
        )
        run_concurrently(
            spark, self._kept.prepare, self._archive.prepare, self._days.prepare
        )

    def read(self) -> DataFrame:
        """Return the consolidated table, equivalent to a full rebuild from all merged lines."""
        return self._kept.read()

    def merge(self, lines: DataFrame, manifest: DataFrame) -> DataFrame:
        """Merge raw log lines and return the added and removed rows with their ``change_kind``.

        Lines are keyed by ``line_id``, so the merge is idempotent. Rerun an interrupted merge
        to complete it.
        """
        self._kept.prepare()
        incoming = join_manifest(logs.parse_usable_readings(lines), manifest).select(
            *_CONSOLIDATED_SCHEMA, _epoch_day_column()
        )
        incoming = materialise(incoming, "arrivals")
        days = materialise(self._days_around(incoming), "log_days")
        changes = materialise(self._judge(incoming, days), "merge")
        run_concurrently(
            self._spark,
            lambda: self._apply(changes),
            lambda: self._archive.append(
                changes.where("is_new").select("*", _epoch_day_column())
            ),
            lambda: self._days.append(days.where("NOT is_indexed")),
        )
        return changes.where("change_kind IS NOT NULL").drop("is_new")

    def _days_around(self, incoming: DataFrame) -> DataFrame:
        """Return the days to read, flagged ``is_judged`` unless they only provide window context.

        Every indexed day has at least one line, so n days in either direction cover at least n lines.
        """
        incoming_days = materialise(
            incoming.select(*_LOG_DAY_KEYS).distinct(), "touched_days"
        )
        affected_logs = incoming_days.select("file_name").distinct()
        indexed_days = self._days.read().join(affected_logs, "file_name", "left_semi")
        days = (
            incoming_days.selectExpr(*_LOG_DAY_KEYS, "true AS is_touched")
            .union(indexed_days.selectExpr(*_LOG_DAY_KEYS, "false"))
            .groupBy(*_LOG_DAY_KEYS)
            .agg(
                F.expr("bool_or(is_touched) AS is_touched"),
                F.expr("bool_or(NOT is_touched) AS is_indexed"),
            )
        )
        log_window = Window.partitionBy("file_name").orderBy("day")
        flags = {
            "is_judged": F.max("is_touched").over(log_window.rowsBetween(-2, 1)),
            "is_read": F.max("is_touched").over(log_window.rowsBetween(-3, 3)),
        }
        return days.withColumns(flags).where("is_read")

    def _judge(self, incoming: DataFrame, days: DataFrame) -> DataFrame:
        """Return the lines that are not yet archived or whose retention status has changed."""
        change_kind_expr = """CASE WHEN kept AND was_kept IS NULL THEN 'added'
                              WHEN NOT kept AND was_kept THEN 'removed' END AS change_kind"""
        return (
            duty.mark_kept(self._with_neighbours(incoming, days))
            .where("is_judged")
            .selectExpr(*_CONSOLIDATED_SCHEMA, "is_new", change_kind_expr)
            .where("is_new OR change_kind IS NOT NULL")
        )

    def _with_neighbours(self, incoming: DataFrame, days: DataFrame) -> DataFrame:
        """Union the archived lines for ``days`` with the incoming lines not yet archived.

        The retention check takes up to three passes, so the joined result is materialised to
        avoid recomputing the joins.
        """
        dates = days.selectExpr("day", f"bigint(day) * {DAY_MS} AS ts_ms").distinct()
        partition_exprs = (
            self._archive.partitioning.value,
            self._kept.partitioning.value,
        )
        partition_rows = dates.selectExpr("day", *partition_exprs).collect()
        epoch_days, month_partitions, day_partitions = (
            [row[i] for row in partition_rows] for i in range(3)
        )
        archived = self._archive.read(month_partitions)
        consolidated = self._kept.read(day_partitions)
        flagged_incoming = incoming.selectExpr(
            *_CONSOLIDATED_SCHEMA, "true AS is_new", "true AS is_judged"
        )
        if (
            archived.select("line_id").union(consolidated.select("line_id")).first()
            is None
        ):
            return flagged_incoming.selectExpr("*", "boolean(NULL) AS was_kept")

        archived = archived.where(F.col("day").isin(epoch_days)).join(
            days, _LOG_DAY_KEYS
        )
        consolidated = consolidated.select("*", _epoch_day_column()).join(
            days, _LOG_DAY_KEYS
        )
        archived_id_expr = (
            "max(if(is_new, NULL, line_id)) OVER (PARTITION BY line_id) AS archived_id"
        )
        readings = (
            archived.selectExpr(*_CONSOLIDATED_SCHEMA, "false AS is_new", "is_judged")
            .union(flagged_incoming)
            .selectExpr("*", archived_id_expr)
            .where("NOT is_new OR archived_id IS NULL")
            .drop("archived_id")
            .join(
                consolidated.selectExpr("line_id", "true AS was_kept"),
                "line_id",
                "left",
            )
        )
        return materialise(readings, "readings")

    def _apply(self, changes: DataFrame) -> None:
        # Materialise the deletions so Spark can tell when they are small enough to broadcast.
        deletions = changes.where("change_kind = 'removed'").select("line_id", "ts_ms")
        self._kept.delete(materialise(deletions, "removed"), ["line_id"])
        self._kept.append(changes.where("change_kind = 'added'"))


def refresh_consolidated_logs(
    spark: SparkSession, data_dir: str, since: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate lines collected before ``since``, merge the rest and return the changed rows."""
    lines = read_table(spark, data_dir, "log_lines")
    manifest = read_table(spark, data_dir, "fleet_manifest")
    is_recent = F.col("collected_at") >= F.lit(since).cast("timestamp_ntz")
    table = ConsolidatedLogs(
        spark, resolve_output_path(spark, output_dir, "consolidated_logs")
    )
    table.merge(lines.where(~is_recent), manifest)
    changes = table.merge(lines.where(is_recent), manifest)
    return changes.select(
        "line_id", "category", "file_name", "ts_ms", "on_duty", "change_kind"
    )


def _epoch_day_column() -> Column:
    day = F.coalesce(epoch_day("ts_ms"), F.lit(_LAST_DAY))
    return (
        F.least(F.greatest(day, F.lit(_FIRST_DAY)), F.lit(_LAST_DAY))
        .cast("int")
        .alias("day")
    )


def _epoch_day_to_date_sql(day_expr: str) -> str:
    return f"date_from_unix_date(int(least(greatest({day_expr}, {_FIRST_DAY}), {_LAST_DAY})))"
