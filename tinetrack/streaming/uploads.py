"""Jobs on a stream of uploads, such as :meth:`LandingFolder.watch` gives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tinetrack.functions.motion import clip_sensor
from tinetrack.functions.times import hour_start
from tinetrack.operators import uploads
from tinetrack.operators.dedupe import unseen
from tinetrack.parallel import run_concurrently
from tinetrack.plans.ingestion import UPLOAD_ORDER, screen_for
from tinetrack.schema import STORED_READING_SCHEMA
from tinetrack.scratch import materialise
from tinetrack.sources.landing import RECORD_FILES_PER_BATCH, LandingFolder
from tinetrack.sources.partitioned import PartitionedTable, Partitioning
from tinetrack.sources.store import BY_READING_MONTH, FIELDS, ReadingStore
from tinetrack.streaming.batch_log import BatchLog
from tinetrack.streaming.job import StreamJob

_VEHICLE_STATE_SCHEMA = {
    **STORED_READING_SCHEMA,
    "upload_id": "bigint",
    "row_no": "bigint",
}
_HOURLY_ACTIVITY_SCHEMA = {
    "ffid": "string",
    "hour_start": "timestamp_ntz",
    "readings": "bigint",
    "on_duty_readings": "bigint",
    "loaded_readings": "bigint",
    "mean_speed": "double",
}
_UPLOAD_STATS_SCHEMA = {
    "received_date": "date",
    "status": "string",
    "file_count": "bigint",
    "total_bytes": "bigint",
    "data_rows": "bigint",
    "invalid_rows": "bigint",
}


class ContinuousIngest(StreamJob):
    """Stores each reading that arrives in a landing folder exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        store: ReadingStore,
        output_dir: str,
    ):
        super().__init__(spark, output_dir)
        self.landing = LandingFolder(spark, landing_dir)
        self.store = store
        self.receipts = BatchLog(
            spark, f"{output_dir}/receipts", uploads.RECEIPT_SCHEMA
        )
        self.rejects = BatchLog(spark, f"{output_dir}/rejects", uploads.REJECT_SCHEMA)

    def source(self, record_files_per_batch: int = RECORD_FILES_PER_BATCH) -> DataFrame:
        """The stream of the folder's deliveries, with the files that lie loose in it by now."""
        stream = self.landing.watch(record_files_per_batch)
        self.landing.deliver_loose_files()
        return stream

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        screened = screen_for(batch, self.store)
        # Receipts go first: on a replay, the batch's own readings would count as known.
        run_concurrently(
            self.spark,
            lambda: self.receipts.append(screened.receipts, batch_id),
            lambda: self.rejects.append(screened.rejects, batch_id),
        )
        self.store.insert(screened.readings, UPLOAD_ORDER)

    def read(self) -> DataFrame:
        return self.store.read()


class LatestVehicleState(StreamJob):
    """Keeps one row per vehicle: its newest reading, whenever that was uploaded.

    A batch rewrites only the ``buckets`` of its vehicles, so a larger fleet wants more of them.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str, buckets: int = 64):
        super().__init__(spark, output_dir)
        path = f"{output_dir}/vehicles"
        by_vehicle = Partitioning.by_hash("ffid", buckets)
        self._vehicles = PartitionedTable(
            spark, path, _VEHICLE_STATE_SCHEMA, by_vehicle
        ).prepare()

    def transform(self, source: DataFrame) -> DataFrame:
        precedence = ("read_at", *UPLOAD_ORDER)
        values = [name for name in FIELDS if name not in ("ffid", *precedence)]
        newest = F.max(F.struct(*precedence, *values)).alias("newest")
        return (
            uploads.parse_valid_readings(source)
            .groupBy("ffid")
            .agg(newest)
            .select("ffid", "newest.*")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._vehicles.upsert(materialise(batch, "vehicles"), ["ffid"])

    def read(self) -> DataFrame:
        return self._vehicles.read()


class HourlyActivity(StreamJob):
    """Keeps counts of distinct readings per vehicle and hour.

    Hours that a batch touches are counted afresh from the table of distinct readings. Unlike
    adding to the old counts, that is safe to repeat.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        by_day = Partitioning.by_day("read_day", "hour_start", "hour_start")
        self._hours = PartitionedTable(
            spark, f"{output_dir}/hours", _HOURLY_ACTIVITY_SCHEMA, by_day
        )
        self._seen = PartitionedTable(
            spark, f"{output_dir}/seen", STORED_READING_SCHEMA, BY_READING_MONTH
        )
        run_concurrently(spark, self._hours.prepare, self._seen.prepare)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        arrived = materialise(
            uploads.parse_valid_readings(batch).select(*FIELDS), "arrived"
        )
        key = ["ffid", "hour_start"]
        hour = hour_start("read_at").alias("hour_start")
        touched = arrived.select("ffid", hour)
        both_ends = (
            "explode(array(hour_start, hour_start + INTERVAL '3599.999999' SECOND))"
        )
        earlier = self._seen.read_around(touched.selectExpr(f"{both_ends} AS read_at"))
        new = materialise(unseen(arrived, earlier, FIELDS), "new")

        readings = earlier.unionByName(new).select("*", hour)
        hours = readings.join(touched.distinct(), key, "left_semi").groupBy(*key)
        revised = hours.agg(
            F.count("*").alias("readings"),
            F.count_if("onduty").alias("on_duty_readings"),
            F.count_if("loaded").alias("loaded_readings"),
            F.avg(clip_sensor("speed")).alias("mean_speed"),
        )
        run_concurrently(
            self.spark,
            lambda: self._seen.append(new),
            lambda: self._hours.upsert(materialise(revised, "hours"), key),
        )

    def read(self) -> DataFrame:
        return self._hours.read()


class UploadMonitor(StreamJob):
    """Keeps daily counts of files by validation status, and of their invalid rows."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        by_year = Partitioning("received_year", "year(received_date)", "received_date")
        self._days = PartitionedTable(
            spark, f"{output_dir}/arrivals", _UPLOAD_STATS_SCHEMA, by_year
        ).prepare()

    def transform(self, source: DataFrame) -> DataFrame:
        return uploads.summarise_daily_arrivals(source)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._days.upsert(materialise(batch, "arrivals"), ["received_date", "status"])

    def read(self) -> DataFrame:
        return self._days.read()
