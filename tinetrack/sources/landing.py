"""The landing folder, which stores each upload as a separate file tracked in a delivery ledger.

``files`` stores uploads by ID, so original file names can be arbitrary and need not be unique.
``deliveries`` is the ledger: a Parquet table with one row per upload, appended once the file is
fully written. Streams read the ledger, so a micro-batch opens only its own files and also detects
empty ones.

A file can also be placed directly in the folder. Such a loose file is treated as an upload with
that file name, and as a new upload whenever it changes. Its name must start with a dot while it
is being written.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tinetrack import folders
from tinetrack.parallel import get_parallelism
from tinetrack.schema import to_ddl
from tinetrack.sources.files import READ_ERRORS, Folder
from tinetrack.sources.ledger import Ledger
from tinetrack.tasks import Batches, map_batches

DELIVERY_SCHEMA = {
    "upload_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "landed_path": "string",
    "byte_count": "bigint",
    "content_sha256": "string",
}

# A micro-batch reads whole ledger files: up to 100 by default, each with up to 1,000 uploads.
RECORD_FILES_PER_BATCH = 100
_UPLOADS_PER_RECORD_FILE = 1_000

_UPLOAD_METADATA_COLUMNS = ("upload_id", "file_name", "received_at")
_IDS_PER_FOLDER = 10_000
_BATCH_BYTES = 8 << 20


class LandingFolder:
    """The landing folder at ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._record = Ledger(
            spark, f"{path}/deliveries", DELIVERY_SCHEMA, ["upload_id"]
        )

    def deliver(self, uploads: DataFrame) -> None:
        """Write rows with the ``uploads`` table schema as files, skipping already delivered IDs."""
        content = F.col("csv_text").cast("binary").alias("content")
        self._land(
            self._record.unrecorded(uploads).select(*_UPLOAD_METADATA_COLUMNS, content)
        )

    def deliver_loose_files(self) -> None:
        """Deliver a copy of each new top-level file to make it visible to streams."""
        if not (untracked_files := self._loose_files()).isEmpty():
            self._land(self._with_content(untracked_files))

    def deliveries(self) -> DataFrame:
        """Return the ledger with each file's current ``content``, which is null if unreadable."""
        return self._with_content(self._record.read())

    def read(self) -> DataFrame:
        """Return all uploads, including undelivered files, with the ``uploads`` table schema."""
        untracked_files = self._loose_files()
        delivered_files = self._record.read().select(untracked_files.columns)
        return _decode_uploads(
            self._with_content(delivered_files.union(untracked_files))
        )

    def watch(self, max_files_per_trigger: int = RECORD_FILES_PER_BATCH) -> DataFrame:
        """Return a streaming DataFrame of existing and newly delivered uploads."""
        folders.make_dirs(self._spark, self._record.path)
        # By default Spark skips files modified more than a week before the newest file.
        options = {"maxFileAge": "36500d", "maxFilesPerTrigger": max_files_per_trigger}
        reader = self._spark.readStream.schema(to_ddl(DELIVERY_SCHEMA)).options(
            **options
        )
        return _decode_uploads(self._with_content(reader.parquet(self._record.path)))

    def _loose_files(self) -> DataFrame:
        entries = Folder.at(self._spark, self._path).entries(self._spark)
        files = entries.where("is_file AND NOT startswith(name, '.')").selectExpr(
            "shiftrightunsigned(xxhash64(name, size, changed_ns), 1) AS upload_id",
            "name AS file_name",
            "timestampadd(MICROSECOND, changed_ns div 1000, TIMESTAMP_NTZ '1970') AS received_at",
            "name AS landed_path",
        )
        return files.join(self._record.read(), "upload_id", "left_anti")

    def _land(self, uploads: DataFrame) -> None:
        """Write each upload to a file and record it in the ledger.

        File writes are idempotent: a retried task writes the same bytes to the same paths.
        """
        folders.make_dirs(self._spark, self._path)
        folder = Folder.at(self._spark, self._path)

        def write_files(batches: Batches) -> Batches:
            file_system, root = folder.open()
            for batch in batches:
                paths = [f"{root}/{path}" for path in batch["landed_path"].to_pylist()]
                for subfolder in {path.rpartition("/")[0] for path in paths}:
                    file_system.create_dir(subfolder)
                for path, content in zip(paths, batch["content"]):
                    with file_system.open_output_stream(path) as stream:
                        stream.write(content.as_buffer())
                yield batch.select(list(DELIVERY_SCHEMA))

        repartitioned = uploads.dropna(subset="content").repartition(
            get_parallelism(self._spark), "upload_id"
        )
        uploads_with_metadata = repartitioned.dropDuplicates(["upload_id"]).selectExpr(
            *_UPLOAD_METADATA_COLUMNS,
            f"concat_ws('/', 'files', upload_id div {_IDS_PER_FOLDER}, upload_id) AS landed_path",
            "bigint(length(content)) AS byte_count",
            "sha2(content, 256) AS content_sha256",
            "content",
        )
        writer = map_batches(
            uploads_with_metadata, write_files, to_ddl(DELIVERY_SCHEMA)
        ).write.mode("append")
        writer.option("maxRecordsPerFile", _UPLOADS_PER_RECORD_FILE).parquet(
            self._record.path
        )

    def _with_content(self, files: DataFrame) -> DataFrame:
        folder = Folder.at(self._spark, self._path)

        def read_files(batches: Batches) -> Batches:
            for batch in batches:
                for contents in _read_file_batches(
                    folder, batch["landed_path"].to_pylist()
                ):
                    chunk = batch[: len(contents)]
                    batch = batch[len(contents) :]
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )

        repartitioned = files.repartition(get_parallelism(self._spark), "upload_id")
        return map_batches(
            repartitioned,
            read_files,
            to_ddl({**dict(files.dtypes), "content": "binary"}),
        )


def _read_file_batches(
    folder: Folder, paths: list[str]
) -> Iterator[list[bytes | None]]:
    """Yield file contents in batches of a few megabytes, with None for each unreadable file."""
    (file_system, root), contents, buffered_bytes = folder.open(), [], 0
    for path in paths:
        try:
            with file_system.open_input_file(f"{root}/{path}") as stream:
                contents.append(stream.read())
            buffered_bytes += len(contents[-1])
        except READ_ERRORS:
            contents.append(None)
        if buffered_bytes >= _BATCH_BYTES:
            yield contents
            contents, buffered_bytes = [], 0
    yield contents


def _decode_uploads(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        *_UPLOAD_METADATA_COLUMNS, "make_valid_utf8(string(content)) AS csv_text"
    )
