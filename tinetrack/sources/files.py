"""Per-file access from Spark tasks through PyArrow file systems (local, HDFS, S3 and GCS).

Spark's built-in readers skip names that start with ``_``, reject names containing ``:``, list all
files in one process, and either abort on an unreadable file or silently drop part of it. Log and
upload file names are outside our control, and every file must be accounted for.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from tinetrack import folders
from tinetrack.tasks import Batches, map_batches

# Exceptions raised when reading a corrupt, missing or inaccessible file.
READ_ERRORS = (OSError, UnicodeError, pa.ArrowInvalid)

_ENTRY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "is_file": pa.bool_(),
        "size": pa.int64(),
        "changed_ns": pa.int64(),
    }
)


@dataclass(frozen=True)
class Folder:
    """A serialisable folder reference that Spark tasks can open by URI."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Folder":
        """Resolve a Spark path to a ``Folder``. The path must exist."""
        if not folders.exists(spark, path):
            raise FileNotFoundError(path)
        return cls(folders.to_uri(spark, path).replace("s3a://", "s3://", 1))

    def open(self) -> tuple[FileSystem, str]:
        """Return the PyArrow file system and the folder's path within it."""
        return FileSystem.from_uri(self.uri)

    def entries(self, spark: SparkSession) -> DataFrame:
        """List the ``name``, ``is_file``, ``size`` and ``changed_ns`` of each direct child."""

        def list_folder(_: Batches) -> Batches:
            file_infos = list_folder_entries(*self.open())
            rows = [
                (entry.base_name, entry.is_file, entry.size, entry.mtime_ns)
                for entry in file_infos
            ]
            yield to_record_batch(rows, _ENTRY_SCHEMA)

        return map_batches(spark.range(1, numPartitions=1), list_folder, _ENTRY_SCHEMA)


def list_folder_entries(file_system: FileSystem, folder: str) -> list[FileInfo]:
    """List a folder's entries, excluding Hadoop ``.crc`` checksum files."""
    entries = file_system.get_file_info(FileSelector(folder))
    return [
        e for e in entries if not (e.base_name.startswith(".") and e.extension == "crc")
    ]


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a list of tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
