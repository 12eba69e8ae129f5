"""File system helpers that use the Hadoop FileSystem API to support any path Spark can read."""

import re
import string
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

# Files that Spark writes to an output directory: part files, commit markers and their checksums.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-\d+-|_SUCCESS|_temporary|__magic).*")


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the JVM's ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a small directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as one string; iterating would cost three Py4J calls per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in listing.split("\0") if path]


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if overwriting ``path`` would delete anything but Spark output."""
    for name in list_entry_names(spark, path):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(f"{path} is not an earlier output: it holds {name}")


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified, percent-encoded ASCII URI."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    _, qualified_path = get_fs_and_path(spark, fs.makeQualified(hadoop_path).toString())
    return quote(qualified_path.toUri().toString(), safe=string.punctuation)


def count_input_files(df: DataFrame) -> int:
    """Count the input files in Spark's file index for ``df``."""
    return len(df._jdf.inputFiles())


def list_input_files(df: DataFrame) -> list[str]:
    """Return the decoded input file paths of ``df``. Use only when the file index is small."""
    return [unquote(uri) for uri in df.inputFiles()]
