"""Tests that executors can import the package even if it is not installed on them."""

import sys
from importlib.machinery import PathFinder

import pyarrow as pa

from tinetrack.tasks import map_batches


def test_tasks_can_import_package_from_shipped_archive(spark):
    def locate_package(_):
        archives = [entry for entry in sys.path if entry.endswith(".zip")]
        yield pa.record_batch(
            {"origin": [PathFinder.find_spec("tinetrack", archives).origin]}
        )

    row = map_batches(
        spark.range(1, numPartitions=1), locate_package, "origin string"
    ).first()
    assert row.origin.endswith(".zip/tinetrack/__init__.py")
