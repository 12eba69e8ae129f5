"""Tests that scratch tables use shared storage and each scope deletes only its own directory."""

from types import SimpleNamespace

import pytest

from tinetrack import folders
from tinetrack.parallel import run_concurrently
from tinetrack.scratch import (
    new_scratch_path,
    scratch_scope,
    get_shared_folder,
    materialise,
)


def create_stub_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_uses_configured_checkpoint_dir():
    cluster_session = create_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(cluster_session) == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(create_stub_session("yarn", {}))


def test_scope_cleans_up_only_its_own_tables_across_threads(spark):
    outer_df = materialise(spark.range(3), "outer")
    with scratch_scope(spark):
        (inner_df,) = run_concurrently(
            spark, lambda: materialise(spark.range(3), "inner")
        )
        inner_file = folders.list_input_files(inner_df)[0]
        assert folders.exists(spark, inner_file)
    assert not folders.exists(spark, inner_file)
    assert outer_df.count() == 3
    assert new_scratch_path(spark, "next").startswith(get_shared_folder(spark))
