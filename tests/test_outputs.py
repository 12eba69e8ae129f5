"""Tests that writers overwrite previous output but never unrelated files at the target path."""

import pytest

from tests.support import data_dir
from tinetrack.plans import models
from tinetrack.scratch import save
from tinetrack.sources.consolidated_csv import write_consolidated
from tinetrack.sources.tables import read_table


def as_csv(readings, path):
    write_consolidated(readings, path, ["row_id"])
    return readings.sparkSession.read.csv(path, header=True)


@pytest.mark.parametrize("write", [save, as_csv])
def test_write_overwrites_table_but_not_unrelated_files(spark, tmp_path, write):
    readings = read_table(spark, data_dir("sf0.001"), "forklift_readings")
    assert [write(readings.limit(n), str(tmp_path)).count() for n in (5, 3)] == [5, 3]
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("mine")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(readings, str(path))
    assert unrelated_file.read_text() == "mine"


@pytest.mark.parametrize(
    "job, name",
    [
        (models.score_stored_readings, "model"),
        (models.tune_load_classifier, "tuned_model"),
    ],
)
def test_saved_model_is_never_overwritten(spark, tmp_path, job, name):
    (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError, match=name):
        job(spark, data_dir("sf0.001"), str(tmp_path))
