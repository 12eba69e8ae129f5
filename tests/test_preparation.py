"""Tests for train/test splitting, scaling, encoding and approximation error bounds."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector

from tests.support import (
    collect_column,
    data_dir,
    connect_duckdb,
    get_physical_plan,
    table,
    collect_tuples,
    round_trip_vectors,
)
from tinetrack.functions.vectors import read_vectors
from tinetrack.model.inputs import InputEncoder
from tinetrack.model.settings import SCALED_FEATURES
from tinetrack.operators import categories, scaling
from tinetrack.operators.features import build_unlabelled_features
from tinetrack.operators.split import allocate_test_rows, split_by_label
from tinetrack.plans import features, preparation, uploads
from tinetrack.plans.shared_sql import TIME_PARTS
from tinetrack.plans.uploads_sql import EXACT_DISTINCT_READINGS
from tinetrack.sources.records import from_records


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 70, 1: 30}, {0: 14, 1: 6}),
        ({0: 7, 1: 4}, {0: 2, 1: 1}),
        ({0: 1, 1: 3}, {0: 0, 1: 1}),
        ({0: 2, 1: 2}, {0: 1, 1: 0}),
        ({1: 1}, {1: 1}),
        ({}, {}),
    ],
)
def test_quotas_use_largest_remainder_method(sizes, quotas):
    assert allocate_test_rows(Counter(sizes), Fraction(1, 5)) == Counter(quotas)


def test_split_selects_lowest_hashes_regardless_of_partitioning(spark):
    df = spark.range(200_001).selectExpr(
        "id * 8 AS row_id", "int(id % 3 = 0) AS loaded"
    )
    split = split_by_label(df)
    assert (split.train_rows, split.test_rows) == (160_000, 40_001)

    ranked = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY loaded ORDER BY xxhash64(42, row_id)) AS rank",
    )
    expected = collect_column(
        ranked.where("rank <= if(loaded = 1, 13334, 26667)"), "row_id"
    )
    assert collect_column(split.test, "row_id") == expected
    assert collect_column(split_by_label(df.repartition(3)).test, "row_id") == expected
    counts_by_id_range = Counter(row_id // 160_001 for row_id in expected)
    assert all(3_700 < count < 4_300 for count in counts_by_id_range.values())


def test_split_rejects_duplicate_ids(spark):
    with pytest.raises(ValueError, match="unique"):
        split_by_label(spark.range(10).selectExpr("1L AS row_id", "0 AS loaded"))


def test_stratified_split_meets_label_quotas(spark):
    pdf = preparation.stratified_split(spark, data_dir("sf0.01")).toPandas()
    test = pdf[pdf["split"] == "test"]
    assert len(test) == math.ceil(len(pdf) / 5)
    assert (
        test.groupby("loaded")
        .size()
        .equals(pdf.groupby("loaded").label_test_rows.max())
    )


def test_scaling_uses_population_statistics_and_unit_scale_for_constant_features(spark):
    schema = {"x": "double", "same": "double", "absent": "double"}
    df = from_records(
        spark, zip([1.0, 2, 3, 4], [0.1, 0.1, 0.1, math.nan], [None] * 4), schema
    )
    assert scaling.fit_scalings(df, robust=list(schema)) == {
        "x": scaling.Scaling(2.5, 2.5, 1.5),
        "same": scaling.Scaling(0.1, 0.1, 1.0),
        "absent": scaling.Scaling(None),
    }
    scaled = scaling.scale(df, scaling.fit_scalings(df, by_deviation=list(schema)))
    assert collect_column(scaled, "x") == pytest.approx(
        np.arange(1, 5) / math.sqrt(1.25)
    )
    assert set(collect_tuples(scaled, "same", "absent")) == {(0.1, None)}


@pytest.mark.parametrize(
    "outliers", [[], [-1.7e308, 5e-324, 1.7e308, 1.7e308, 1.7e308]]
)
def test_exact_quantiles_match_numpy(spark, outliers):
    values = np.concatenate(
        [np.random.default_rng(1).normal(size=700), np.zeros(300), outliers]
    )
    df = from_records(spark, zip(values.tolist()), {"x": "double"})
    probabilities = [0, 0.1, 0.25, 0.5, 0.999, 1]
    actual = scaling.compute_exact_quantiles(df, {"x": "x"}, probabilities, len(values))
    assert actual["x"] == pytest.approx(
        np.quantile(values, probabilities), rel=1e-12, abs=1e-12
    )


def test_one_hot_encodes_unseen_categories_as_zero_vectors(spark):
    train_df = table(
        spark, "forklift_readings", vehicle_id=["b", "B", "b", "B", "", None]
    )
    assert categories.compute_mode(train_df, "vehicle_id") == "B"
    new_df = table(spark, "forklift_readings", vehicle_id=["b", "c", ""])
    encoded = categories.one_hot_encode(
        new_df, "vehicle_id", categories.fit_vocabulary(train_df, "vehicle_id")
    )
    assert "Python" not in get_physical_plan(encoded)
    assert collect_column(
        round_trip_vectors(encoded, "indicator"), "indicator", "row_id"
    ) == [
        SparseVector(3, {2: 1}),
        SparseVector(3, {}),
        SparseVector(3, {0: 1}),
    ]


def test_saved_vectors_match_reported_layout_and_encoder_is_reusable(spark, tmp_path):
    preparation.assemble_model_inputs(spark, data_dir("sf0.001"), str(tmp_path))
    for row in read_vectors(spark, f"{tmp_path}/model_inputs", "inputs").collect():
        vector = row.inputs.toArray()
        assert len(vector) == row.width
        assert list(np.flatnonzero(vector[:-11])) == [
            row.vehicle_slot,
            row.direction_slot,
        ]
        assert list(vector[-11:]) == [row[name] for name in SCALED_FEATURES]

    new_df = build_unlabelled_features(
        table(spark, "forklift_readings", vehicle_id=["new"], speed=[None])
    )
    encoder = InputEncoder.load(spark, f"{tmp_path}/encoder")
    (encoded,) = round_trip_vectors(encoder.transform(new_df), "inputs").collect()
    assert encoded.inputs.size == row.width
    assert list(np.flatnonzero(encoded.inputs.toArray()[:-11])) == [
        encoded.direction_slot
    ]
    assert encoded.speed > 0


def assert_within_rank_error(values, estimates, relative_error):
    ordered = np.sort(values)
    for probability, estimate in estimates.items():
        min_rank = max(1, math.floor((probability - relative_error) * len(ordered)))
        max_rank = min(
            len(ordered), math.ceil((probability + relative_error) * len(ordered))
        )
        assert ordered[min_rank - 1] <= estimate <= ordered[max_rank - 1]


@pytest.fixture(scope="module")
def training_frame():
    with connect_duckdb(data_dir("sf0.1")) as conn:
        return conn.sql(f"SELECT *, {TIME_PARTS} FROM forklift_readings").df()


def test_approx_quartiles_are_within_error_bound(spark, training_frame):
    rows = preparation.approx_robust_scale_stats(spark, data_dir("sf0.1")).collect()
    assert len(rows) == 4
    for row in rows:
        values = training_frame[row.feature].astype(float)
        assert row.null_count == values.isna().sum()
        assert row.fill_value == pytest.approx(values.mean())
        estimates = {0.25: row.q1_value, 0.5: row.median_value, 0.75: row.q3_value}
        assert_within_rank_error(values.fillna(row.fill_value), estimates, 0.001)


def test_approx_sensor_quantiles_are_within_error_bound(spark, training_frame):
    by_vehicle = training_frame.groupby("vehicle_id")
    rows = features.approx_sensor_quantiles(spark, data_dir("sf0.1")).collect()
    assert len(rows) == (by_vehicle[["height", "speed"]].count() > 0).sum().sum()
    for row in rows:
        values = by_vehicle.get_group(row.vehicle_id)[row.sensor].dropna()
        assert row.value_count == len(values)
        assert_within_rank_error(
            values, {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}, 0.005
        )


def test_approx_distinct_counts_are_within_error_bound(spark):
    with connect_duckdb(data_dir("sf0.1")) as conn:
        exact_rows = sorted(conn.sql(EXACT_DISTINCT_READINGS).fetchall())
    approx_rows = collect_tuples(
        uploads.approx_distinct_readings(spark, data_dir("sf0.1"))
    )
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)
