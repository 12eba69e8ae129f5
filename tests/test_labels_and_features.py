"""Tests for label cleaning and feature engineering, using hand-computed and exhaustive cases."""

from itertools import groupby, product

import pytest

from tests.support import collect_column, table, collect_tuples
from tinetrack.operators import activity, features, labels


def create_labelled_readings(spark, values, **columns):
    return table(spark, "forklift_readings", loaded=values, **columns)


@pytest.mark.parametrize(
    ("recorded", "repaired", "kept"),
    [
        ([1, 0, 1, 0, 1], [1, 1, 1, 1, 1], [1, 2, 3, 4, 5]),
        ([0, 1, 0, 1, 0], [0, 1, 1, 1, 0], [2, 3, 4]),
        ([1, 1, 0, 0, 1, 1, 1], [1, 1, 0, 0, 1, 1, 1], [5, 6, 7]),
        ([0, 0, 0, 1, 0, 0, 0], [0, 0, 0, 1, 0, 0, 0], [1, 2, 3, 5, 6, 7]),
        ([1, 1, None, 1, 1, 1], [1, 1, None, 1, 1, 1], [4, 5, 6]),
        ([None, None, None, 2, 2, 2], [None, None, None, 2, 2, 2], [4, 5, 6]),
    ],
)
def test_fills_gaps_before_dropping_short_runs(spark, recorded, repaired, kept):
    flagged_df = labels.repair_and_flag_labels(
        create_labelled_readings(spark, recorded)
    ).result()
    assert collect_column(flagged_df, "loaded", "row_id") == repaired
    assert collect_column(flagged_df.where("trusted"), "row_id") == kept


def test_spike_detection_uses_original_labels(spark):
    despiked_df = labels.remove_spikes(create_labelled_readings(spark, [1, 0, 1, 0, 1]))
    assert collect_column(despiked_df, "despiked", "row_id") == [1, 0, 0, 0, 1]


def test_label_repair_spans_vehicles_only_when_enabled(spark):
    readings = create_labelled_readings(spark, [1, 0, 1], vehicle_id=["a", "b", None])
    for across_vehicles, expected in ((False, 0), (True, 1)):
        flagged_df = labels.repair_and_flag_labels(
            readings, across_vehicles=across_vehicles
        ).result()
        assert collect_column(flagged_df, "loaded", "row_id") == [1, expected]


def settle(values):
    while True:
        padded = [None, *values, None]
        smoothed = [
            (
                prev_label
                if label in (0, 1) and prev_label == next_label == 1 - label
                else label
            )
            for prev_label, label, next_label in zip(padded, values, padded[2:])
        ]
        if smoothed == values:
            return values
        values = smoothed


def create_label_sequences(spark):
    """Create one vehicle per label sequence of length 7, plus one with long alternating sequences."""
    alternating = [0, 1] * 300 + [2] + [1, 0] * 99 + [1]
    sequences = [*map(list, product([0, 1, None], repeat=7)), alternating]
    vehicle_ids = [
        str(index) for index, sequence in enumerate(sequences) for _ in sequence
    ]
    return sequences, create_labelled_readings(
        spark, sum(sequences, []), vehicle_id=vehicle_ids
    )


def test_smoothing_matches_iterative_reference(spark, both_layouts):
    sequences, readings = create_label_sequences(spark)
    smoothed = collect_column(
        labels.smooth_until_stable(readings), "smoothed", "row_id"
    )
    assert smoothed == sum(map(settle, sequences), [])


@pytest.mark.parametrize("min_run", [2, 3, 4])
def test_short_run_removal_matches_run_length_reference(spark, min_run):
    sequences, readings = create_label_sequences(spark)
    runs = [list(run) for sequence in sequences for _, run in groupby(sequence)]
    keep_mask = [
        label is not None and len(run) >= min_run for run in runs for label in run
    ]
    expected = [row_id for row_id, keep in enumerate(keep_mask, start=1) if keep]
    assert (
        collect_column(labels.without_short_runs(readings, min_run), "row_id")
        == expected
    )


def test_trip_spanning_many_slices_is_not_split(spark, as_if_large):
    readings = create_labelled_readings(
        spark, [0, 0] + [1] * 500 + [0, 0], latitude=[None] * 3 + [1.0] * 501
    )
    trips = activity.extract_trips(readings)
    actual = collect_tuples(
        trips, "trip_no", "readings", "start_latitude", "end_latitude"
    )
    assert actual == [(1, 500, None, 1.0)]


def test_motion_features_are_computed_before_clipping_sensor_values(spark):
    readings = table(
        spark,
        "forklift_readings",
        vehicle_id=list("aaaabb"),
        latitude=[48.0, 49.0, 49.0, 48.0, 10.0, 9.0],
        longitude=[11.0, 12.0, 11.0, 11.0, 10.0, 9.0],
        height=[1.0, 8.0, None, 2.0, 4.0, 3.0],
        speed=[3.0, 27.0, 6.0, None, 2.0, 4.0],
    )
    features_df = features.build_unlabelled_features(readings)
    assert collect_tuples(
        features_df, "row_id", *features.MOTION_FEATURES, "height", "speed"
    ) == [
        (1, "", 0, None, 3, 1, 1, 3),
        (2, "EN", 45, 7, 15, 4.5, 6.7, 20),
        (3, "W", 180, 0, 12, 4.5, None, 6),
        (4, "S", -90, 0, 16.5, 5, 2, None),
        (5, "", 0, None, 2, 4, 4, 2),
        (6, "WS", -135, -1, 3, 3.5, 3, 4),
    ]


def test_negative_zero_is_not_treated_as_movement(spark):
    readings = table(
        spark,
        "forklift_readings",
        latitude=[0.0, 0.0, -0.0],
        longitude=[0.0, -0.0, -1.0],
    )
    assert collect_column(
        features.build_unlabelled_features(readings), "angle", "row_id"
    ) == [0, 0, 180]


def test_rolling_means_span_vehicles_only_when_enabled(spark):
    readings = create_labelled_readings(
        spark, [1] * 6, vehicle_id=list("ababab"), speed=[3.0, 9.0] * 3
    )
    for across_vehicles, expected in ((False, [9, 9, 9]), (True, [5, 7, 9])):
        second_vehicle_df = features.build_training_features(
            readings, across_vehicles=across_vehicles
        ).where("speed = 9")
        assert collect_column(second_vehicle_df, "speed_mean", "row_id") == expected
        assert collect_column(second_vehicle_df, "height_delta", "row_id") == [
            None,
            0,
            0,
        ]
