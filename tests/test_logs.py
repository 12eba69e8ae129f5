"""Tests for log parsing and duty periods, using hand-computed cases and synthetic malformed lines."""

from datetime import date

import pytest

from tests.support import collect_column, build_log_line, table, collect_tuples
from tinetrack.functions.duty import near_duty, touches_duty
from tinetrack.operators import activity, duty, logs


def parse_readings(spark, lines):
    return logs.parse_usable_readings(table(spark, "log_lines", raw_line=lines))


def create_duty_readings(spark, flags):
    return parse_readings(
        spark, [build_log_line(flag, ts_ms) for ts_ms, flag in enumerate(flags)]
    )


@pytest.mark.parametrize(
    ("flags", "tight", "wide"),
    [
        ("000110000", [2, 3, 4, 5], [2, 3, 4, 5, 6]),
        ("1000", [0, 1], [0, 1, 2]),
        ("001", [1, 2], [1, 2]),
        ("000", [], []),
        ("101", [0, 1, 2], [0, 1, 2]),
        ("10200", [0, 1], [0, 1, 2]),
        ("02120", [2], [2]),
    ],
)
def test_retains_readings_within_duty_margins(spark, flags, tight, wide):
    for rule, expected in ((touches_duty, tight), (near_duty, wide)):
        retained_df = duty.filter_kept_readings(
            duty.mark_kept(create_duty_readings(spark, flags), rule=rule, numbered=True)
        )
        assert collect_tuples(retained_df, "seq_no", "ts_ms") == list(
            enumerate(expected, start=1)
        )


def test_null_timestamps_sort_last_and_ties_preserve_file_order(spark):
    lines = [
        build_log_line(1, ""),
        build_log_line(1, 5),
        build_log_line(1, 5),
        build_log_line(1, -1),
    ]
    flagged_df = duty.mark_kept(parse_readings(spark, lines), numbered=True)
    assert collect_column(flagged_df, "line_id", "seq_no") == [4, 2, 3, 1]


def test_rejected_lines_report_first_validation_failure(spark):
    expected_reasons = {
        build_log_line(1, 1) + ";": "too_many_fields",
        "": "incomplete",
        "a;1;0;1": "incomplete",
        "a;1;0;1;NA": "incomplete",
        "a;1;0;1;junk": "bad_position",
        build_log_line(1, 0, latitude=90.0001): "bad_position",
        build_log_line(1, 0, latitude=90): "bad_time",
        build_log_line(1, "x"): "bad_time",
    }
    lines = table(
        spark,
        "log_lines",
        raw_line=[*expected_reasons, build_log_line(0, 1, latitude=-90)],
    )
    assert (
        dict(
            collect_tuples(
                logs.select_rejected_lines(logs.parse_lines(lines)),
                "raw_line",
                "reason",
            )
        )
        == expected_reasons
    )


def test_only_strict_cleaning_fills_null_load_flag_with_zero(spark):
    readings = parse_readings(spark, [build_log_line("x", 1, loaded="")])
    assert collect_tuples(readings, "loaded", "on_duty") == [(None, 0)]
    assert collect_tuples(
        logs.apply_strict_validation(readings), "loaded", "on_duty"
    ) == [(0, 0)]


def test_non_binary_duty_flags_produce_no_transition(spark):
    transitions = duty.find_transitions(create_duty_readings(spark, "10121001"))
    assert collect_tuples(transitions, "ts_ms", "transition") == [
        (0, "start"),
        (1, "end"),
        (2, "start"),
        (5, "end"),
        (7, "start"),
    ]


def test_load_counts_do_not_span_duty_periods(spark, both_layouts):
    on_duty = "11110111111111"
    loaded = "001111111x1110"
    lines = [
        build_log_line(duty_flag, 10 * n, load_flag)
        for n, (duty_flag, load_flag) in enumerate(zip(on_duty, loaded), start=1)
    ]
    assert collect_tuples(
        duty.find_duty_periods(parse_readings(spark, lines)).drop("file_name")
    ) == [
        (1, 10, 40, 30, 4, 2, 0),
        (2, 60, 140, 80, 9, 7, 2),
    ]


def test_duration_extends_to_next_reading_unless_gap_exceeds_limit(spark):
    midnight_ms = 86_400_000
    timestamps = [midnight_ms - 1_000, midnight_ms + 59_000, midnight_ms + 119_001]
    readings = parse_readings(
        spark, [build_log_line(1, ts_ms, loaded=1) for ts_ms in timestamps]
    )
    daily_utilisation = activity.compute_daily_utilisation(
        readings.selectExpr("*", "'Forklifts' AS category")
    )
    assert collect_tuples(
        daily_utilisation, "log_date", "readings", "loaded_ms", "loaded_metres"
    ) == [
        (date(1970, 1, 1), 1, 60_000, 60.0),
        (date(1970, 1, 2), 2, 0, 0.0),
    ]
