"""Tests for sliced window functions against a pure Python reference implementation."""

import random
from datetime import datetime, timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.support import configured, get_physical_plan, collect_tuples
from tinetrack.operators.ordered import OrderedRows, Ordering, RunningAggregate
from tinetrack.operators.slicing import MIN_SLICE_ROWS_SETTING
from tinetrack.sources.records import from_records

COLUMNS = {"id": "bigint", "key": "string", "time": "bigint", "value": "bigint"}
KEYED_ORDERING = Ordering("key", ("time", "id"))
GLOBAL_ORDERING = Ordering(None, ("time", "id"))


def generate_skewed_records(size=900):
    """Generate records with two hot keys (one null) and many duplicate and null timestamps."""
    rng = random.Random(7)
    keys = ['hot "one"\\'] * 5 + [None] * 3 + ["b", "ä"]
    return [
        (
            i,
            rng.choice(keys),
            rng.choice([None, 0, rng.randrange(-50, 50)]),
            rng.randrange(100),
        )
        for i in rng.sample(range(10 * size), size)
    ]


def group_into_series(records, ordering):
    def get_partition_key(record):
        return repr(record[1]) if ordering.key else ""

    ordered = sorted(
        records, key=lambda r: (get_partition_key(r), r[2] is None, r[2] or 0, r[0])
    )
    return [list(group) for _, group in groupby(ordered, get_partition_key)]


def compute_expected_neighbours(records, ordering, offset):
    expected = []
    for series in group_into_series(records, ordering):
        padded_ids = (
            [None] * offset + [record[0] for record in series] + [None] * offset
        )
        expected += zip(padded_ids[offset:], padded_ids, padded_ids[2 * offset :])
    return sorted(expected)


def collect_neighbours(series, offset):
    with_neighbours = series.with_columns(
        before=F.lag("id", offset).over(series.window),
        after=F.lead("id", offset).over(series.window),
    )
    return collect_tuples(with_neighbours.result(), "id", "before", "after")


@pytest.mark.parametrize("ordering", [KEYED_ORDERING, GLOBAL_ORDERING])
@pytest.mark.parametrize("reach", [1, 3])
def test_lag_and_lead_match_reference(spark, both_layouts, ordering, reach):
    records = generate_skewed_records()
    series = OrderedRows.of(from_records(spark, records, COLUMNS), ordering, reach)
    assert collect_neighbours(series, reach) == compute_expected_neighbours(
        records, ordering, reach
    )


def test_lag_and_lead_match_reference_with_sparsely_sampled_boundaries(spark):
    records = generate_skewed_records(20_000)
    with configured(spark, {MIN_SLICE_ROWS_SETTING: "1000"}):
        series = OrderedRows.of(
            from_records(spark, records, COLUMNS), KEYED_ORDERING, 2
        )
    assert len(series.cuts.marks) > 20
    assert collect_neighbours(series, 2) == compute_expected_neighbours(
        records, KEYED_ORDERING, 2
    )


def test_lag_and_lead_span_slices_emptied_by_filter(spark, both_layouts):
    records = generate_skewed_records()
    series = OrderedRows.of(from_records(spark, records, COLUMNS), KEYED_ORDERING, 1)
    filtered_records = [
        record for record in records if record[3] < 20 and record[2] != 0
    ]
    filtered_series = series.where("value < 20 AND NOT time <=> 0").renewed(2)
    assert collect_neighbours(filtered_series, 2) == compute_expected_neighbours(
        filtered_records, KEYED_ORDERING, 2
    )


@pytest.mark.parametrize("ordering", [KEYED_ORDERING, GLOBAL_ORDERING])
def test_running_aggregates_match_reference(spark, both_layouts, ordering):
    records = generate_skewed_records()
    sparse_id_col = F.expr("if(value > 97, id, NULL)")
    actual = OrderedRows.of(
        from_records(spark, records, COLUMNS), ordering, 1
    ).with_running(
        place=RunningAggregate.count(),
        total=RunningAggregate.sum(F.col("value")),
        high=RunningAggregate.max(sparse_id_col),
        low=RunningAggregate.min_from_end(sparse_id_col),
    )

    def accumulate_non_null(agg_func, values):
        return list(
            accumulate(values, lambda acc, x: agg_func({acc, x} - {None}, default=None))
        )

    expected = []
    for series in group_into_series(records, ordering):
        ids, _, _, values = zip(*series)
        sparse_ids = [i if value > 97 else None for i, value in zip(ids, values)]
        row_numbers = range(1, len(ids) + 1)
        suffix_mins = accumulate_non_null(min, sparse_ids[::-1])[::-1]
        expected += zip(
            ids,
            row_numbers,
            accumulate(values),
            accumulate_non_null(max, sparse_ids),
            suffix_mins,
        )
    assert collect_tuples(
        actual.result(), "id", "place", "total", "high", "low"
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("sql_type", "values"),
    [
        (
            "timestamp_ntz",
            [datetime(2026, 3, 8, 2) + timedelta(microseconds=n) for n in range(60)],
        ),
        ("double", [float("-inf"), *(1 + n * 2**-52 for n in range(58)), float("inf")]),
        (
            "string",
            sorted(f'{char}"\\{n}' for char in "\né\U0001f69c" for n in range(20)),
        ),
    ],
)
def test_slice_boundaries_preserve_sort_key_precision(
    spark, as_if_large, sql_type, values
):
    df = from_records(spark, enumerate(values), {"id": "bigint", "x": sql_type})
    neighbours = collect_neighbours(OrderedRows.of(df, Ordering(None, ("x",)), 1), 1)
    assert neighbours[1:-1] == [(n, n - 1, n + 1) for n in range(1, len(values) - 1)]


def test_hot_key_with_null_timestamps_is_redistributed_from_single_partition(spark):
    df = spark.range(30_000).selectExpr("id", "'hot' AS key", "bigint(NULL) AS time")
    settings = {
        MIN_SLICE_ROWS_SETTING: "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        series = OrderedRows.of(df.repartition("key"), KEYED_ORDERING, 1)
        numbered = series.with_columns(place=F.row_number().over(series.window)).rows
        max_window_size, count_with_overlap = numbered.agg(
            F.max("place"), F.count("*")
        ).first()
        partition_counts = numbered.groupBy(F.spark_partition_id()).count()
        assert partition_counts.agg(F.max("count")).first()[0] < 15_000
    assert max_window_size < 3_000
    assert 30_000 < count_with_overlap < 34_000


def test_short_series_use_single_shuffle(spark):
    df = from_records(spark, generate_skewed_records(), COLUMNS)
    series = OrderedRows.of(df, KEYED_ORDERING, 1)
    series = series.with_columns(before=F.lag("id").over(series.window)).where(
        "before > id"
    )
    result = series.renewed(1).with_running(place=RunningAggregate.count()).result()
    assert get_physical_plan(result).count("Exchange") == 1


@pytest.mark.parametrize("ordering", [KEYED_ORDERING, GLOBAL_ORDERING])
def test_empty_input_returns_empty_result(spark, as_if_large, ordering):
    series = OrderedRows.of(from_records(spark, [], COLUMNS), ordering, 1)
    assert series.with_running(place=RunningAggregate.count()).result().isEmpty()
