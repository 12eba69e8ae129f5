"""Exact distances between the training distribution of each feature and that of each period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tinetrack.operators.ordered import OrderedRows, Ordering, RunningAggregate
from tinetrack.scratch import materialise

# Compare numbers to this many decimal places so floating-point error is not reported as drift.
DECIMALS = 6

_GROUP_KEYS = ["period", "feature"]


def compute_drift(
    training_df: DataFrame,
    recent_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Compute value counts and drift ``distance`` per feature and ``period`` of ``recent_df``.

    Uses total variation distance for categorical features and the Kolmogorov-Smirnov statistic
    for numeric ones. The distance is null if either side has no values. NaN is treated as null.
    """
    stack_args = [f"'{name}', {name}, double(NULL)" for name in categorical_cols]
    stack_args += [
        f"'{c}', string(NULL), round(nanvl({c} * 1e{DECIMALS}, NULL)) + 0D"
        for c in numeric_cols
    ]
    unpivot_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, text, number)"
    )
    values_df = training_df.selectExpr("string(NULL) AS period", unpivot_expr)
    values_df = values_df.union(recent_df.selectExpr("period", unpivot_expr))
    histogram = materialise(
        values_df.groupBy(*_GROUP_KEYS, "text", "number").count(), "histogram"
    )

    has_value = "text IS NOT NULL OR number IS NOT NULL"
    totals = histogram.groupBy(*_GROUP_KEYS).agg(
        F.expr(f"sum(if({has_value}, count, 0)) AS period_values"),
        F.expr(f"sum(if({has_value}, 0, count)) AS period_nulls"),
    )
    training_totals = totals.where("period IS NULL")
    training_totals = training_totals.selectExpr(
        "feature", "period_values AS training_values"
    )
    totals = materialise(
        totals.where("period IS NOT NULL").join(training_totals, "feature", "left"),
        "totals",
    )

    distances = _compute_total_variation(histogram, totals).union(
        _compute_ks_statistic(histogram, totals)
    )
    return totals.join(distances, _GROUP_KEYS, "left").selectExpr(
        *_GROUP_KEYS,
        "coalesce(training_values, 0) AS training_values",
        "period_values",
        "period_nulls",
        "if(training_values > 0 AND period_values > 0, coalesce(distance, 1), NULL) AS distance",
    )


def _compute_total_variation(histogram: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute 1 minus the overlap of the distributions. Only shared values add to the overlap."""
    training_df = histogram.where("period IS NULL").selectExpr(
        "feature", "text", "count AS trained"
    )
    matched_df = histogram.join(training_df, ["feature", "text"]).join(
        totals, _GROUP_KEYS
    )
    distance_expr = (
        "greatest(1 - sum(least(count / period_values, trained / training_values)), 0)"
    )
    return matched_df.groupBy(*_GROUP_KEYS).agg(F.expr(f"{distance_expr} AS distance"))


def _compute_ks_statistic(histogram: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the maximum CDF difference, which occurs at or just below one of the period's values.

    The training CDF is therefore computed once for all periods instead of replicated for each.
    """
    # Emit each training count twice, to sort before and after the period rows with the same value.
    side_expr = "explode(if(period IS NULL, array(-1, 1), array(0))) AS side"
    points_df = histogram.where("number IS NOT NULL").selectExpr(
        *_GROUP_KEYS, "number", "count", side_expr
    )
    feature_series = OrderedRows.of(
        points_df, Ordering("feature", ("number", "side", "period"))
    ).with_running(
        trained_up_to=RunningAggregate.sum(F.expr("if(side < 0, count, 0)")),
        trained_below=RunningAggregate.sum(F.expr("if(side > 0, count, 0)")),
    )
    steps_df = (
        feature_series.result()
        .where("side = 0")
        .withColumn("cell", F.concat_ws(" ", *_GROUP_KEYS))
    )
    period_series = OrderedRows.of(
        materialise(steps_df, "steps"), Ordering("cell", ("number",))
    )
    cdf_diff = """greatest(
        abs(up_to / period_values - try_divide(trained_up_to, training_values)),
        abs((up_to - count) / period_values - try_divide(trained_below, training_values)))"""
    cumulative_df = period_series.with_running(
        up_to=RunningAggregate.sum(F.col("count"))
    ).result()
    return (
        cumulative_df.join(totals, _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS)
        .agg(F.expr(f"max({cdf_diff}) AS distance"))
    )
