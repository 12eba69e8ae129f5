"""Mean imputation and scaling of numeric features.

Spark ML's scalers are not used: they use the sample standard deviation, do not interpolate
quantiles, turn a constant column into zeros and fail on a column without values.
"""

import math
import sys
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tinetrack.operators.profiles import profile_columns

QUARTILES = (0.25, 0.5, 0.75)

# The relative rank error of an approximate quartile is at most 1 / accuracy.
QUARTILE_ACCURACY = 5_000

_HISTOGRAM_BUCKETS = 4_096


@dataclass(frozen=True)
class Scaling:
    """Fitted parameters for ``(value - centre) / scale``, imputing null and NaN with ``fill``.

    ``fill`` is None if the feature had no values to fit on.
    """

    fill: float | None
    centre: float = 0.0
    scale: float = 1.0

    def filled(self, value: str) -> str:
        """Return SQL that replaces null and NaN in ``value`` with ``fill``."""
        return f"coalesce(nanvl(double({value}), NULL), {_double_literal(self.fill)})"

    def scaled(self, value: str) -> str:
        """Return SQL that imputes and scales ``value``; always null for an unfitted feature."""
        if self.fill is None:
            return _double_literal(None)
        return f"({self.filled(value)} - {_double_literal(self.centre)}) / {_double_literal(self.scale)}"


def fit_scalings(
    df: DataFrame, robust: Sequence[str] = (), by_deviation: Sequence[str] = ()
) -> dict[str, Scaling]:
    """Fit each feature's mean, then fit its scaling on the mean-imputed values.

    ``robust`` features are centred on the median and divided by the interquartile range. The
    others are only divided by the population standard deviation. A divisor of 0 becomes 1.
    """
    moments = _compute_moments(df, [*robust, *by_deviation])
    scalings = {name: Scaling(stats.mean) for name, stats in moments.items()}
    for name in by_deviation:
        scalings[name] = Scaling(
            moments[name].mean, scale=moments[name].deviation or 1.0
        )

    imputed_exprs = {
        name: scalings[name].filled(name)
        for name in robust
        if moments[name].value_count
    }
    if imputed_exprs:
        bounds = {
            name: (moments[name].low, moments[name].high) for name in imputed_exprs
        }
        quartiles = compute_exact_quantiles(
            df, imputed_exprs, QUARTILES, moments[robust[0]].row_count, bounds
        )
        for name, (q1, median, q3) in quartiles.items():
            scalings[name] = Scaling(moments[name].mean, median, (q3 - q1) or 1.0)
    return scalings


def fill_missing(df: DataFrame, scalings: Mapping[str, Scaling]) -> DataFrame:
    """Replace null and NaN with the fitted means."""
    return df.withColumns(
        {name: F.expr(scaling.filled(name)) for name, scaling in scalings.items()}
    )


def scale(df: DataFrame, scalings: Mapping[str, Scaling]) -> DataFrame:
    """Replace each fitted feature column with its imputed and scaled values."""
    return df.withColumns(
        {name: F.expr(scaling.scaled(name)) for name, scaling in scalings.items()}
    )


def compute_exact_quantiles(
    df: DataFrame,
    exprs: Mapping[str, str],
    probabilities: Sequence[float],
    row_count: int,
    bounds: Mapping[str, tuple[float, float]] | None = None,
) -> dict[str, list[float]]:
    """Compute interpolated quantiles of named, non-null SQL ``exprs`` over ``row_count`` rows.

    Spark's ``percentile`` collects every distinct value in one task. This instead finds only the
    two values around each quantile by iteratively refining histograms. Passing each expression's
    minimum and maximum as ``bounds`` saves one pass.
    """
    positions = [probability * (row_count - 1) for probability in probabilities]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    values_df = df.selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items()))
    value_at_rank = _find_values_at_ranks(
        values_df, ranks, bounds or dict.fromkeys(exprs, (-math.inf, math.inf))
    )

    def interpolate(name: str, position: float) -> float:
        lower = value_at_rank[name, math.floor(position)]
        upper = value_at_rank[name, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        name: [interpolate(name, position) for position in positions] for name in exprs
    }


def estimate_quartiles(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute each feature's mean and approximate quartiles after imputation, without sorting."""
    moments = _compute_moments(df, feature_names)

    def build_aggregates(name: str) -> list[Column]:
        mean = moments[name].mean
        quartiles = F.percentile_approx(
            F.expr(Scaling(mean).filled(name)), list(QUARTILES), QUARTILE_ACCURACY
        )
        return [
            F.expr(f"count(*) - count({name}) AS null_count"),
            F.expr(f"{_double_literal(mean)} AS fill_value"),
            *(
                quartiles[i].alias(f"{prefix}_value")
                for i, prefix in enumerate(("q1", "median", "q3"))
            ),
        ]

    return profile_columns(df, [], "feature", feature_names, build_aggregates)


def _find_values_at_ranks(
    df: DataFrame, ranks: set[int], bounds: Mapping[str, tuple[float, float]]
) -> dict[tuple[str, int], float]:
    """Find each column's value at each zero-based rank, without sorting.

    Each pass builds an equal-width histogram over every unresolved search range. The range then
    narrows to the minimum and maximum of the bucket containing the rank, until the two are equal.
    """
    ranges = {
        (name, rank): (*bounds[name], rank) for name in df.columns for rank in ranks
    }
    while unresolved := list(
        {(n, low, high) for (n, _), (low, high, _) in ranges.items() if low < high}
    ):
        stack_args = ", ".join(
            f"{i}, {_bucket_sql(*interval)}, {interval[0]}"
            for i, interval in enumerate(unresolved)
        )
        bucketed_df = df.selectExpr(
            f"stack({len(unresolved)}, {stack_args}) AS (span, part, value)"
        )
        grouped = bucketed_df.where("part IS NOT NULL").groupBy("span", "part")
        bucket_stats = grouped.agg(
            F.count("*"), F.min("value"), F.max("value")
        ).toArrow()
        histograms = {interval: [] for interval in unresolved}
        for index, _, *bucket in sorted(zip(*bucket_stats.to_pydict().values())):
            histograms[unresolved[index]].append(bucket)
        for (name, rank), (low, high, local_rank) in ranges.items():
            if histogram := histograms.get((name, low, high)):
                offsets = [0, *accumulate(count for count, _, _ in histogram)]
                index = bisect_right(offsets, local_rank) - 1
                ranges[name, rank] = *histogram[index][1:], local_rank - offsets[index]
    return {key: low for key, (low, _, _) in ranges.items()}


def _bucket_sql(name: str, low: float, high: float) -> str:
    """Return SQL for a value's bucket. An unbounded range separates finite from non-finite values."""
    if not (math.isfinite(low) and math.isfinite(high)):
        max_double = _double_literal(sys.float_info.max)
        return f"bigint({name} >= -{max_double}) + int({name} > {max_double}) + int(isnan({name}))"
    max_abs = max(abs(low), abs(high))
    offset = f"{name} / {_double_literal(max_abs)} - {_double_literal(low / max_abs)}"
    bucket = f"floor(({offset}) * {_double_literal(_HISTOGRAM_BUCKETS / (high / max_abs - low / max_abs))})"
    return f"if({name} BETWEEN {_double_literal(low)} AND {_double_literal(high)}, {bucket}, NULL)"


def _compute_moments(df: DataFrame, feature_names: Sequence[str]) -> dict[str, Row]:
    """Compute each feature's counts, and its mean, standard deviation and bounds after imputation.

    Mean imputation adds values without changing the sum of squared deviations.
    """

    def build_aggregates(name: str) -> list[Column]:
        # Summation can add rounding error; a constant feature must keep its value and zero variance.
        is_constant = f"min({name}) = max({name})"
        variance = f"var_pop({name}) * try_divide(count({name}), count(*))"
        return [
            F.expr("count(*) AS row_count"),
            F.expr(f"count({name}) AS value_count"),
            F.expr(f"if({is_constant}, min({name}), avg({name})) AS mean"),
            F.expr(f"if({is_constant}, 0, sqrt({variance})) AS deviation"),
            F.expr(f"least(min({name}), avg({name})) AS low"),
            F.expr(f"greatest(max({name}), avg({name})) AS high"),
        ]

    values_df = df.selectExpr(
        *(f"nanvl(double({name}), NULL) AS {name}" for name in feature_names)
    )
    return {
        row.feature: row
        for row in profile_columns(
            values_df, [], "feature", feature_names, build_aggregates
        ).collect()
    }


def _double_literal(number: float | None) -> str:
    return "double(NULL)" if number is None else f"double('{number!r}')"
