"""Ratios of counts. Arguments are SQL expressions, usually column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(count: str, total: str) -> Column:
    """Return a percentage rounded half up to one decimal, using integer math for exact ties."""
    return F.expr(f"((2000 * {count} + {total}) div nullif(2 * {total}, 0)) / 10D")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")
