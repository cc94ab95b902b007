"""Finite-value checks, half-even and half-up rounding, and error metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinite values, and null for null. Spark orders NaN above infinity."""
    return F.abs(as_column(value).cast("double")) < math.inf


def all_finite(*column_names: str) -> Column:
    """Return true if every named column holds a finite number. The result is never null."""
    checks = [f"abs(double(`{name}`)) < double('infinity')" for name in column_names]
    return F.expr(f"({' AND '.join(checks)}) IS TRUE")


def finite_or_null(value: Column | str) -> Column:
    return F.when(is_finite(value), as_column(value))


def rounded_ratio(total: Column, count: Column) -> Column:
    """Divide two integers and round half to even at two decimals. Return null if `count` is 0.

    Scaling before dividing keeps ties exact: 100 * 17 / 8 is exactly 212.5 in floating point, and gives 2.12.
    """
    return F.rint(F.try_divide(total * 100.0, count)) / 100


def round_score(score: Column | str) -> Column:
    """Round expected goals half up to two decimals for publishing. Return null for non-finite values."""
    return F.round(finite_or_null(score), 2)


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error (RMSE)."""
    return F.sqrt(F.avg(error * error))


def has_variation(value: Column) -> Column:
    """Return an aggregate that is true if the values differ. Unlike variance, it has no floating-point error."""
    return F.min(value) < F.max(value)
