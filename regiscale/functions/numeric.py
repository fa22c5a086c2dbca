"""Numeric expressions that give the same results with and without Spark's ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiscale.functions.lookups import literal_sql
from regiscale.model import AVG, MAX, MIN, ROLLUP_DECIMALS, SUM

# A relative tolerance of a few ULPs of a double, and the magnitude up to which it stays far below the fifth decimal.
_RELATIVE_EPSILON = 2.0**-50
_EPSILON_MAX_MAGNITUDE = 1e8
_ROUNDING_HALF_UNIT = 5e-7


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def round_rollup(value: Column) -> Column:
    """Round half away from zero to the published precision, even if summation error left a value just below a tie."""
    adjusted = F.when(
        F.abs(value) < _EPSILON_MAX_MAGNITUDE, value * (1 + _RELATIVE_EPSILON)
    ).otherwise(value)
    return F.round(adjusted, ROLLUP_DECIMALS)


def truncate(value: Column) -> Column:
    """Truncate toward zero. The result stays a double, so large values cannot overflow."""
    return value - value % 1


def to_whole_count(value: Column) -> Column:
    """Round to six decimals and truncate, so that a count of 0.9999999999 becomes 1."""
    return truncate(value + F.signum(value) * _ROUNDING_HALF_UNIT)


def non_negative(value: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return F.greatest(value, F.lit(0.0))


def allocate_by_weight(
    value: Column, weight: Column, total_weight: Column, num_targets: Column
) -> Column:
    """Return one target's share of ``value``: proportional to its weight, or an equal share if the weights sum to 0."""
    return F.when(total_weight == 0, value / num_targets).otherwise(
        value * (weight / total_weight)
    )


def literal_vector(values: Iterable[float]) -> Column:
    """Return a literal array of doubles."""
    return F.expr(f"CAST({literal_sql(tuple(map(float, values)))} AS array<double>)")


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def aggregate_by(method: Column, value: Column) -> Column:
    """Aggregate ``value`` using each group's ``method``, so that all variables share a single shuffle."""
    return (
        F.when(method == SUM, F.sum(value))
        .when(method == AVG, F.avg(value))
        .when(method == MIN, F.min(value))
        .when(method == MAX, F.max(value))
    )
