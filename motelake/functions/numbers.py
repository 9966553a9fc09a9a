"""Numeric helpers for reports: rounding, percentages, correlation and size formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits of a computed mean beyond this many decimal places are treated as floating-point error.
_SIGNIFICANT_DECIMALS = 10

# Size units in powers of 1,024, and the threshold for switching to the next unit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
SIZE_UNIT_LIMIT = 10_240


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a floating-point result to ``decimals`` places, half away from zero.

    A mean of 21.15 may be computed as 21.149999999999999, depending on summation order.
    Removing that floating-point error first gives 21.2 regardless of partitioning.
    """
    return F.round(F.round(value, _SIGNIFICANT_DECIMALS), decimals)


def rounded_mean(column: str, decimals: int) -> Column:
    """Aggregate function: return the mean, rounded to ``decimals`` places."""
    return round_half_up(F.avg(column), decimals)


def integer_mean(column: str) -> Column:
    """Aggregate function: return the mean of an integer column as an integer, rounded half away from zero."""
    return F.round(F.avg(column)).cast("int")


def avg_min_max(column: str, suffix: str, decimals: int) -> list[Column]:
    """Return the rounded aggregates ``avg_<suffix>``, ``min_<suffix>`` and ``max_<suffix>``."""
    return [
        rounded_mean(column, decimals).alias(f"avg_{suffix}"),
        F.round(F.min(column), decimals).alias(f"min_{suffix}"),
        F.round(F.max(column), decimals).alias(f"max_{suffix}"),
    ]


def is_finite(column: str) -> Column:
    """Return whether a value is usable as model input: not null, NaN or infinite."""
    return F.abs(column) < float("inf")


def has_multiple_values(column: Column | str) -> Column:
    """Aggregate function: return whether a group has at least two distinct values.

    Standard deviation is unreliable here: merged across partitions, it is not always exactly 0 for equal values.
    """
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Aggregate function: return the Pearson correlation of rows with both values, or null if either is constant."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded to two decimal places, or null if ``total`` is 0."""
    return F.round(F.try_divide(part * 100.0, total), 2)


def pretty_size(size: Column) -> Column:
    """Format a byte count as a string such as ``734 kB``, using the smallest unit that keeps it below 10,240."""
    candidates = []
    for power, unit in enumerate(SIZE_UNITS):
        scaled_size = F.round(size / 1024**power).cast("bigint")
        formatted = F.concat(scaled_size.cast("string"), F.lit(f" {unit}"))
        candidates.append(
            formatted
            if unit == SIZE_UNITS[-1]
            else F.when(scaled_size < SIZE_UNIT_LIMIT, formatted)
        )
    return F.coalesce(*candidates)


def six_decimals(value: Column | str) -> Column:
    """Format a number with exactly six decimal places, rounding half to even and omitting the sign on zero."""
    # Unlike `bround`, `format_number` rounds the exact binary value rather than its shortest decimal representation.
    return F.regexp_replace(F.format_number(value, 6), r",|^-(?=0\.0+$)", "")
