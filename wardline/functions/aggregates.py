"""Aggregates and arithmetic shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def distinct_sketch(values: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values in a column of any type."""
    return F.hll_sketch_agg(
        F.when(values.isNotNull(), F.xxhash64(values)), _HLL_PRECISION
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient without losing precision on large values."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_percent_of(count: Column, percent: int) -> Column:
    """Return the given percentage of a count, rounded up."""
    return integer_divide(count * percent + 99, 100)


def pearson(covariance: Column, variance_a: Column, variance_b: Column) -> Column:
    """Return the correlation, or null for zero variance (where ``F.corr`` fails in ANSI mode)."""
    return F.try_divide(
        covariance.cast("double"), F.sqrt(variance_a) * F.sqrt(variance_b)
    )
