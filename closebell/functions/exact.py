"""Exact arithmetic on money and percentages.

Doubles can round exact ties the wrong way, and Spark's decimal ``avg`` returns an already
rounded result. Decimals are therefore converted to unscaled integers, divided once, and
rounded half away from zero. Results don't depend on partitioning.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Return a ``Column`` given a column or a column name."""
    return F.col(value) if isinstance(value, str) else value


def to_wide_decimal(value: Column | str) -> Column:
    """Cast a bigint to a decimal so that its sums and products can exceed 64 bits."""
    return as_column(value).cast("decimal(19,0)")


def to_unscaled(value: Column | str, scale: int) -> Column:
    """Convert a decimal with the given ``scale`` to its unscaled bigint: 12.34 becomes 1234."""
    return (as_column(value) * 10**scale).cast("bigint")


def from_unscaled(unscaled: Column | str, scale: int, precision: int) -> Column:
    """Convert an unscaled bigint to ``decimal(precision, scale)``, inverting :func:`to_unscaled`."""
    return (to_wide_decimal(unscaled) * Decimal(1).scaleb(-scale)).cast(
        f"decimal({precision},{scale})"
    )


def divide_truncated(numerator: Column, denominator: Column) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", numerator, denominator)


def divide_half_up(numerator: Column, denominator: Column) -> Column:
    """Divide integers, rounding half away from zero to a bigint. Division by zero returns null."""
    rounding_offset = F.when(numerator < 0, -F.abs(denominator)).otherwise(
        F.abs(denominator)
    )
    return divide_truncated(
        numerator * 2 + rounding_offset, F.nullifzero(denominator) * 2
    )


def exact_mean(value: Column | str, scale: int = 4, precision: int = 8) -> Column:
    """Aggregate a decimal with the given ``scale`` to its mean, rounded once to the same scale."""
    unscaled_sum = F.sum(as_column(value)) * 10**scale
    return from_unscaled(divide_half_up(unscaled_sum, F.count(value)), scale, precision)


def percent_change_unscaled(current: Column, previous: Column) -> Column:
    """Return the percent change between two unscaled stored prices, rounded to 4 decimal places."""
    return from_unscaled(divide_half_up((current - previous) * 10**6, previous), 4, 20)


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Return the unrounded percent change between decimals; null if ``previous`` is null or zero."""
    current = as_column(current)
    previous = as_column(previous)
    return F.try_divide(
        ((current - previous) * 100).cast("double"), previous.cast("double")
    )


def sample_variance(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample variance of integers from exact sums; null for fewer than two values.

    Equal variances produce equal doubles, so they tie when ranked. Only sums beyond 38
    digits fall back to floating point.
    """
    exact = F.try_subtract(
        F.try_multiply(to_wide_decimal(count), sum_squares),
        F.try_multiply(total, total),
    )
    approximate = count * sum_squares.cast("double") - F.pow(total, 2)
    denominator = count.cast("double") * (count - 1)
    return F.when(
        count > 1, F.coalesce(exact.cast("double"), approximate) / denominator
    )


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    value = as_column(value)
    # Spark orders NaN above infinity, so one comparison covers NaN and both infinities.
    return F.when(F.abs(value) < float("inf"), value)


def cents_to_rands(cents: Column | str) -> Column:
    """Convert a decimal price from cents to rands losslessly, increasing its scale by two."""
    return as_column(cents) * Decimal("0.01")
