"""Exact ratios and dispersion statistics computed from integer and decimal sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName, as_column


def integer_divide(numerator: ColumnOrName, denominator: ColumnOrName | int) -> Column:
    """Return the quotient as a bigint, truncated towards zero."""
    if isinstance(denominator, int):
        denominator = F.lit(denominator)
    return F.call_function("div", numerator, denominator)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Return the exact quotient rounded half away from zero, as a double.

    A zero denominator returns null. Spark's decimal division already rounds its last digit, so
    rounding again can be off by one. Truncating to one extra digit avoids this double rounding.
    """
    scale = 10 ** (decimals + 1)
    truncated = integer_divide(as_column(numerator) * scale, F.nullifzero(denominator))
    return F.round(truncated, -1) / scale


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimal places."""
    return rounded_ratio(as_column(part) * 100, total, 2)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert to whole cents, as a decimal whose squares can be summed without overflow."""
    return (as_column(amount) * 100).cast("decimal(14,0)")


def comoment(count: str, sum_x: str, sum_y: str, sum_xy: str) -> Column:
    """Compute the sum of (x - mean x) * (y - mean y) from exact decimal sums of integers.

    The integer parts of the means are subtracted exactly. This avoids catastrophic cancellation
    in floating point, and the result is exactly zero when x and y are the same constant.
    """
    int_mean_x, int_mean_y = (
        integer_divide(total, count).cast("decimal(14,0)") for total in (sum_x, sum_y)
    )
    remainder_x, remainder_y = (F.col(total) % F.col(count) for total in (sum_x, sum_y))
    shifted_sum_xy = (
        F.col(sum_xy) - int_mean_x * F.col(sum_y) - int_mean_y * remainder_x
    )
    return shifted_sum_xy.cast("double") - remainder_x.cast(
        "double"
    ) * remainder_y / F.col(count)
