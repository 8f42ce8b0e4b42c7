"""Helpers for rounding and formatting numbers in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, format_string, lit, try_divide, when

from reelscore.functions.columns import ColumnLike, as_column

EPSILON = 1e-9


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with exactly 0 to remove floating-point noise."""
    return when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def rounded_mean(total: ColumnLike, count: ColumnLike) -> Column:
    """Return ``total / count`` rounded half to even to two decimals, or 0.0 if the count is zero.

    Scaling before dividing keeps ties exact: 267.5 is exactly representable in floating point, but 2.675 is not.
    """
    return coalesce(bround(try_divide(as_column(total) * 100.0, count)) / 100, lit(0.0))


def format_fixed_point(value: ColumnLike, decimals: int) -> Column:
    """Format a number with exactly ``decimals`` decimal places, rounding half to even. Nulls are preserved."""
    value = as_column(value).cast("double")
    return when(
        value.isNotNull(), format_string(f"%.{decimals}f", bround(value, decimals))
    )
