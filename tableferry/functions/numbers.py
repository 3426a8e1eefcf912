"""Numeric expressions that preserve precision for large keys and amounts and handle empty groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control totals use Spark's maximum decimal precision and a scale of 4.
TOTAL_TYPE = "decimal(38,4)"


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor. Avoids doubles, which lose precision for keys beyond 2^53."""
    truncated_quotient = F.call_function("div", value, F.lit(divisor))
    return truncated_quotient - (value % divisor < 0).cast("int")


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def control_total(amount: Column) -> Column:
    """Aggregate function: return the exact decimal sum of the non-null amounts, or 0 if there are none."""
    return sum_or_zero(amount.cast(TOTAL_TYPE))


def percent(value: Column, total: Column) -> Column:
    """Return ``value`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(value.cast("double") * 100, total)
