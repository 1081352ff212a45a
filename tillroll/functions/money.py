"""Money arithmetic and rounding.

Money is summed as decimals, so totals never depend on partitioning. Means
and ratios are taken in doubles from exact sums and then rounded:

* ``half_even(x, d)`` rounds half to even, as NumPy's ``rint`` does;
* ``half_up(x, d)`` rounds half away from zero, as SQL ``ROUND`` does.

Both scale by ``10**d`` and round to a whole number, which keeps Spark and
other SQL engines in agreement on doubles that print as an exact half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import MONEY


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def half_even(col: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, ties to even."""
    scale = float(10**digits)
    return F.rint(_c(col).cast("double") * scale) / scale


def half_up(col: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, ties away from zero."""
    scale = float(10**digits)
    return F.round(_c(col).cast("double") * scale, 0) / scale


def line_revenue(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Quantity times unit price, rounded half-even to cents as an exact decimal."""
    return F.bround(F.col(quantity) * F.col(price), 2).cast(MONEY)


def exact_mean(col: Column | str) -> Column:
    """Mean of a decimal or integer column as its exact sum over its count (null if none).

    Unlike averaging doubles, the result does not depend on the order in
    which partitions are summed, so rounding it is repeatable.
    """
    return ratio(F.sum(_c(col)), F.count(_c(col)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
