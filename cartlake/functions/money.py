"""Money arithmetic: exact sums and means, rounding, guarded ratios.

Sums of doubles depend on the order rows arrive in, which differs between
runs and partitionings.  ``exact_sum`` adds the values as decimals with six
places, so the total is the same however Spark splits the work, and returns
a double.  Values too large for that (from ``DECIMAL_LIMIT`` on) are added as
doubles.  Money is then rounded to cents, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

EXACT = "decimal(28,6)"
# Sums of 10^14 values below this fit the 38 digits of a decimal sum.
DECIMAL_LIMIT = 1e18


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c) -> Column:
    """The value, or NULL when it is NaN or infinite."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def round_money(c) -> Column:
    """Round to 2 decimals, halves away from zero, on the scaled value."""
    return F.round(_col(c) * 100) / 100


def exact_sum(c, over: WindowSpec | None = None) -> Column:
    """Sum of a double column, as a double; order-independent below ``DECIMAL_LIMIT``."""
    x = _col(c).cast("double")
    ordinary = F.sum(F.when(F.abs(x) < DECIMAL_LIMIT, x).cast(EXACT))
    extreme = F.sum(F.when(F.abs(x) >= DECIMAL_LIMIT, x))
    if over is not None:
        ordinary, extreme = ordinary.over(over), extreme.over(over)
    ordinary = ordinary.cast("double")
    return F.coalesce(ordinary + extreme, ordinary, extreme)


def exact_mean(c) -> Column:
    """Order-independent mean of the non-NULL values; NULL when there are none."""
    x = _col(c)
    return F.try_divide(exact_sum(x), F.count(x))


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator), _col(denominator))
