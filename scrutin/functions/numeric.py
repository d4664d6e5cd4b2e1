"""Numeric column functions: half-to-even rounding, safe ratios and means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(x, digits: int) -> Column:
    """Round half to even at ``digits`` decimals the way NumPy does: rint(x * 10^d) / 10^d.

    Spark's ``round`` rounds half away from zero and ``bround`` works on the exact decimal
    expansion, so 1/32 at 4 decimals would give 0.0313 with ``round``; this gives 0.0312.
    """
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def safe_ratio(num, den) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def row_mean(cols) -> Column:
    """Mean of the non-null columns; all null gives null."""
    arr = F.array_compact(F.array(*[_col(c).cast("double") for c in cols]))
    return F.try_divide(F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v), F.size(arr))


def exact_mean_round_even(x, digits: int, input_digits: int = 6) -> Column:
    """Aggregate: mean of ``x`` rounded half to even at ``digits``, independent of summation order.

    Values are taken as integers at ``input_digits`` decimals, summed exactly as longs, and the
    quotient is rounded half to even with integer arithmetic, so a mean that lands exactly on
    a tie rounds the same way whatever order the partial sums were combined in.
    """
    v = _col(x)
    k = F.rint(v * F.lit(float(10 ** input_digits))).cast("long")
    s = F.sum(k)
    n = F.count(v)
    d = n * F.lit(10 ** (input_digits - digits))
    r = F.pmod(s, d)
    q = (s - r).cast("long") / d
    up = F.when(2 * r > d, 1).when(2 * r < d, 0).otherwise(F.pmod(q.cast("long"), F.lit(2)))
    return F.when(n > 0, (q + up) / F.lit(float(10 ** digits)))
