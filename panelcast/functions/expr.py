"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def nan_to_null(x) -> Column:
    """NaN becomes NULL; NULL stays NULL. Pandas-style inputs mark gaps with NaN,
    and ``NaN > t`` is true in Spark, so gaps must be NULL before comparisons."""
    c = _c(x)
    return F.when(~F.isnan(c), c)


def round3(x) -> Column:
    """Round to 3 decimals, half to even on the binary value (like NumPy's
    ``round``): ``rint(x * 1000) / 1000``."""
    return F.rint(_c(x) * F.lit(1000.0)) / F.lit(1000.0)


def ratio3(n, d) -> Column:
    """``n / d`` rounded to 3 decimals, or 0 when ``d`` is 0 or NULL-free zero."""
    n, d = _c(n), _c(d)
    return F.when(d == 0, F.lit(0.0)).otherwise(round3(n.cast("double") / d.cast("double")))


def safe_pct_change(x, prev) -> Column:
    """``x / prev - 1``; NULL when ``prev`` is 0 or either side is NULL."""
    return F.try_divide(_c(x), _c(prev)) - F.lit(1.0)


def direction_label(target) -> Column:
    """1 when the return is at least 0 (zero counts as up), 0 below, NULL if NULL."""
    t = _c(target)
    return F.when(t >= 0, F.lit(1)).when(t < 0, F.lit(0)).cast("int")


def weekday_monday0(date) -> Column:
    """Day of week with Monday = 0 through Sunday = 6."""
    return F.weekday(_c(date)).cast("int")
