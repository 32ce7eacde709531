"""Ratio expressions with explicit behaviour on an empty denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_or_zero(n: Column | str, d: Column | str) -> Column:
    """``n / d * 100``, or 0 when ``d`` is 0 or missing."""
    n, d = _col(n), _col(d)
    return F.when(d > 0, n.cast("double") / d * F.lit(100.0)).otherwise(F.lit(0.0))


def percent_or_null(n: Column | str, d: Column | str) -> Column:
    """``n / d * 100``, or NULL when ``d`` is 0 or missing."""
    n, d = _col(n), _col(d)
    return F.try_divide(n.cast("double"), d) * F.lit(100.0)
