"""Null-safe arithmetic used by ratios and features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """Keep finite numbers; NaN and infinities become null."""
    col = _col(c)
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """num / den, null on a null or zero denominator and for non-finite results."""
    d = _col(den)
    return finite_or_null(F.when(d != 0, F.try_divide(_col(num), d)))


def signed_log(c: Column | str) -> Column:
    """sign(x) * ln(1 + |x|); null stays null."""
    col = _col(c)
    return finite_or_null(F.signum(col) * F.log1p(F.abs(col)))


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round half away from zero (Spark's ``round``), for doubles."""
    return F.round(_col(c), digits)
