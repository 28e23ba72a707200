"""Point-in-time look-back aggregates for many as-of years in one pass.

A panel row of year y feeds the windows of the as-of years a with
``a - lookback < y <= a``.  Instead of one scan and one aggregation per as-of
year, each row is copied to the (at most ``lookback``) as-of years it serves
and a single ``groupBy(entity, as_of_year)`` computes every window at once.
Rows after an as-of year never reach its window, so features cannot leak the
future.

Per column the aggregates are null-aware: the latest non-null value, the mean,
the least-squares slope against the period and the relative change from the
first to the last non-null value.  All are declarative aggregates, so Spark
aggregates partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exitwatch.functions import safe_div


def explode_to_as_of(panel: DataFrame, as_of_years: Sequence[int], lookback: int,
                     period: str = "year") -> DataFrame:
    """Copy each row to every as-of year whose look-back window contains its period."""
    years = sorted(set(as_of_years))
    serves = F.filter(F.array(*[F.lit(a) for a in years]),
                      lambda a: (F.col(period) <= a) & (F.col(period) > a - lookback))
    return (panel.where(F.col(period).between(years[0] - lookback + 1, years[-1]))
                 .withColumn("as_of_year", F.explode(serves)))


def last_value(c: str, period: str = "year") -> Column:
    """Value at the latest period where ``c`` is non-null."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(period)))


def first_value(c: str, period: str = "year") -> Column:
    """Value at the earliest period where ``c`` is non-null."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(period)))


def slope(c: str, period: str = "year") -> Column:
    """Least-squares slope of ``c`` against the period; null under two points."""
    return F.regr_slope(F.col(c), F.col(period).cast("double"))


def pct_change_parts(c: str, period: str = "year") -> list[Column]:
    """Aggregates needed by ``pct_change``: first, last and count of non-null values."""
    return [first_value(c, period).alias(f"_{c}__first"),
            last_value(c, period).alias(f"_{c}__lastv"),
            F.count(F.col(c)).alias(f"_{c}__n")]


def pct_change(c: str) -> Column:
    """(last - first) / |first| over non-null points; null under two points or a zero first."""
    first, last, n = F.col(f"_{c}__first"), F.col(f"_{c}__lastv"), F.col(f"_{c}__n")
    return F.when(n >= 2, safe_div(last - first, F.abs(first)))
