"""Keep the latest version of each key.

Revisions of a record arrive later with the same key.  The winner per key is
the row with the greatest arrival time; exact repeats collapse, and distinct
rows that tie on arrival resolve to the greatest full row, so reruns agree.

This is one grouped ``max`` over a struct whose first field is the arrival
time.  Unlike a ``row_number`` window it aggregates partially on the map side,
so a key holding a large share of all rows is reduced in every task before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   value_cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_col``.

    Output columns: ``keys``, ``order_col``, then ``value_cols`` (default: all
    other columns, in input order).
    """
    keys = list(keys)
    if value_cols is None:
        value_cols = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col).alias(order_col),
                      *[F.col(c).alias(c) for c in value_cols])
    return (df.groupBy(*keys)
              .agg(F.max(packed).alias("_latest"))
              .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [order_col, *value_cols]]))


def latest_non_null_aggs(order_col: str, value_cols: Sequence[str]) -> list:
    """Aggregates that give each column's value at the greatest ``order_col`` where it is non-null.

    Columns are resolved independently, so a key keeps the newest known value of every
    attribute (a newer snapshot wins, older ones fill its gaps).
    """
    return [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c)
            for c in value_cols]
