"""Global ranks and running totals without a single-partition window.

A window without ``partitionBy`` moves every row into one task.  Here the
order is established by Spark's range-partitioned sort instead: after
``orderBy`` every partition holds one contiguous slice of the order, and
``monotonically_increasing_id`` numbers the rows of each slice in order
(partition index in the high bits, position in the low 33 bits).  The slice is
materialised with a reliable checkpoint so both uses below see the same
numbering.  Per-slice counts and sums (one row per slice and group, a size
bounded by the number of partitions times groups) give each slice its offset;
the offsets are broadcast back.  Within a slice, running sums are an ordinary window
partitioned by slice.

Ties in the order are broken by the caller's order columns; the ranks are
unique (1..n within a group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exitwatch.sources.workspace import cut_lineage

_LOW_BITS = (1 << 33) - 1


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ordered_totals(df: DataFrame, order_cols: Sequence, sum_cols: Sequence[str] = (),
                   group_cols: Sequence[str] = (), rank_col: str = "rank",
                   suffix: str = "_cum") -> DataFrame:
    """Add ``rank_col`` (1..n in order, per group) and inclusive running sums ``<c><suffix>``.

    ``order_cols`` must order the rows totally within a group (add a unique
    key as the last tie-break).
    """
    group_cols = list(group_cols)
    sum_cols = list(sum_cols)
    ordered = (df.orderBy(*_as_cols(group_cols), *_as_cols(order_cols))
                 .withColumn("_pos", F.monotonically_increasing_id()))
    staged = cut_lineage(ordered)
    staged = (staged.withColumn("_part", F.shiftright("_pos", 33))
                    .withColumn("_local", F.col("_pos").bitwiseAND(F.lit(_LOW_BITS))))
    keys = ["_part", *group_cols]
    per_part = staged.groupBy(*keys).agg(F.count("*").alias("_n"),
                                        F.min("_local").alias("_first"),
                                        *[F.sum(c).alias(f"_s_{c}") for c in sum_cols])
    offsets = _offsets(per_part, keys, group_cols, sum_cols)
    j = staged.join(F.broadcast(offsets), keys, "inner")
    within = (Window.partitionBy(*keys).orderBy("_local")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = j.withColumn(rank_col, F.col("_off_n") + F.col("_local") - F.col("_first") + 1)
    if sum_cols:
        # Positions are consecutive inside a slice, so a slice-local window is enough.
        out = out.select("*", *[(F.col(f"_off_{c}") + F.sum(c).over(within)).alias(f"{c}{suffix}")
                                for c in sum_cols])
    drop = ["_pos", "_part", "_local", "_first", "_off_n", *[f"_off_{c}" for c in sum_cols]]
    return out.drop(*drop)


def _offsets(per_part: DataFrame, keys, group_cols, sum_cols) -> DataFrame:
    """Exclusive running totals of the per-slice counts and sums, per group."""
    if group_cols:
        before = (Window.partitionBy(*group_cols).orderBy("_part")
                  .rowsBetween(Window.unboundedPreceding, -1))
        return per_part.select(
            *keys, "_first",
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
            *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
              for c in sum_cols])
    # One row per slice: the table is bounded by the partition count, so the
    # offsets are summed on the driver and broadcast back.
    rows = sorted(per_part.collect(), key=lambda r: r["_part"])
    out, run = [], {"_n": 0, **{c: 0 for c in sum_cols}}
    for r in rows:
        out.append((r["_part"], r["_first"], run["_n"], *[run[c] for c in sum_cols]))
        run["_n"] += r["_n"]
        for c in sum_cols:
            run[c] += r[f"_s_{c}"] or 0
    sum_types = {f.name: f.dataType for f in per_part.schema.fields}
    schema = T.StructType(
        [T.StructField("_part", T.LongType()), T.StructField("_first", T.LongType()),
         T.StructField("_off_n", T.LongType())]
        + [T.StructField(f"_off_{c}", sum_types[f"_s_{c}"]) for c in sum_cols])
    return per_part.sparkSession.createDataFrame(out, schema)


def global_rank(df: DataFrame, order_cols: Sequence, rank_col: str = "rank") -> DataFrame:
    """Unique ranks 1..n in the given total order."""
    return ordered_totals(df, order_cols, (), (), rank_col)
