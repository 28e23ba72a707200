"""Quantiles and quantile buckets.

``exact_quantiles`` interpolates linearly between order statistics (position
``p * (n - 1)`` from 0), the convention of most data-frame libraries; Spark's
``percentile`` aggregate computes exactly that.  It keeps each group's distinct
values in memory, so for very large inputs ``approx_quantiles`` trades a stated
rank error for bounded memory (Greenwald-Khanna style sketches, merged across
partitions).

``quantile_buckets`` assigns deciles the way ``qcut(..., duplicates='drop')``
does: repeated edges are merged, bucket b covers (edge b, edge b+1], and the
first bucket also includes its lower edge.  The edges are one small row (at most
``len(probs)`` values) and are inlined as literals, so bucketing is a narrow map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exitwatch.sources.workspace import cut_lineage

DECILE_PROBS = tuple(i / 10 for i in range(11))


def exact_quantiles(value: Column | str, probs: Sequence[float]) -> Column:
    """Aggregate: array of interpolated quantiles of the non-null values."""
    v = F.col(value) if isinstance(value, str) else value
    return F.percentile(v.cast("double"), list(probs))


def approx_quantiles(value: Column | str, probs: Sequence[float], accuracy: int = 10000) -> Column:
    """Aggregate: array of approximate quantiles; rank error at most n / accuracy."""
    v = F.col(value) if isinstance(value, str) else value
    return F.percentile_approx(v.cast("double"), list(probs), accuracy)


def distinct_edges(edges: Sequence[float | None]) -> list[float]:
    """Sorted edges with repeats removed (nulls dropped)."""
    out: list[float] = []
    for e in sorted(x for x in edges if x is not None):
        if not out or e != out[-1]:
            out.append(e)
    return out


def bucket_by_edges(value: Column | str, edges: Sequence[float]) -> Column:
    """Bucket number 1..len(edges)-1 for (edge b, edge b+1], the first including its lower edge.

    Null when fewer than two distinct edges exist or the value lies outside them.
    """
    v = F.col(value) if isinstance(value, str) else value
    if len(edges) < 2:
        return F.lit(None).cast("int")
    inner = edges[1:-1]
    count_below = sum((F.when(v > F.lit(e), 1).otherwise(0) for e in inner), F.lit(0))
    inside = (v >= F.lit(edges[0])) & (v <= F.lit(edges[-1]))
    return F.when(inside, (count_below + 1).cast("int"))


def quantile_edges(df: DataFrame, value: str, probs: Sequence[float] = DECILE_PROBS,
                   approximate: bool = False, accuracy: int = 10000) -> list[float]:
    """Distinct quantile edges of ``value`` (a single small aggregate row)."""
    if approximate:
        row = df.agg(approx_quantiles(value, probs, accuracy).alias("q")).first()
        return distinct_edges(row["q"] or [])
    # At most len(probs) rows reach the driver.
    rows = exact_quantile_table(df, [], value, probs).collect()
    return distinct_edges([r["q"] for r in rows])


def quantile_buckets(df: DataFrame, value: str, out_col: str = "decile",
                     probs: Sequence[float] = DECILE_PROBS, approximate: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """Add ``out_col``: the quantile bucket of ``value`` (1 = lowest)."""
    edges = quantile_edges(df, value, probs, approximate, accuracy)
    return df.withColumn(out_col, bucket_by_edges(value, edges))


def exact_quantile_table(df: DataFrame, group_cols: Sequence[str], value: str,
                         probs: Sequence[float], accuracy: int = 100000) -> DataFrame:
    """Exact interpolated quantiles per group without holding a large group's values in one task.

    Returns (group..., p, n, q).  For each group and probability p the target
    order statistics are ranks floor(p(n-1)) and ceil(p(n-1)) (0-based).
    1. An approximate sketch (rank error at most n / accuracy) brackets each
       target between two values whose ranks safely enclose it.
    2. Rows below the bracket are only counted; rows inside it are reduced to
       (value, count) pairs -- ties collapse in a partial aggregation, so a
       value shared by a third of the rows is one pair.
    3. A running count over the few distinct values inside each bracket finds
       the two order statistics, and q interpolates linearly between them.
    Work per bracket is about 2 * slack / accuracy of the group's rows.
    """
    g = list(group_cols)
    slack = 4.0 / accuracy
    probs = [float(p) for p in probs]
    v = F.col(value).cast("double")
    clean = df.select(*g, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    lo_p = [max(0.0, p - slack) for p in probs]
    hi_p = [min(1.0, p + slack) for p in probs]
    sketch = clean.groupBy(*g).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_v", lo_p, accuracy).alias("_lo"),
        F.percentile_approx("_v", hi_p, accuracy).alias("_hi"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    brackets = sketch.select(
        *g, "_n", F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                                            F.col("_lo").alias("lo"), F.col("_hi").alias("hi"))),
        "_min", "_max")
    # The sketch's rank error is at most n / accuracy = slack * n / 4, so its values at
    # p -/+ slack enclose both target ranks once slack * n >= 4.  Smaller groups (fewer
    # than 4 / slack rows) and the extreme probabilities use the observed range instead.
    small = F.col("_n") * slack < 4
    brackets = brackets.select(
        *g, "_n", F.col("col.p").alias("p"),
        F.when(small | (F.col("col.p") - slack <= 0), F.col("_min")).otherwise(F.col("col.lo")).alias("lo"),
        F.when(small | (F.col("col.p") + slack >= 1), F.col("_max")).otherwise(F.col("col.hi")).alias("hi"))
    # Computed once: a sketch made anew for each branch below could give other brackets.
    brackets = cut_lineage(brackets)
    if g:
        # One small row per (group, p): broadcast to every row of its group.
        tagged = clean.join(F.broadcast(brackets), g, "inner")
    else:
        # A single group has at most len(probs) brackets: inline them as literals.
        rows = brackets.collect()
        tagged = clean.select("_v", F.explode(F.array(*[
            F.struct(F.lit(r["p"]).alias("p"), F.lit(r["lo"]).alias("lo"), F.lit(r["hi"]).alias("hi"))
            for r in rows])).alias("_b")).select("_v", "_b.p", "_b.lo", "_b.hi")
    below = (tagged.where(F.col("_v") < F.col("lo"))
                   .groupBy(*g, "p").agg(F.count("*").alias("_below")))
    inside = (tagged.where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
                    .groupBy(*g, "p", "_v").agg(F.count("*").alias("_c")))
    w = Window.partitionBy(*g, "p").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = inside.withColumn("_cum", F.sum("_c").over(w))
    j = (cum.join(brackets.select(*g, "p", "_n"), [*g, "p"], "inner")
            .join(below, [*g, "p"], "left")
            .withColumn("_start", F.coalesce("_below", F.lit(0)) + F.col("_cum") - F.col("_c")))
    pos = F.col("p") * (F.col("_n") - 1)
    r_lo, r_hi = F.floor(pos), F.ceil(pos)
    # A distinct value covers ranks [_start, _start + _c - 1].

    def covers(r):
        return (F.col("_start") <= r) & (r <= F.col("_start") + F.col("_c") - 1)

    picked = j.groupBy(*g, "p").agg(
        F.first("_n").alias("n"),
        F.max(F.when(covers(r_lo), F.col("_v"))).alias("_a"),
        F.max(F.when(covers(r_hi), F.col("_v"))).alias("_b"),
        F.first(pos).alias("_pos"))
    frac = F.col("_pos") - F.floor("_pos")
    return picked.select(*g, "p", "n", (F.col("_a") + (F.col("_b") - F.col("_a")) * frac).alias("q"))
