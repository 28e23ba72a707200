"""Ranking, calibration, evaluation and report queries over a scored cohort.

A scored cohort is (unitid, as_of_year, s, y).  Without a fitted model the
``stand_in_score`` -- a rounded, bounded function of the three-year revenue
change with many ties -- stands in for a risk score, which keeps every
ranking and metric exactly checkable.  The same operators take model scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exitwatch.config import DEFAULT_MODEL, LOG_COLS
from exitwatch.functions import format_fixed, format_percent, format_thousands, risk_band, safe_div
from exitwatch.operators.drivers import top_driver_names
from exitwatch.operators.metrics import ranking_metrics
from exitwatch.operators.quantiles import quantile_buckets
from exitwatch.operators.ranking import global_rank, ordered_totals
from exitwatch.plans.directory import merge_snapshots
from exitwatch.plans.pipeline import Pipeline
from exitwatch.sources.workspace import cut_lineage


def stand_in_score(revenue_pct: str = "f2d16__pct3"):
    """round(0.5 - 0.5 * p / (1 + |p|), 2), half away from zero, p = revenue change (null as 0)."""
    p = F.coalesce(F.col(revenue_pct), F.lit(0.0))
    return F.round(F.lit(0.5) - F.lit(0.5) * p / (F.lit(1.0) + F.abs(p)), 2)


def scored_cohort(p: Pipeline, as_of: int | None = None) -> DataFrame:
    """Cohort rows of one as-of year with the stand-in score: (unitid, as_of_year, s, y).

    The scored rows are materialised once (a reliable checkpoint), since the
    ranking and quantile queries read them more than once.
    """
    year = as_of or p.params.backtest_as_of
    return cut_lineage(p.cohort_finance.where(F.col("as_of_year") == year).select(
        "unitid", "as_of_year", stand_in_score().alias("s"), F.col("label").alias("y")))


def scored_cohort_with_context(p: Pipeline, as_of: int | None = None) -> DataFrame:
    """The scored cohort together with its 37 features, materialised once."""
    year = as_of or p.params.backtest_as_of
    rows = p.all_features.where(F.col("as_of_year") == year)
    return cut_lineage(rows.select("*", stand_in_score().alias("s"), F.col("label").alias("y")))


def _with_totals(df: DataFrame, y: str = "y") -> DataFrame:
    """Attach n and positives of the whole frame as scalar subqueries (computed once)."""
    return df.select("*", df.select(F.count("*")).scalar().alias("_n"),
                     df.select(F.sum(y)).scalar().alias("_pos"))


def rank_scored(scored: DataFrame, score: str = "s") -> DataFrame:
    """Rank 1..n by score descending, ties by unitid ascending."""
    return global_rank(scored, [F.col(score).desc(), F.col("unitid").asc()], "rank")


def top_scored(scored: DataFrame, k: int, score: str = "s") -> DataFrame:
    """The first k rows of ``rank_scored``, without ranking the others: each task keeps its k best."""
    order = [F.col(score).desc(), F.col("unitid").asc()]
    return scored.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def topk_capture(scored: DataFrame, depths=DEFAULT_MODEL.review_depths, score: str = "s",
                 y: str = "y", reviewed_share: bool = True) -> DataFrame:
    """Exits caught in the top k of the ranked list, hit rate, share of exits, base rate."""
    sums = [F.coalesce(F.sum(F.when(F.col("rank") <= k, F.col(y))), F.lit(0)).alias(f"c{k}") for k in depths]
    agg = top_scored(scored, max(depths), score).agg(*sums).select(
        "*", scored.select(F.count("*")).scalar().alias("n"), scored.select(F.sum(y)).scalar().alias("P"))
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"c{k}").alias("caught"))
                               for k in depths]))
    stacked = agg.select("n", "P", rows.alias("r"))
    n, pos, k, caught = F.col("n"), F.col("P"), F.col("r.k"), F.col("r.caught")
    cols = [k.cast("int").alias("k"), caught.cast("long").alias("caught"),
            (caught / k).alias("hit_rate"),
            F.when(pos > 0, caught / pos).alias("share_of_exits"),
            F.when(n > 0, pos / n).alias("base_rate")]
    if reviewed_share:
        cols.append(F.when(n > 0, F.least(k, n) / n).alias("reviewed_share"))
    return stacked.select(*cols)


def cumulative_gains(scored: DataFrame) -> DataFrame:
    """Exits caught at every rank against the random baseline and the total."""
    cum = ordered_totals(scored, [F.col("s").desc(), F.col("unitid").asc()], ["y"], (), "rank")
    j = _with_totals(cum)
    return j.select(F.col("rank").cast("long").alias("rank"), "unitid", "s",
                    F.col("y_cum").cast("long").alias("caught"),
                    (F.col("rank") * F.col("_pos") / F.col("_n")).alias("baseline"),
                    F.col("_pos").cast("long").alias("total_exits"))


def score_deciles(scored: DataFrame, approximate: bool = False) -> DataFrame:
    """Decile of every scored row (1 = lowest) from interpolated quantile edges."""
    return (quantile_buckets(scored, "s", "decile", approximate=approximate)
            .select("unitid", "s", "decile"))


def decile_rates(scored: DataFrame) -> DataFrame:
    """Exit rate and size of each score decile beside the overall base rate."""
    buckets = _with_totals(quantile_buckets(scored, "s", "decile"))
    return (buckets.where(F.col("decile").isNotNull())
                   .groupBy("decile")
                   .agg(F.count("*").alias("rows"), F.sum("y").cast("long").alias("exits"),
                        F.first("_pos").alias("_pos"), F.first("_n").alias("_n"))
                   .select("decile", "rows", "exits", (F.col("exits") / F.col("rows")).alias("exit_rate"),
                           (F.col("_pos") / F.col("_n")).alias("base_rate")))


def score_histogram(scored: DataFrame, bins: int = 24) -> DataFrame:
    """Counts of exited and surviving rows in equal score bins on [0, 1] (all bins listed)."""
    s = F.col("s")
    b = F.when((s >= 0) & (s <= 1), F.least(F.floor(s * bins) + 1, F.lit(bins)).cast("int"))
    counts = (scored.select(F.col("y").cast("int").alias("y"), b.alias("bin"))
                    .where(F.col("bin").isNotNull() & F.col("y").isNotNull())
                    .groupBy("y", "bin").agg(F.count("*").alias("rows")))
    spark = scored.sparkSession
    grid = spark.range(2 * bins).select((F.col("id") / bins).cast("int").alias("y"),
                                        ((F.col("id") % bins) + 1).cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), ["y", "bin"], "left")
                .select("y", "bin", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def fit_isotonic(points: DataFrame, x: str, y: str):
    """Monotone (non-decreasing) fit of y on x; equal x are pooled first."""
    from pyspark.ml.regression import IsotonicRegression
    data = (points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
                  .groupBy(F.col(x).cast("double").alias("features"))
                  .agg(F.avg(F.col(y).cast("double")).alias("label"),
                       F.count("*").cast("double").alias("weight")))
    return IsotonicRegression(featuresCol="features", labelCol="label", weightCol="weight", isotonic=True).fit(data)


def apply_isotonic(model, df: DataFrame, x: str, out: str) -> DataFrame:
    """Predict with a fitted monotone map: linear between fitted points, clipped outside."""
    staged = df.withColumn("features", F.col(x).cast("double"))
    return model.setPredictionCol(out).transform(staged).drop("features")


def isotonic_calibration(scored: DataFrame) -> DataFrame:
    """Fit the monotone score-to-exit map on the scored rows and apply it to the same rows."""
    model = fit_isotonic(scored, "s", "y")
    return apply_isotonic(model, scored, "s", "calibrated").select("unitid", "s", "y", "calibrated")


def stand_in_drivers(features: DataFrame, as_of: int, k: int = 3) -> DataFrame:
    """Top-k drivers from the six signed-log features used as stand-in attributions."""
    names = [f"log_{c}" for c in LOG_COLS]
    rows = features.where(F.col("as_of_year") == as_of)
    d = top_driver_names([F.col(n) for n in names], names, k)
    return rows.select("unitid", "as_of_year", *[d[i].alias(f"driver_{i + 1}") for i in range(k)])


def revenue_decline_top(p: Pipeline, n: int = 25, as_of: int | None = None) -> DataFrame:
    """The n at-risk entities whose revenue fell fastest (slope over the look-back)."""
    year = as_of or p.params.backtest_as_of
    rows = p.cohort_finance.where((F.col("as_of_year") == year) & F.col("f2d16__slope").isNotNull()).select(
        "unitid", "as_of_year", "f2d16__slope", "f2d16__pct3", "label")
    order = [F.col("f2d16__slope").asc(), F.col("unitid").asc()]
    # A distributed top-n (each task keeps its n best); the window then sees n rows only.
    top = rows.orderBy(*order).limit(n)
    names = p.current.select("unitid", "instnm")
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return (ranked.join(names, "unitid", "left")
                  .select(F.col("rank").cast("int").alias("rank"), "unitid", "instnm",
                          "f2d16__slope", "f2d16__pct3", "label"))


REPORT_COLUMNS = ("rank", "unitid", "instnm", "stabbr", "risk_score", "risk_band", "actual_exit",
                  "operating_margin", "revenue_3y_pct", "enrollment_3y_pct", "tuition_dependence",
                  "endowment_per_student")


def report_watchlist(p: Pipeline, scored: DataFrame, context: DataFrame | None = None,
                     top: int | None = None) -> DataFrame:
    """Ranked report rows: fallback names, a risk band, five indicators and the outcome.

    ``scored`` is (unitid, as_of_year, s, y); only the score source changes
    risk_score, rank and band.  ``context`` holds the cohort's features (by
    default the pipeline's feature rows).  ``top`` asks for the first rows only.
    """
    rows = scored.select("unitid", "as_of_year", "s", "y")
    ranked = top_scored(rows, top) if top else rank_scored(rows)
    names = merge_snapshots(p.current, p.legacy).select("unitid", "instnm", "stabbr")
    keys = ["unitid", "as_of_year"]
    ctx = (context if context is not None else p.all_features).select(
        *keys, "operating_margin__last", "f2d16__pct3", "tuition_dependence",
        "endowment_eoy__last", "total_enrollment__pct3", "total_enrollment__last")
    j = ranked.join(ctx, keys, "left").join(names, "unitid", "left")
    n = F.col("total_enrollment__last")
    return j.select(
        F.col("rank").cast("long").alias("rank"), "unitid", "instnm", "stabbr",
        F.col("s").alias("risk_score"), risk_band("s").alias("risk_band"),
        (F.col("y") == 1).alias("actual_exit"),
        F.col("operating_margin__last").alias("operating_margin"),
        F.col("f2d16__pct3").alias("revenue_3y_pct"),
        F.col("total_enrollment__pct3").alias("enrollment_3y_pct"),
        "tuition_dependence",
        safe_div("endowment_eoy__last", n).alias("endowment_per_student"),
    )


def watchlist_display(report: DataFrame, n: int = 50) -> DataFrame:
    """The first n report rows formatted for reading."""
    top = report.where(F.col("rank") <= n)
    name = F.substring(F.coalesce(F.col("instnm"), F.lit("(name missing)")), 1, 55)
    return top.select(
        "rank", name.alias("name"), F.coalesce("stabbr", F.lit("-")).alias("state"),
        format_fixed(F.bround("risk_score", 3), 3).alias("score"),
        format_percent("operating_margin").alias("op_margin"),
        format_percent("revenue_3y_pct").alias("rev_3y"),
        format_percent("enrollment_3y_pct").alias("enroll_3y"),
        format_percent("tuition_dependence").alias("tuition_dep"),
        format_thousands("endowment_per_student").alias("endow"),
        F.when(F.col("actual_exit"), F.lit("YES")).otherwise(F.lit("no")).alias("closed"),
    )


def ranking_quality(scored: DataFrame) -> DataFrame:
    """n, positives, exact AUC and average precision of the score."""
    return ranking_metrics(scored, "s", "y")

