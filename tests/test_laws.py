"""Laws of the queries whose exact output is open: approximations, folds, ranks, formats."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from exitwatch.config import MODEL_READY_MEASURES
from exitwatch.operators.ranking import global_rank, ordered_totals
from exitwatch.plans.model import _greedy_class_plan
from exitwatch.plans import jobs
from exitwatch.plans.model import entity_folds
from exitwatch.plans.pipeline import Pipeline


def test_approx_entities_within_two_percent(spark):
    folder = data_dir("sf0.01")
    got = jobs.approx_entities_by_year(spark, folder).toPandas().set_index("year")
    exact = (Pipeline(spark, folder).enrollment_counts.groupBy("year")
             .agg(F.count("*").alias("rows"), F.count_distinct("unitid").alias("n")).toPandas()
             .set_index("year"))
    assert (got["rows"] == exact["rows"]).all()
    rel = (got["entities_approx"] - exact["n"]).abs() / exact["n"]
    assert (rel <= 0.05).all() and (rel <= 0.02).mean() >= 0.95


def test_approx_quartiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = jobs.approx_measure_quartiles(spark, folder).toPandas().set_index("measure")
    mr = Pipeline(spark, folder).model_ready.select(*MODEL_READY_MEASURES).toPandas()
    for m in MODEL_READY_MEASURES:
        vals = np.sort(mr[m].dropna().to_numpy())
        n = len(vals)
        assert got.loc[m, "n"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = got.loc[m, col]
            lo, hi = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right") - 1
            target = p * (n - 1)
            assert q in vals and (lo - 0.01 * n <= target <= hi + 0.01 * n), (m, p, q)


def test_folds_keep_entities_whole_and_balanced(spark):
    m = Pipeline(spark, data_dir("sf0.01")).training_matrix
    folds = entity_folds(m).toPandas()
    assert folds["unitid"].is_unique
    totals = folds.groupby("fold")["rows"].sum()
    assert len(totals) == 5 and totals.max() - totals.min() <= 4
    # The same picks as the one-by-one rule: largest first, to the fold with the fewest rows.
    t, expected = [0] * 5, {}
    for u, r in folds.sort_values(["rows", "unitid"], ascending=[False, True])[["unitid", "rows"]].itertuples(index=False):
        f = min(range(5), key=lambda i: (t[i], i))
        expected[u] = f
        t[f] += r
    assert all(expected[u] == f for u, f in zip(folds["unitid"], folds["fold"]))
    again = entity_folds(m).toPandas().sort_values("unitid").reset_index(drop=True)
    assert again.equals(folds.sort_values("unitid").reset_index(drop=True))


@pytest.mark.parametrize("partitions", [1, 7])
def test_global_rank_and_running_sums_match_brute_force(spark, partitions):
    rng = np.random.default_rng(3)
    n = 500
    pdf = pd.DataFrame({"unitid": np.arange(n, dtype=np.int64), "g": rng.integers(0, 3, n),
                        "s": rng.integers(0, 20, n) / 10.0, "y": rng.integers(0, 2, n)})
    df = spark.createDataFrame(pdf).repartition(partitions)
    got = ordered_totals(df, [F.col("s").desc(), F.col("unitid").asc()], ["y"], ["g"], "rank").toPandas()
    exp = pdf.sort_values(["g", "s", "unitid"], ascending=[True, False, True]).copy()
    exp["rank"] = exp.groupby("g").cumcount() + 1
    exp["y_cum"] = exp.groupby("g")["y"].cumsum()
    merged = got.merge(exp, on="unitid", suffixes=("", "_e"))
    assert (merged["rank"] == merged["rank_e"]).all() and (merged["y_cum"] == merged["y_cum_e"]).all()
    plain = global_rank(df, [F.col("s").desc(), F.col("unitid").asc()]).toPandas()
    assert sorted(plain["rank"]) == list(range(1, n + 1))


def test_watchlist_display_formats(spark):
    folder = data_dir("sf0.001")
    shown = jobs.watchlist_display(spark, folder).toPandas().set_index("rank")
    report = jobs.report_watchlist(spark, folder).toPandas().set_index("rank")
    assert list(shown.index) == list(range(1, min(50, len(report)) + 1))

    def pct(v):
        return "-" if v is None or pd.isna(v) else f"{v * 100:+.0f}%"

    def dollars(v):
        return "-" if v is None or pd.isna(v) else f"${v / 1000:,.0f}k"

    for rank, row in shown.iterrows():
        src = report.loc[rank]
        name = src["instnm"] if isinstance(src["instnm"], str) else "(name missing)"
        assert row["name"] == name[:55]
        assert row["state"] == (src["stabbr"] if isinstance(src["stabbr"], str) else "-")
        assert row["score"] == f"{src['risk_score']:.3f}"
        assert row["op_margin"] == pct(src["operating_margin"])
        assert row["rev_3y"] == pct(src["revenue_3y_pct"])
        assert row["enroll_3y"] == pct(src["enrollment_3y_pct"])
        assert row["tuition_dep"] == pct(src["tuition_dependence"])
        assert row["endow"] == dollars(src["endowment_per_student"])
        assert row["closed"] == ("YES" if src["actual_exit"] else "no")


def test_approx_deciles_move_only_at_edges(spark):
    folder = data_dir("sf0.01")
    a = jobs.approx_score_deciles(spark, folder).toPandas().set_index("unitid")
    e = jobs.score_deciles(spark, folder).toPandas().set_index("unitid")
    assert a.index.sort_values().equals(e.index.sort_values())
    # Equal scores share a decile and deciles never decrease with the score.
    by_score = a.groupby("s")["decile"].nunique()
    assert (by_score <= 1).all()
    ordered = a.dropna().sort_values("s")["decile"].to_numpy()
    assert (np.diff(ordered) >= 0).all()
    assert (a.join(e, rsuffix="_e").eval("abs(decile - decile_e)").dropna() <= 1).all()


@pytest.mark.parametrize("accuracy", [200, 100000])
def test_bracketed_quantiles_are_exact(spark, accuracy):
    from exitwatch.operators.quantiles import exact_quantile_table
    rng = np.random.default_rng(0)
    n = 20000
    v = np.where(rng.random(n) < 0.33, 5.0, rng.normal(size=n).round(3))
    pdf = pd.DataFrame({"g": rng.integers(0, 3, n), "v": v})
    df = spark.createDataFrame(pdf)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantile_table(df, ["g"], "v", probs, accuracy).toPandas()
    assert len(got) == 3 * len(probs)
    for _, r in got.iterrows():
        expected = np.quantile(pdf.loc[pdf.g == r.g, "v"].to_numpy(), r.p)
        assert math.isclose(r.q, expected, abs_tol=1e-9), (r.g, r.p, r.q, expected)


def test_quantiles_of_heavily_tied_values(spark):
    from exitwatch.operators.quantiles import exact_quantile_table
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"g": rng.integers(0, 2, 5000), "v": rng.integers(0, 50, 5000).astype(float)})
    got = exact_quantile_table(spark.createDataFrame(pdf), ["g"], "v", [0.1, 0.5, 0.9], 200).toPandas()
    for _, r in got.iterrows():
        assert math.isclose(r.q, np.quantile(pdf.loc[pdf.g == r.g, "v"], r.p), abs_tol=1e-9)


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out.append(Pipeline(spark, folder).training_matrix.toPandas())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    from frames import assert_same_rows
    assert_same_rows(out[0], out[1], ["unitid", "as_of_year"], rel=1e-12)


def test_calibration_is_monotone(spark):
    got = jobs.isotonic_calibration(spark, data_dir("sf0.01")).toPandas().sort_values(["s", "calibrated"])
    assert (np.diff(got["calibrated"].to_numpy()) >= -1e-12).all()
    assert got["calibrated"].between(0, 1).all()


def test_entity_drift_matches_a_brute_force_computation(spark):
    from exitwatch.config import MATRIX_FEATURES
    from exitwatch.plans.audits import entity_drift
    feats = Pipeline(spark, data_dir("sf0.01")).all_features.cache()
    got = entity_drift(feats, MATRIX_FEATURES, threshold=2.0).toPandas()
    pdf = feats.toPandas().melt(id_vars=["unitid", "as_of_year"], value_vars=list(MATRIX_FEATURES),
                                var_name="feature", value_name="to_value")
    pdf = pdf.sort_values(["unitid", "feature", "as_of_year"])
    g = pdf.groupby(["unitid", "feature"])
    pdf["from_value"] = g["to_value"].shift()
    pdf["from_as_of"] = g["as_of_year"].shift()
    pdf = pdf.dropna(subset=["from_as_of"]).copy()
    pdf["change"] = pdf["to_value"] - pdf["from_value"]
    stats = pdf.groupby(["feature", "from_as_of", "as_of_year"])["change"].agg(["mean", "std"]).reset_index()
    pdf = pdf.merge(stats, on=["feature", "from_as_of", "as_of_year"])
    pdf["z"] = (pdf["change"] - pdf["mean"]) / pdf["std"]
    exp = pdf[(pdf["std"] > 0) & (pdf["z"].abs() > 2.0)]
    assert len(got) == len(exp) and len(got) > 0
    assert sorted(zip(got.unitid, got.feature, got.to_as_of)) == \
        sorted(zip(exp.unitid, exp.feature, exp.as_of_year))
    feats.unpersist()


def test_quantiles_of_a_single_group(spark):
    from exitwatch.operators.quantiles import exact_quantile_table
    rng = np.random.default_rng(2)
    v = rng.integers(0, 30, 3000).astype(float)
    df = spark.createDataFrame(pd.DataFrame({"v": v}))
    got = exact_quantile_table(df, [], "v", [0.0, 0.3, 0.5, 1.0], 100).toPandas()
    for _, r in got.iterrows():
        assert math.isclose(r.q, np.quantile(v, r.p), abs_tol=1e-9)


def test_greedy_fold_plan_matches_one_by_one_picks():
    rng = np.random.default_rng(5)
    for _ in range(500):
        k = int(rng.choice([2, 3, 5, 7]))
        sizes = sorted(rng.integers(1, 5, rng.integers(1, 120)).tolist(), reverse=True)
        t, brute = [0] * k, []
        for s in sizes:
            f = min(range(k), key=lambda i: (t[i], i))
            brute.append(f)
            t[f] += s
        totals, planned = [0] * k, []
        for s in sorted(set(sizes), reverse=True):
            m = sizes.count(s)
            prefix, cycle = _greedy_class_plan(totals, s, m, k)
            planned += [prefix[i] if i < len(prefix) else cycle[(i - len(prefix)) % len(cycle)]
                        for i in range(m)]
        assert planned == brute and totals == t
