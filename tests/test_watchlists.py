"""Model scores and watchlists on a small planted run (made-up entities): laws of each result."""

from __future__ import annotations

import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from exitwatch.config import DEFAULT_PANEL, MATRIX_FEATURES, ModelParams
from exitwatch.plans import jobs
from exitwatch.plans.model import ModelRun, model_run
from exitwatch.plans.pipeline import Pipeline

SMALL = ModelParams(trees=10, max_depth=3, min_rows_per_leaf=10, mlp_iterations=20)


@pytest.fixture(scope="module")
def run(spark):
    """600 entities x 4 as-of years and an inference cohort; falling revenue precedes exits."""
    as_of = [*DEFAULT_PANEL.training_as_of, DEFAULT_PANEL.inference_as_of]
    keys = spark.range(600).select((F.col("id") + 10_000_000).alias("unitid"),
                                   F.explode(F.array(*map(F.lit, as_of))).alias("as_of_year"))

    def noise(i):
        return (F.abs(F.xxhash64("unitid", "as_of_year", F.lit(i))) % 1000) / 1000.0

    label = (noise(99) < 0.15).cast("int")
    features = [(noise(i) - 0.6 * label if f == "f2d16__pct3" else noise(i)).alias(f)
                for i, f in enumerate(MATRIX_FEATURES)]
    rows = keys.select("*", *features, label.alias("label")).cache()
    inference = F.col("as_of_year") == DEFAULT_PANEL.inference_as_of
    current = keys.select("unitid", F.lit("A college").alias("instnm"), F.lit("VT").alias("stabbr")).distinct()
    p = SimpleNamespace(spark=spark, params=DEFAULT_PANEL, training_matrix=rows.where(~inference),
                        inference_matrix=rows.where(inference).drop("label"), all_features=rows, current=current)
    return ModelRun(p, SMALL, fingerprint=f"planted-{uuid.uuid4().hex[:8]}")


@pytest.fixture
def job(spark, run, monkeypatch):
    monkeypatch.setattr(jobs, "_run", lambda *_: run)
    return lambda name: getattr(jobs, name)(spark, "").toPandas()


def test_fold_metrics_cover_all_rows_and_find_the_signal(job):
    m = job("oof_fold_metrics").set_index("fold")
    pooled = m[m.index.isna()].iloc[0]
    assert sorted(m.index.dropna()) == [0, 1, 2, 3, 4]
    assert pooled["rows"] == 2400 == m[m.index.notna()]["rows"].sum()
    assert 0.7 < pooled["auc"] <= 1


def test_risk_never_falls_as_the_raw_score_rises(job):
    s = job("forward_scores").sort_values("raw_score")
    assert len(s) == 600 and s["risk_score"].between(0, 1).all()
    assert (s["risk_score"].diff().dropna() >= -1e-12).all()


@pytest.mark.parametrize("name", ["backtest_watchlist", "forward_watchlist"])
def test_watchlists_rank_by_risk_then_entity(job, name):
    w = job(name).sort_values("rank")
    assert list(w["rank"]) == list(range(1, 601))
    assert list(w["unitid"]) == list(w.sort_values(["risk_score", "unitid"], ascending=[False, True])["unitid"])
    assert set(w["driver_1"]) <= set(MATRIX_FEATURES) and w["instnm"].notna().all()


def test_capture_never_decreases_with_depth(job):
    c = job("backtest_capture").sort_values("k")
    assert list(c["k"]) == [25, 50, 100, 200]
    assert c["caught"].is_monotonic_increasing and (c["caught"] <= c["k"]).all()


def test_reliability_covers_the_cohort(job):
    r = job("calibration_reliability")
    assert r["rows"].sum() == 600 and r["mean_risk"].between(0, 1).all()
    assert abs((r["gap"] * r["rows"]).sum() / 600) < 0.05


def test_network_scores_each_row_once(job):
    s = job("mlp_oof_scores")
    assert len(s) == 2400 == len(s.drop_duplicates(["unitid", "as_of_year"]))
    assert s["oof_score"].between(0, 1).all()


def test_pipelines_over_other_frames_have_runs_of_their_own(spark):
    frame = spark.range(1)
    first, second = (model_run(Pipeline.from_frames(spark, frame, frame, frame)) for _ in range(2))
    assert first is not second and first.root != second.root
