"""Lists of past years, their changes and the composite baseline (made-up entities)."""

from __future__ import annotations

import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck
from exitwatch.config import DEFAULT_PANEL, MATRIX_FEATURES, ModelParams
from exitwatch.plans import jobs, scoring_sql
from exitwatch.plans import model
from exitwatch.plans.model import ModelRun
from exitwatch.plans.pipeline import Pipeline
from frames import assert_same_rows

SMALL = ModelParams(trees=5, max_depth=2, min_rows_per_leaf=10)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_composite_matches_equivalent_sql(spark, dataset):
    folder = data_dir(dataset)
    got = jobs.composite_score_baseline(spark, folder).toPandas()
    assert_same_rows(got, duck(folder).execute(scoring_sql.COMPOSITE_SCORE_SQL).df(), ["unitid", "as_of_year"])
    assert got["composite"].dropna().between(-1, 3).all()


def test_composite_of_made_up_filings(spark):
    from exitwatch.plans.composite import composite_scores
    columns = ("unitid long, year int, expendable_net_assets double, total_expenses double, f2a02 double, f2a03 double,"
               " operating_margin double")
    filings = [(1, 2019, 100.0, 100.0, 10.0, 1.0, 0.9), (2, 2019, -50.0, 100.0, 10.0, 30.0, -0.5),
               (3, 2019, 10.0, 100.0, 6.0, 5.0, 0.0), (4, 2019, 1.0, 0.0, 6.0, 5.0, 0.1), (5, 2015, 1.0, 1.0, 1.0, 1.0, 1.0)]
    open_now = spark.createDataFrame([(u, "A college", "VT", 2, 2, None, 1, None, "A") for u in range(1, 6)],
                                     Pipeline(spark, data_dir("sf0.001")).current.schema)
    got = {r.unitid: (r.composite, r.band) for r in composite_scores(
        spark.createDataFrame(filings, columns), open_now, DEFAULT_PANEL).collect()}
    assert got == {1: (3.0, "pass"), 2: (-1.0, "fail"), 3: (1.0, "zone"), 4: (None, None)}


def test_both_lists_of_a_comparison_are_fitted_by_the_same_passes(spark, monkeypatch):
    calls, fit = [], model.fit_boosted_trees
    monkeypatch.setattr(model, "fit_boosted_trees", lambda training, *rest: calls.append(len(training)) or fit(training, *rest))
    small = ModelParams(trees=2, max_depth=1, min_rows_per_leaf=5, folds=2)
    keys = spark.range(40).select("id", (F.col("id") % 20).alias("unitid"), F.lit(2019).alias("as_of_year"))
    rows = keys.select("unitid", "as_of_year", *[F.col("id").cast("double").alias(f) for f in MATRIX_FEATURES],
                       (F.col("id") > 30).cast("int").alias("label"))
    runs = [ModelRun(SimpleNamespace(spark=spark, params=DEFAULT_PANEL, training_matrix=rows), small,
                     fingerprint=f"planted-{uuid.uuid4().hex[:8]}") for _ in range(2)]
    model.fit_together(*runs)
    assert calls == [6] and all(len(run.fold_models) == 2 for run in runs) and calls == [6]
