"""Plan checks: stages stay on the JVM, filters reach the scan, columns are pruned."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from exitwatch.plans import scoring
from exitwatch.plans.pipeline import Pipeline

STAGES = ["finance_panel", "enrollment_panel", "model_ready", "labeled", "exits", "cohort",
          "finance_features", "enrollment_features", "training_matrix", "inference_matrix"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("stage", STAGES)
def test_no_python_in_data_stages(spark, stage):
    plan = _plan(getattr(Pipeline(spark, data_dir("sf0.001")), stage))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_and_pruning_reach_the_scan(spark):
    p = Pipeline(spark, data_dir("sf0.001"))
    plan = _plan(p.cohort)
    # The cohort needs only keys of the finance filings: the scan reads two columns.
    assert "ReadSchema: struct<unitid:bigint,year:int>" in plan
    assert "PushedFilters: [IsNotNull(unitid), IsNotNull(year), In(year" in plan
    enrollment = _plan(p.enrollment_panel)
    assert "PushedFilters: [In(effylev, [1,2,4])" in enrollment


def test_the_matrix_reads_the_filings_once_and_groups_by_entity_once(spark):
    p = Pipeline(spark, data_dir("sf0.001"))
    plan = _plan(p.training_matrix)
    assert plan.count("finance_filings.parquet") == 1
    # Each panel is built per entity-year, then grouped by entity; nothing is shuffled for the join of both.
    assert "hashpartitioning(unitid" in plan and not re.search(r"hashpartitioning\(unitid#\d+L, as_of_year", plan)


def test_a_top_list_needs_no_full_ranking(spark):
    scored = spark.range(1000).select(F.col("id").alias("unitid"), (F.col("id") % 7 / 7).alias("s"), F.lit(1).alias("y"))
    plan = _plan(scoring.topk_capture(scored))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert [r.caught for r in scoring.topk_capture(scored, (10, 2000)).orderBy("k").collect()] == [10, 1000]
