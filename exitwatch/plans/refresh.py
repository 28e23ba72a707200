"""Full refresh: rebuild every stage from the raw tables, in order, writing each stage.

Each stage is written as a table and the next stage reads the written table,
so lineage stays short, a lost executor costs at most the current stage, and
every stage is inspectable afterwards.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitwatch.plans import audits, directory, scoring, watchlists
from exitwatch.plans.model import ModelRun
from exitwatch.plans.pipeline import Pipeline
from exitwatch.sources.sinks import write_csv_report, write_table

log = logging.getLogger("exitwatch")


def _stage(p: Pipeline, name: str, table: str, partition_by=()) -> DataFrame:
    """Write the pipeline stage ``name`` and make later stages read the written table."""
    written = write_table(getattr(p, name), table, partition_by=partition_by)
    p.__dict__[name] = written
    return written


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panels, cohorts, model, calibration, attributions, watchlists and reports, in order.

    Returns one row per step with the written row count.
    """
    p = Pipeline(spark, data_dir)
    steps: list[tuple[str, DataFrame]] = []
    steps.append(("finance_panel", _stage(p, "finance_panel", "finance_panel", ["year"])))
    steps.append(("enrollment_panel", _stage(p, "enrollment_panel", "enrollment_panel", ["year"])))
    steps.append(("model_ready_panel", _stage(p, "model_ready", "model_ready_panel", ["year"])))
    steps.append(("labeled_panel", _stage(p, "labeled", "labeled_panel", ["year"])))
    steps.append(("exit_years", _stage(p, "exits", "exit_years")))
    steps.append(("cohort_labels", _stage(p, "cohort", "cohort_labels", ["as_of_year"])))
    steps.append(("finance_features", _stage(p, "cohort_finance", "finance_features")))
    steps.append(("enrollment_features", _stage(p, "enrollment_features", "enrollment_features")))
    steps.append(("training_matrix", _stage(p, "training_matrix", "multi_cohort_matrix", ["as_of_year"])))
    steps.append(("inference_matrix", _stage(p, "inference_matrix", "inference_matrix")))
    steps.append(("all_features", _stage(p, "all_features", "cohort_features", ["as_of_year"])))
    steps.append(("quality_scorecard", write_table(
        audits.panel_quality_scorecard(p.model_ready, p.proxy_lineage), "panel_quality_scorecard")))
    run = ModelRun(p, fingerprint=f"refresh-{uuid.uuid4().hex[:12]}")   # never loads an earlier fit
    steps.append(("oof_scores", run.oof))
    steps.append(("forward_scores", run.forward))
    steps.append(("tree_attributions", run.explained))
    log.info("model %s, calibrator %s", run.model_path, run.calibrator_path)
    backtest = write_csv_report(watchlists.backtest_watchlist(run), "backtest_watchlist")
    steps.append(("backtest_watchlist", backtest))
    steps.append(("forward_watchlist", write_csv_report(watchlists.forward_watchlist(run),
                                                        "forward_watchlist")))
    steps.append(("backtest_capture", write_table(watchlists.backtest_capture(backtest), "backtest_capture")))
    steps.append(("calibration_reliability", write_table(watchlists.calibration_reliability(run),
                                                         "calibration_reliability")))
    # The report ranks the backtest cohort by the network's out-of-fold scores; the chart
    # data (gains, deciles, histogram) and the ranking quality come from the same scores.
    mlp = run.mlp_oof
    steps.append(("mlp_oof_scores", mlp))
    scored = (mlp.where(F.col("as_of_year") == p.params.backtest_as_of)
                 .select("unitid", "as_of_year", F.col("oof_score").alias("s"), F.col("label").alias("y")))
    steps.append(("report_watchlist", write_csv_report(scoring.report_watchlist(p, scored),
                                                        "report_watchlist")))
    steps.append(("cumulative_gains", write_table(scoring.cumulative_gains(scored), "cumulative_gains")))
    steps.append(("decile_rates", write_table(scoring.decile_rates(scored), "decile_rates")))
    steps.append(("score_histogram", write_table(scoring.score_histogram(scored), "score_histogram")))
    steps.append(("ranking_metrics", write_table(scoring.ranking_quality(scored), "ranking_metrics")))
    steps.append(("directory_merged", write_table(directory.merge_snapshots(p.current, p.legacy),
                                                  "directory_merged")))
    counts = [(name, df.count()) for name, df in steps]   # one small count per written table
    return spark.createDataFrame(counts, "step string, rows long")
