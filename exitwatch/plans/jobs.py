"""Runnable jobs: each takes a session and the folder of the raw tables.

Every job reads the whole raw tables, runs its stages as Spark plans and
returns a DataFrame.  Jobs whose output is a durable artefact (panels,
matrices, watchlists) write it to a table under the session's shared folder
and return the table as written; small run reports go to the ``exitwatch``
logger.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitwatch.config import ENDOWMENT_INDICATOR, FINANCE_MEASURES, MATRIX_FEATURES
from exitwatch.functions import cell_kind
from exitwatch.plans import audits, directory, panels, scoring
from exitwatch.plans.pipeline import Pipeline
from exitwatch.sources.csv_files import BY_MARK, read_period_files
from exitwatch.sources.sinks import report, write_csv_report, write_table
from exitwatch.sources.tables import DIRECTORY_YEARLY_SCHEMA, FINANCE_FILINGS_SCHEMA, finance_filings

log = logging.getLogger("exitwatch")


# ---------------------------------------------------------------- panels

def _written_finance_panel(filings: DataFrame) -> DataFrame:
    """The finance panel of raw filings, written partitioned by year.

    Rows without a unitid go to a quarantine table (their count is logged); rows per
    year and the fields that carry any data are logged.
    """
    _, rejected = panels.split_null_keys(filings, ("unitid", "year"))
    quarantine = write_table(rejected, "finance_quarantine")
    report("finance rows without unitid", quarantine.agg(F.count("*").alias("rows")))
    table = write_table(panels.finance_panel(filings), "finance_panel", partition_by=["year"])
    fields = [*FINANCE_MEASURES, ENDOWMENT_INDICATOR]
    report("finance panel rows per year",
           table.groupBy("year").agg(F.count("*").alias("rows"),
                                     *[F.count(f).alias(f) for f in fields]).orderBy("year"))
    return table


def finance_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly finance filings to one typed row per (unitid, year), latest submission winning."""
    return _written_finance_panel(finance_filings(spark, data_dir))


def finance_panel_from_files(spark: SparkSession, files: Mapping[int, str]) -> DataFrame:
    """The finance panel built from headed CSV files, one file or folder per survey year.

    Columns are matched by trimmed name and absent ones are null.  Only empty cells are
    null: tokens such as ``NA`` stay text in flags and are junk in measures.
    """
    return _written_finance_panel(read_period_files(spark, files, FINANCE_FILINGS_SCHEMA, null_tokens=("",),
                                                    split=True))


def directory_from_files(spark: SparkSession, files: Mapping[int, str]) -> DataFrame:
    """All distinct listings of yearly directory files, one file or folder per snapshot year.

    Files with a byte-order mark are UTF-8, others Latin-1.  Columns are matched by name and
    absent ones are null; an empty cell is null, any other text stays as it is.
    """
    listings = read_period_files(spark, files, DIRECTORY_YEARLY_SCHEMA, "snapshot_year", BY_MARK, null_tokens=("",),
                                 split=True).distinct()
    table = write_table(listings, "directory_panel", partition_by=["snapshot_year"]).select(
        *DIRECTORY_YEARLY_SCHEMA.fieldNames())
    report("directory listings per year", table.groupBy("snapshot_year").agg(F.count("*").alias("rows"))
           .orderBy("snapshot_year"))
    return table


def enrollment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long enrollment lines to one wide row per (unitid, year), written partitioned by year."""
    p = Pipeline(spark, data_dir)
    table = write_table(p.enrollment_panel, "enrollment_panel", partition_by=["year"])
    report("enrollment panel per year",
           table.groupBy("year").agg(F.count("*").alias("rows"),
                                     F.count("total_enrollment").alias("total"),
                                     F.count("undergrad_enrollment").alias("undergrad"),
                                     F.count("grad_enrollment").alias("grad"),
                                     F.count("xeytotlt_total").alias("flag")).orderBy("year"))
    return table


def model_ready_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed measures, proxies, reporting quality and ratios; written sorted by unitid, year."""
    p = Pipeline(spark, data_dir)
    report("finance filings without unitid or year (dropped)", finance_filings(spark, data_dir).agg(
        F.count_if(F.col("unitid").isNull() | F.col("year").isNull()).alias("dropped")))
    return write_table(p.model_ready, "model_ready_panel", sort_by=["unitid", "year"])


def labeled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows with current directory attributes and the closed flag; written."""
    p = Pipeline(spark, data_dir)
    return write_table(p.labeled, "labeled_panel", partition_by=["year"])


def proxy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source field supplied each proxied measure, per entity-year."""
    return Pipeline(spark, data_dir).proxy_lineage


# ---------------------------------------------------------------- directory

def directory_exit_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed flag, its three signals and the parsed close date per listed entity.

    Fails when the directory lists a unitid twice; logs closed counts by signal.
    """
    p = Pipeline(spark, data_dir)
    directory.assert_unique(p.current, "unitid", "directory_current")
    signals = directory.exit_signals(p.current)
    report("closed entities by signal", signals.agg(
        F.count_if("closed").alias("closed"), F.count_if("closedat_set").alias("closedat_set"),
        F.count_if("deathyr_set").alias("deathyr_set"), F.count_if("inactive").alias("inactive")))
    return signals


def directory_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and legacy snapshots merged cell by cell, current first."""
    p = Pipeline(spark, data_dir)
    return directory.merge_snapshots(p.current, p.legacy)


def directory_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities dropped, added or reclassified between the legacy and current snapshots."""
    p = Pipeline(spark, data_dir)
    return directory.snapshot_diff(p.current, p.legacy)


def directory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated name, state and class of every listed entity, from all yearly directory snapshots."""
    return directory.directory_history(Pipeline(spark, data_dir).snapshots)


def exit_years_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit years dated by the directory snapshots, and how far off the inferred ones were."""
    p = Pipeline(spark, data_dir)
    table = write_table(directory.exit_years_from_snapshots(p.exits, p.snapshots, p.params), "dated_exit_years")
    report("exits per evidence", table.where("evidence is not null").groupBy("evidence").agg(
        F.count("*").alias("exits"), F.avg("years_off").alias("mean_years_off")))
    return table


def excluded_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel entities the current directory classes as public or for-profit."""
    p = Pipeline(spark, data_dir)
    before = p.panel_entities.count()
    excluded = p.excluded
    n_excluded = excluded.count()
    log.info("entities before exclusion %d, after %d", before, before - n_excluded)
    return excluded


# ---------------------------------------------------------------- labels

def entity_label_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: matched, closed, number of filing years, first and last year."""
    from exitwatch.plans.labels import entity_rollup
    return entity_rollup(Pipeline(spark, data_dir).labeled)


def exit_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit year and its source (dated or inferred) per remaining entity."""
    return Pipeline(spark, data_dir).exits


def cohort_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-risk entities per as-of year with the exit-within-horizon label."""
    p = Pipeline(spark, data_dir)
    cohort = p.cohort
    report("cohort rows per as-of year", cohort.groupBy("as_of_year").agg(
        F.count("*").alias("rows"), F.sum("label").alias("positives"),
        F.avg("label").alias("positive_rate")).orderBy("as_of_year"))
    return cohort


# ---------------------------------------------------------------- features

def finance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28 finance look-back features of every cohort row."""
    return Pipeline(spark, data_dir).finance_features


def enrollment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five enrollment look-back features of every cohort row."""
    return Pipeline(spark, data_dir).enrollment_features


def per_capita_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-student measures of every cohort row."""
    return Pipeline(spark, data_dir).per_capita_features


def multi_cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labeled training matrix (as-of years 2016 to 2019), written as a table."""
    p = Pipeline(spark, data_dir)
    table = write_table(p.training_matrix, "multi_cohort_matrix", partition_by=["as_of_year"])
    report("training matrix per as-of year", table.rollup("as_of_year").agg(
        F.count("*").alias("rows"), F.sum("label").alias("positives"),
        F.avg("label").alias("positive_rate")).orderBy("as_of_year"))
    report("entities excluded and exits found", p.exits.agg(
        F.count_if(F.col("exit_year").isNotNull()).alias("exits_found"),
        p.excluded.select(F.count("*")).scalar().alias("excluded")))
    return table


def inference_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabeled inference matrix (as of 2024), written as a table."""
    p = Pipeline(spark, data_dir)
    return write_table(p.inference_matrix, "inference_matrix")


# ---------------------------------------------------------------- audits

def finance_cell_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (year, field): numbers, blanks and junk among raw finance cells, with a junk sample.

    Raw rows holding junk cells go to a quarantine table (year, unitid, field, text).
    """
    p = Pipeline(spark, data_dir)
    cells = audits.finance_cell_kinds(p.filings)
    write_table(cells.where(F.col("kind") == "junk").select("year", "unitid", "field", "text"),
                "finance_junk_cells")
    return audits.cell_parse_summary(cells, ["year", "field"])


def enrollment_cell_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: numbers, blanks and junk among raw headcount cells; junk lines quarantined."""
    p = Pipeline(spark, data_dir)
    cells = audits.enrollment_cell_kinds(p.enrollment_counts)
    write_table(p.enrollment_counts.where(cell_kind("efytotlt") == "junk"), "enrollment_junk_lines")
    return audits.cell_parse_summary(cells, ["year"])


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: exact repeats and entity-years revised by later submissions."""
    return audits.revision_audit(Pipeline(spark, data_dir).filings)


def revision_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finance fields whose parsed value changed between first and latest submission."""
    return audits.revision_deltas(Pipeline(spark, data_dir).filings)


def duplicate_level_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: repeated and conflicting enrollment keys, exact repeats, reserved-entity lines."""
    p = Pipeline(spark, data_dir)
    return audits.duplicate_level_audit(p.enrollment_counts, p.params.reserved_entity)


def flag_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (year, field, flag code) of the finance panel."""
    return audits.flag_mix_by_year(Pipeline(spark, data_dir).finance_panel)


def entity_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years inside an entity's filing span without finance data."""
    return audits.entity_year_gaps(Pipeline(spark, data_dir).finance_panel)


def finance_enrollment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: entity-years in both panels or in just one."""
    p = Pipeline(spark, data_dir)
    return audits.finance_enrollment_match(p.finance_panel, p.enrollment_panel)


def unmatched_enrollment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: enrollment lines of entities unknown to finance and both directories."""
    p = Pipeline(spark, data_dir)
    return audits.unmatched_enrollment_audit(p.enrollment_counts, p.filings, p.current, p.legacy)


def approx_entities_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: line count and approximate distinct entities of the enrollment lines."""
    return audits.approx_entities_by_year(Pipeline(spark, data_dir).enrollment_counts)


def finance_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of the finance panel: rows, entities and non-null counts per field."""
    return audits.finance_year_coverage(Pipeline(spark, data_dir).finance_panel)


def enrollment_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of the enrollment panel: rows, entities and non-null counts."""
    return audits.enrollment_year_coverage(Pipeline(spark, data_dir).enrollment_panel)


def null_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null key cells of the raw finance and enrollment tables."""
    p = Pipeline(spark, data_dir)
    return audits.null_key_audit(p.filings, p.enrollment_counts)


def completeness_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows per number of reported quality fields."""
    return audits.completeness_distribution(Pipeline(spark, data_dir).model_ready)


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, interpolated quartiles and max of each model-ready measure."""
    return audits.measure_summary(Pipeline(spark, data_dir).model_ready)


def approx_measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each model-ready measure within a 1% rank error."""
    return audits.approx_measure_quartiles(Pipeline(spark, data_dir).model_ready)


def feature_summary_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of each finance feature across as-of cohorts."""
    return audits.feature_summary_by_cohort(Pipeline(spark, data_dir).finance_features)


def panel_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year data-quality scorecard of the model-ready panel."""
    p = Pipeline(spark, data_dir)
    return audits.panel_quality_scorecard(p.model_ready, p.proxy_lineage)


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row and entity counts at each stage, raw panels to the training matrix."""
    p = Pipeline(spark, data_dir)

    def stage(name: str, df: DataFrame, agg) -> DataFrame:
        return df.agg(agg.cast("long").alias("value")).select(F.lit(name).alias("stage"), "value")

    remaining = p.panel_entities.join(p.excluded.select("unitid"), "unitid", "left_anti")
    parts = [
        stage("finance_rows", p.finance_panel, F.count("*")),
        stage("finance_entities", p.finance_panel, F.count_distinct("unitid")),
        stage("enrollment_rows", p.enrollment_panel, F.count("*")),
        stage("enrollment_entities", p.enrollment_panel, F.count_distinct("unitid")),
        stage("entities_before_exclusion", p.panel_entities, F.count("*")),
        stage("entities_after_exclusion", remaining, F.count("*")),
        stage("directory_current_entities", p.current, F.count("*")),
        stage("directory_legacy_entities", p.legacy, F.count("*")),
        stage("matrix_rows", p.training_cohort, F.count("*")),
        stage("matrix_entities", p.training_cohort, F.count_distinct("unitid")),
        stage("inference_rows", p.inference_cohort, F.count("*")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def exit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory matches, closed entities, and dated versus inferred exits."""
    p = Pipeline(spark, data_dir)
    from exitwatch.plans.labels import entity_rollup
    roll = entity_rollup(p.labeled).agg(
        F.count("*").alias("entities"), F.count_if("in_directory").alias("matched"),
        F.count_if("closed").alias("closed"))
    ex = p.exits
    return roll.select(
        "*", ex.select(F.count("*")).scalar().alias("remaining"),
        ex.select(F.count_if(F.col("exit_source") == "dated")).scalar().alias("exits_dated"),
        ex.select(F.count_if(F.col("exit_source") == "inferred")).scalar().alias("exits_inferred"))


def exits_by_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed entities by their last finance filing year, and how many exited silently."""
    from exitwatch.plans.labels import entity_rollup
    roll = entity_rollup(Pipeline(spark, data_dir).labeled).where(F.col("closed"))
    return roll.groupBy("last_year").agg(F.count("*").alias("closed_entities"),
                                         F.count_if(~F.col("in_directory")).alias("silent"))


def cohort_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and positive rate per labeled as-of cohort and overall."""
    t = Pipeline(spark, data_dir).training_cohort
    return t.rollup("as_of_year").agg(
        F.count("*").alias("rows"), F.sum("label").cast("long").alias("positives"),
        F.avg("label").alias("positive_rate"),
        F.count_distinct("unitid").alias("entities"))


# ---------------------------------------------------------------- scored cohort

def revenue_decline_top25(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 at-risk entities (as of 2019) whose revenue fell fastest, with their outcome."""
    return scoring.revenue_decline_top(Pipeline(spark, data_dir), 25)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC and average precision of the stand-in score on the 2019 cohort."""
    return scoring.ranking_quality(scoring.scored_cohort(Pipeline(spark, data_dir)))


def topk_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits caught in the top 25, 50, 100 and 200 of the stand-in ranking."""
    return scoring.topk_capture(scoring.scored_cohort(Pipeline(spark, data_dir)))


def cumulative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits caught at every rank of the stand-in ranking, against the random baseline."""
    return scoring.cumulative_gains(scoring.scored_cohort(Pipeline(spark, data_dir)))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile of every scored row from exact interpolated edges."""
    return scoring.score_deciles(scoring.scored_cohort(Pipeline(spark, data_dir)))


def approx_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile of every scored row from approximate edges (1% rank error at most)."""
    return scoring.score_deciles(scoring.scored_cohort(Pipeline(spark, data_dir)), approximate=True)


def decile_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit rate and size of each score decile."""
    return scoring.decile_rates(scoring.scored_cohort(Pipeline(spark, data_dir)))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exited and surviving rows in 24 equal score bins."""
    return scoring.score_histogram(scoring.scored_cohort(Pipeline(spark, data_dir)))


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotone score-to-exit-probability map, fitted and applied on the scored rows."""
    return scoring.isotonic_calibration(scoring.scored_cohort(Pipeline(spark, data_dir)))


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three largest signed attributions per 2019 row (signed-log features as attributions)."""
    p = Pipeline(spark, data_dir)
    return scoring.stand_in_drivers(p.finance_features, p.params.backtest_as_of)


def report_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked report watchlist of the scored 2019 cohort, written as a headed CSV file."""
    p = Pipeline(spark, data_dir)
    rows = scoring.scored_cohort_with_context(p)
    return write_csv_report(scoring.report_watchlist(p, rows, rows), "report_watchlist")


def watchlist_display(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` report rows formatted for reading."""
    p = Pipeline(spark, data_dir)
    rows = scoring.scored_cohort_with_context(p)
    return scoring.watchlist_display(scoring.report_watchlist(p, rows, rows, top=n), n)


# ---------------------------------------------------------------- model

def _run(spark: SparkSession, data_dir: str):
    from exitwatch.plans.model import model_run
    return model_run(Pipeline(spark, data_dir))


def entity_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five entity-grouped folds of the training matrix, balanced by row count."""
    from exitwatch.plans.model import entity_folds as folds
    return folds(Pipeline(spark, data_dir).training_matrix)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and both weighting schemes per training split (fold = unitid mod 5)."""
    from exitwatch.plans.model import class_weight_table
    t = Pipeline(spark, data_dir).training_cohort.withColumn("fold", (F.col("unitid") % 5).cast("int"))
    return class_weight_table(t)


def fold_preprocessing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-fold medians, means and spreads per feature (fold = unitid mod 5)."""
    from exitwatch.plans.model import preprocessing_stats
    m = Pipeline(spark, data_dir).training_matrix.withColumn("fold", (F.col("unitid") % 5).cast("int"))
    return preprocessing_stats(m)


def oof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold exit probabilities from boosted trees fitted without the row's entity."""
    run = _run(spark, data_dir)
    oof = run.oof
    from exitwatch.operators.metrics import ranking_metrics
    report("pooled out-of-fold ranking quality", ranking_metrics(oof, "oof_score", "label"))
    return oof


def oof_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and average precision of the out-of-fold scores per fold and pooled."""
    from exitwatch.operators.metrics import ranking_metrics
    oof = _run(spark, data_dir).oof
    per = ranking_metrics(oof, "oof_score", "label", ["fold"])
    pooled = ranking_metrics(oof, "oof_score", "label").select(F.lit(None).cast("int").alias("fold"), "*")
    return (per.select(F.col("fold").cast("int").alias("fold"), "n", "positives", "auc", "average_precision")
               .unionByName(pooled)
               .withColumnRenamed("n", "rows"))


def final_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted-tree exit model on all training rows; returns feature importances."""
    run = _run(spark, data_dir)
    imp = run.final_model.featureImportances.toArray()
    rows = [(f, float(imp[2 * i] + imp[2 * i + 1])) for i, f in enumerate(MATRIX_FEATURES)]
    log.info("final model saved to %s", run.model_path)
    return spark.createDataFrame(rows, "feature string, importance double")


def forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 cohort scored by the final model and mapped through the calibrator (both saved)."""
    run = _run(spark, data_dir)
    log.info("model %s, calibrator %s", run.model_path, run.calibrator_path)
    return run.forward


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact TreeSHAP attributions of the final model's log-odds for the 2019 and 2024 cohorts."""
    return _run(spark, data_dir).explained


def mlp_oof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold probabilities of a small neural network on imputed, standardised features."""
    return _run(spark, data_dir).mlp_oof


def backtest_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """2019 cohort ranked by calibrated out-of-fold risk, written as CSV; capture logged."""
    from exitwatch.plans import watchlists
    run = _run(spark, data_dir)
    table = write_csv_report(watchlists.backtest_watchlist(run), "backtest_watchlist")
    report("backtest capture", watchlists.backtest_capture(table))
    return table


def forward_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 cohort ranked by calibrated risk, written as CSV; the first 10 rows logged."""
    from exitwatch.plans import watchlists
    from exitwatch.functions import feature_label
    table = write_csv_report(watchlists.forward_watchlist(_run(spark, data_dir)), "forward_watchlist")
    top = table.where(F.col("rank") <= 10).orderBy("rank").select(
        "rank", "unitid", "instnm", "state", "risk_score",
        *[feature_label(f"driver_{i}").alias(f"driver_{i}") for i in (1, 2, 3)])
    report("forward watchlist, top 10", top)
    return table


def watchlist_changes(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Entities that entered or left the top ``k`` of the forward list since the year before.

    The earlier list is the same job as it would have run then, on the rows known by then.
    """
    from exitwatch.plans import backtest, watchlists
    from exitwatch.plans.model import fit_together
    run = _run(spark, data_dir)
    earlier = backtest.run_as_known(run.p, run.p.params.inference_as_of - 1)
    fit_together(earlier, run)
    changes = backtest.list_changes(watchlists.forward_ranks(earlier), watchlists.forward_ranks(run), k)
    return backtest.with_names(changes, run.p)


def time_ordered_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked lists of 2019 to 2021, each by a model that knew only exits observed by then."""
    from exitwatch.operators.metrics import ranking_metrics
    from exitwatch.plans import backtest
    from exitwatch.plans.model import model_run
    run = model_run(Pipeline(spark, data_dir, backtest.backtest_params()))
    table = write_table(backtest.time_ordered_scores(run), "time_ordered_backtest")
    report("exits caught per list year", backtest.capture_per_year(table))
    report("ranking quality per list year", ranking_metrics(table, "score", "label", ["as_of_year"]))
    return table


def composite_score_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regulator's composite of every training row; its ranking quality is logged."""
    from exitwatch.operators.metrics import ranking_metrics
    from exitwatch.plans.composite import composite_scores
    p = Pipeline(spark, data_dir)
    table = write_table(composite_scores(p.model_ready, p.current, p.params), "composite_scores")
    report("ranking quality of the composite, lowest riskiest", ranking_metrics(
        table.select((-F.col("composite")).alias("risk"), "label"), "risk", "label"))
    return table


def backtest_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits caught in the top 25, 50, 100 and 200 of the model-ranked 2019 list."""
    from exitwatch.plans import watchlists
    return watchlists.backtest_capture(watchlists.backtest_watchlist(_run(spark, data_dir)))


# ---------------------------------------------------------------- batch upsert

def finance_panel_upsert(spark: SparkSession, data_dir: str,
                         cutoff: str = "2020-01-01 00:00:00") -> DataFrame:
    """Panel of filings before ``cutoff`` written as a store, then later filings added to it.

    An entity-year is replaced only by a later submission, and adding a batch writes
    only the batch's own rows.  The same batch is applied a second time to show that
    this changes nothing; the result equals the panel built from all filings at once.
    """
    from exitwatch.sources.workspace import table_path
    from exitwatch.streaming.ingest import finance_panel_from_store, finance_store

    p = Pipeline(spark, data_dir)
    keyed, rejected = panels.split_null_keys(p.filings, ("unitid", "year"))
    write_table(rejected, "finance_upsert_quarantine")
    # Rows without an arrival time count as early ones.
    early = F.coalesce(F.col("submitted_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(True))
    store = finance_store(spark, table_path(spark, "finance_panel_store"))
    for batch in (keyed.where(early), keyed.where(~early), keyed.where(~early)):
        store.append(batch)
    return finance_panel_from_store(store.read())


def calibration_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean calibrated risk against the observed exit rate per risk decile of the backtest cohort."""
    from exitwatch.plans import watchlists
    return watchlists.calibration_reliability(_run(spark, data_dir))


def entity_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity feature moves between consecutive as-of cohorts more than three spreads from the norm."""
    return audits.entity_drift(Pipeline(spark, data_dir).all_features, MATRIX_FEATURES)
