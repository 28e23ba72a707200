"""Worked results of the audits, scoring summaries and model preparation.

The rows are made up for the tests, with nulls, repeats and ties; expected values are
worked out by hand.
"""

from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from exitwatch.config import ENDOWMENT_INDICATOR, FINANCE_MEASURES
from exitwatch.operators.drivers import top_driver_names
from exitwatch.plans import audits, directory, jobs, model, scoring
from exitwatch.sources.tables import (
    DIRECTORY_CURRENT_SCHEMA, ENROLLMENT_COUNTS_SCHEMA, FINANCE_FILINGS_SCHEMA,
)


def rows(df, *columns):
    """Chosen columns (default: all) as tuples, nulls first."""
    found = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    return sorted(found, key=lambda r: [(v is not None, v if v is not None else 0) for v in r])


def filings(spark, *cells):
    names = FINANCE_FILINGS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(c.get(n) for n in names) for c in cells], FINANCE_FILINGS_SCHEMA)


def test_merged_directory_fills_gaps_from_the_older_snapshot(spark):
    columns = "unitid long, instnm string, stabbr string, control int, sector int"
    current = spark.createDataFrame([(1, None, "VT", 2, None), (2, "New", None, None, None)], columns)
    legacy = spark.createDataFrame([(1, "Old", "NH", 1, 4), (3, "Gone", "ME", 2, 2)], columns)
    assert rows(directory.merge_snapshots(current, legacy)) == [
        (1, "Old", "VT", 2, 4, True, True), (2, "New", None, None, None, True, False),
        (3, "Gone", "ME", 2, 2, False, True)]
    assert rows(directory.snapshot_diff(current, legacy), "unitid", "status") == [
        (1, "reclassified"), (2, "only_current"), (3, "only_legacy")]


def test_year_coverage(spark):
    fields = [*FINANCE_MEASURES, ENDOWMENT_INDICATOR]
    panel = [(1, 2019, {"f2d01": 1.0}), (2, 2019, {"f2d01": 0.0, "f2fha": 2}), (2, 2020, {})]
    df = spark.createDataFrame([(e, y, *[v.get(f) for f in FINANCE_MEASURES], v.get("f2fha")) for e, y, v in panel],
                               "unitid long, year int, " + ", ".join(f"{f} double" for f in FINANCE_MEASURES)
                               + ", f2fha int")
    got = audits.finance_year_coverage(df)
    assert rows(got, "year", "rows", "entities", "columns_with_data", "nn_f2d01", "nn_f2fha", "nn_f2d16") == [
        (2019, 2, 2, 2, 2, 1, 0), (2020, 1, 1, 0, 0, 0, 0)]
    assert got.columns[4:] == [f"nn_{f}" for f in fields]
    wide = spark.createDataFrame([(1, 2020, 5.0, None, 0.0, "R"), (2, 2020, None, 1.0, None, None)],
                                 "unitid long, year int, total_enrollment double, undergrad_enrollment double, "
                                 "grad_enrollment double, xeytotlt_total string")
    assert rows(audits.enrollment_year_coverage(wide)) == [(2020, 2, 2, 1, 1, 1, 1)]


def test_null_keys_are_counted_per_column(spark):
    finance = filings(spark, {"unitid": 1}, {"year": 2019}, {"unitid": 1})
    counts = spark.createDataFrame([(None, 2020, None, "1", None, None)], ENROLLMENT_COUNTS_SCHEMA)
    assert rows(audits.null_key_audit(finance, counts)) == [
        ("enrollment_counts", "effylev", 1, 1), ("enrollment_counts", "unitid", 1, 1),
        ("enrollment_counts", "year", 1, 0), ("finance_filings", "unitid", 3, 1), ("finance_filings", "year", 3, 2)]


def test_completeness_shares(spark):
    df = spark.createDataFrame([(8,), (8,), (0,), (8,)], "reported_field_count int")
    assert rows(audits.completeness_distribution(df)) == [(0, 1, 0.25), (8, 3, 0.75)]


@pytest.fixture
def listed(spark, tmp_path):
    """Four entities in files: one dated exit, one inferred exit, one survivor, one excluded."""
    directory_rows = [(1, "A", "VT", 2, 2, "-2", 1, -2, "A"), (2, "B", "VT", 2, 2, "5/1/2021", 3, 2021, "C"),
                      (4, "D", "VT", 3, 2, "-2", 1, -2, "A")]
    last = {1: 2024, 2: 2019, 3: 2020, 4: 2024}
    finance = [{"unitid": e, "year": y, "submitted_at": datetime(y + 1, 1, 1), "f2d16": "10", "xf2d16": "R"}
               for e, end in last.items() for y in range(2018, end + 1)]
    finance += [dict(finance[0]), {"year": 2019, "f2d16": "1"}]       # a repeated row and one without its key
    counts = [(1, 2019, 1, "5", "R", None), (1, 2019, 1, "5", "R", None), (9, 2019, 2, "3", "R", None)]
    tables = {"finance_filings": filings(spark, *finance),
              "enrollment_counts": spark.createDataFrame(counts, ENROLLMENT_COUNTS_SCHEMA),
              "directory_current": spark.createDataFrame(directory_rows, DIRECTORY_CURRENT_SCHEMA),
              "directory_legacy": spark.createDataFrame([(1,), (5,)], "unitid long")}
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_counts_from_panels_to_the_matrix(spark, listed):
    assert dict(rows(jobs.entity_counts(spark, listed))) == {
        "finance_rows": 19, "finance_entities": 4, "enrollment_rows": 2, "enrollment_entities": 2,
        "entities_before_exclusion": 4, "entities_after_exclusion": 3, "directory_current_entities": 3,
        "directory_legacy_entities": 2, "matrix_rows": 6, "matrix_entities": 3, "inference_rows": 1}


def test_exits_and_cohort_balance(spark, listed):
    audit = jobs.exit_audit(spark, listed).first().asDict()
    # Entity 3 is in no directory, which counts as a silent exit.
    assert audit == {"entities": 4, "matched": 3, "closed": 2, "remaining": 3, "exits_dated": 1, "exits_inferred": 1}
    assert rows(jobs.exits_by_last_year(spark, listed)) == [(2019, 1, 0), (2020, 1, 1)]
    balance = rows(jobs.cohort_balance(spark, listed))
    assert balance == [(None, 6, 4, pytest.approx(2 / 3), 3), (2018, 3, 2, pytest.approx(2 / 3), 3),
                       (2019, 3, 2, pytest.approx(2 / 3), 3)]


def test_top_drivers_break_ties_by_feature_order(spark):
    df = spark.createDataFrame([(1, 2.0, 2.0, -1.0, None), (2, None, None, 0.5, None)],
                               "unitid int, a double, b double, c double, d double")
    names = top_driver_names([F.col(c) for c in "dbac"], ["d", "b", "a", "c"], 3)
    got = df.select("unitid", *[n.alias(f"driver_{i}") for i, n in enumerate(names)])
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {1: ("b", "a", "c"), 2: ("c", None, None)}


def test_class_weights_leave_out_the_held_fold(spark):
    labelled = spark.createDataFrame([(0, 1), (0, 0), (1, 0), (1, 0)], "fold int, label int")
    got = {r.fold: tuple(r)[1:] for r in model.class_weight_table(labelled, k=3).collect()}
    assert got == {0: (2, 2, 0, 0.5, None, 1.0, 2.0), 1: (2, 1, 1, 1.0, 1.0, 1.0, 1.0),
                   2: (4, 3, 1, 4 / 6, 2.0, 1.0, 3.0), None: (4, 3, 1, 4 / 6, 2.0, 1.0, 3.0)}


def test_fill_and_spread_of_training_rows(spark):
    """Fold 1 is held out of four values; the null is filled with their median of 2.5."""
    data = [(0, 1.0, 7.0), (0, 2.0, 7.0), (2, 3.0, None), (2, 10.0, 7.0), (1, 99.0, None), (0, None, 7.0)]
    stats = model.preprocessing_stats(spark.createDataFrame(data, "fold int, a double, b double"), "fold", 3, ("a", "b"))
    got = {(r.fold, r.feature): (r["median"], r["mean"], r["std"], r["scale"]) for r in stats.collect()}
    assert len(got) == 6
    spread = ((2.7 ** 2 + 1.7 ** 2 + 0.7 ** 2 + 6.3 ** 2 + 1.2 ** 2) / 5) ** 0.5
    assert got[1, "a"] == pytest.approx((2.5, 3.7, spread, spread))
    assert got[1, "b"] == (7.0, 7.0, 0.0, 1.0)


def test_a_feature_without_training_values_has_no_statistics(spark):
    data = spark.createDataFrame([(0, None), (1, 5.0)], "fold int, a double")
    got = {r.fold: tuple(r)[2:] for r in model.preprocessing_stats(data, "fold", 2, ("a",)).collect()}
    assert got == {0: (5.0, 5.0, 0.0, 1.0), 1: (None, None, None, 1.0)}


def test_score_bins_include_empty_ones_and_both_ends(spark):
    scored = spark.createDataFrame([(0.0, 0), (0.5, 1), (1.0, 1), (0.99, 1), (1.5, 0), (None, 1)], "s double, y int")
    assert rows(scoring.score_histogram(scored, 2)) == [(0, 1, 1), (0, 2, 0), (1, 1, 0), (1, 2, 3)]


def test_decile_rates_with_tied_scores(spark):
    """Half of the scores are equal: the edges 0 to 0.5 fall together, so five buckets stay."""
    scored = spark.createDataFrame([(i, 0.0 if i <= 5 else float(i - 5), int(i in (1, 10))) for i in range(11)],
                                   "unitid int, s double, y int")
    got = {r.decile: (r.rows, r.exits, r.exit_rate) for r in scoring.decile_rates(scored).collect()}
    assert got == {1: (7, 1, pytest.approx(1 / 7)), 2: (1, 0, 0.0), 3: (1, 0, 0.0), 4: (1, 0, 0.0), 5: (1, 1, 1.0)}


def test_scorecard_counts_per_year(spark):
    ready = spark.createDataFrame([(1, 2019, True, 8, 0.1, 0.0), (2, 2019, False, 5, None, None)],
                                  "unitid long, year int, all_fields_reported boolean, reported_field_count int, "
                                  "operating_margin double, f2a03 double")
    lineage = spark.createDataFrame([(1, 2019, 0), (2, 2019, 2)], "unitid long, year int, proxy_used int")
    assert rows(audits.panel_quality_scorecard(ready, lineage)) == [(2019, 2, 0.5, 6.5, 1, 1, 1)]
