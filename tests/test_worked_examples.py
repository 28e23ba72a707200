"""Worked examples of the panel, label and feature stages on rows built by the test.

All entities, names and values here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from exitwatch.config import FINANCE_FLAGS, FINANCE_MEASURES, PanelParams
from exitwatch.operators.lookback import last_value, pct_change, pct_change_parts, slope
from exitwatch.plans import labels, panels
from exitwatch.sources.tables import (
    DIRECTORY_CURRENT_SCHEMA, ENROLLMENT_COUNTS_SCHEMA, FINANCE_FILINGS_SCHEMA,
)


def test_lookback_aggregates(spark):
    series = {1: (100, 90, 60), 2: (10, None, 30), 3: (0, 5, 10), 4: (-100, -80, -50),
              5: (7, 7, 7), 6: (None, 5, None), 7: (None, None, None)}
    rows = [(e, y, None if v is None else float(v))
            for e, vals in series.items() for y, v in zip((2017, 2018, 2019), vals)]
    df = spark.createDataFrame(rows, "unitid long, year int, v double")
    got = {r.unitid: r for r in df.groupBy("unitid").agg(
        last_value("v").alias("last"), F.avg("v").alias("mean"), slope("v").alias("slope"),
        *pct_change_parts("v")).select("unitid", "last", "mean", "slope",
                                      pct_change("v").alias("pct")).collect()}
    expected = {1: (60, 83.333333, -20, -0.4), 2: (30, 20, 10, 2), 3: (10, 5, 5, None),
                4: (-50, -76.666667, 25, 0.5), 5: (7, 7, 0, 0), 6: (5, 5, None, None),
                7: (None, None, None, None)}
    for e, exp in expected.items():
        r = got[e]
        for name, x, y in zip(("last", "mean", "slope", "pct"), (r.last, r.mean, r.slope, r.pct), exp):
            assert (x is None and y is None) or math.isclose(x, y, abs_tol=1e-6), (e, name, x, y)


def _counts(spark, rows):
    return spark.createDataFrame(
        [(u, 2020, lvl, v, "R", None) for u, lvl, v in rows], ENROLLMENT_COUNTS_SCHEMA)


def test_pivot_keeps_first_non_null_and_drops_all_null_entities(spark):
    c = _counts(spark, [(1, 1, None), (1, 1, "5"), (1, 2, "3"), (2, 1, None), (3, 2, "7"), (3, 3, "9")])
    got = {r.unitid: (r.total_enrollment, r.undergrad_enrollment, r.grad_enrollment)
           for r in panels.enrollment_panel(c).collect()}
    assert got == {1: (5.0, 3.0, None), 3: (None, 7.0, None)}


def test_flag_follows_the_winning_total_row(spark):
    rows = [(1, 2020, 1, "9", "A", None), (1, 2020, 1, "4", "C", None), (1, 2020, 1, "4", "B", None),
            (2, 2020, 1, None, None, None), (2, 2020, 1, "x", "P", None), (2, 2020, 2, "3", "R", None)]
    c = spark.createDataFrame(rows, ENROLLMENT_COUNTS_SCHEMA)
    got = {r.unitid: (r.total_enrollment, r.xeytotlt_total) for r in panels.enrollment_panel(c).collect()}
    assert got == {1: (4.0, "B"), 2: (None, "P")}


def _filing(unitid, year, at, **cells):
    row = {f.name: None for f in FINANCE_FILINGS_SCHEMA.fields}
    row.update(unitid=unitid, year=year, submitted_at=at, source_file="f2.csv")
    row.update(cells)
    return tuple(row[f.name] for f in FINANCE_FILINGS_SCHEMA.fields)


def test_latest_submission_wins_and_repeats_collapse(spark):
    from datetime import datetime
    t1, t2 = datetime(2020, 1, 1), datetime(2021, 6, 1)
    rows = [_filing(1, 2019, t1, f2d16="100"), _filing(1, 2019, t1, f2d16="100"),
            _filing(1, 2019, t2, f2d16=" 1.5e+02 "), _filing(None, 2019, t2, f2d16="1"),
            _filing(2, 2019, t1, f2d16="NA", f2fha="1")]
    p = panels.finance_panel(spark.createDataFrame(rows, FINANCE_FILINGS_SCHEMA))
    got = {r.unitid: (r.f2d16, r.f2fha) for r in p.collect()}
    assert got == {1: (150.0, None), 2: (None, 1)}
    assert p.columns[:2] == ["unitid", "year"] and len(p.columns) == 29


def test_proxy_and_quality(spark):
    """F2I05 else F2A04 + F2A05B, quality from the field that supplied the value."""
    cases = [("50", "R", "10", "C", "5", "C", 50.0, True), ("0", "Z", "10", "R", "5", "R", 0.0, False),
             (None, None, "10", "R", "5", "A", 15.0, True), (None, None, "10", "R", "5", "P", 15.0, False),
             (None, None, "10", "R", None, None, None, False)]
    rows = []
    for i, (i05, x05, a04, x04, a5b, x5b, _, _) in enumerate(cases):
        cells = dict(zip(FINANCE_MEASURES, [None] * 13))
        cells.update(f2i05=None if i05 is None else float(i05), f2a04=float(a04),
                     f2a05b=None if a5b is None else float(a5b))
        flags = dict(zip(FINANCE_FLAGS, [None] * 13))
        flags.update(xf2i05=x05, xf2a04=x04, xf2a05b=x5b)
        rows.append((i, 2020, *[cells[m] for m in FINANCE_MEASURES], None, *[flags[x] for x in FINANCE_FLAGS]))
    schema = ("unitid long, year int, " + ", ".join(f"{m} double" for m in FINANCE_MEASURES)
              + ", f2fha int, " + ", ".join(f"{x} string" for x in FINANCE_FLAGS))
    mr = panels.model_ready_panel(spark.createDataFrame(rows, schema))
    got = {r.unitid: (r.expendable_net_assets, r.q_expendable_net_assets) for r in mr.collect()}
    for i, case in enumerate(cases):
        assert got[i] == (case[6], case[7]), (i, got[i])
    lineage = {r.unitid: r.src_expendable_net_assets
               for r in panels.proxy_lineage(spark.createDataFrame(rows, schema)).collect()}
    assert lineage == {0: "f2i05", 1: "f2i05", 2: "f2a04+f2a05b", 3: "f2a04+f2a05b", 4: "f2a04+f2a05b"}


@pytest.fixture()
def exit_case(spark):
    """Entities 1-9 of the exit example: directory rows, filing spans, expected outcome."""
    directory = [
        (1, "A", "VT", 2, 2, "-2", 1, -2, "A"), (2, "B", "VT", 2, 2, "5/1/2021", 3, 2021, "C"),
        (5, "E", "VT", 2, 2, "06/30/2019", 3, 2019, "C"), (6, "F", "VT", 2, 2, "-2", 1, 2023, "A"),
        (7, "G", "VT", 2, 2, None, 1, -2, "A"), (8, "H", "VT", 2, 2, "-2", 1, None, "A"),
        (9, "I", "VT", 3, 2, "-2", 1, -2, "A")]
    last = {1: 2024, 2: 2019, 3: 2023, 4: 2024, 5: 2019, 6: 2020, 7: 2019, 8: 2018, 9: 2024}
    panel = [(e, y) for e, ly in last.items() for y in range(2014, ly + 1)]
    mr = spark.createDataFrame(panel, "unitid long, year int")
    cur = spark.createDataFrame(directory, DIRECTORY_CURRENT_SCHEMA)
    return mr, cur


def test_exit_years_and_labels(spark, exit_case):
    mr, cur = exit_case
    params = PanelParams()
    exits = {r.unitid: (r.exit_year, r.exit_source) for r in labels.exit_years(mr, cur, params).collect()}
    assert 9 not in exits
    assert exits[1] == (None, None) and exits[2] == (2021, "dated") and exits[3] == (2024, "inferred")
    assert exits[4] == (2025, "inferred") and exits[5] == (2019, "dated")
    assert exits[6] == (2021, "inferred") and exits[7] == (2020, "inferred") and exits[8] == (None, None)
    cohort = {r.unitid: r.label for r in labels.cohort_labels(
        mr, labels.exit_years(mr, cur, params), params, (2019,)).collect()}
    assert cohort == {1: 0, 2: 1, 3: 1, 4: 0, 6: 1, 7: 1}


def test_silent_exits_are_closed(spark, exit_case):
    mr, cur = exit_case
    from exitwatch.plans.panels import MODEL_READY_COLUMNS
    full = mr.select("unitid", "year", *[F.lit(None).cast("double").alias(c) for c in MODEL_READY_COLUMNS[2:14]],
                     *[F.lit(False).alias(c) for c in MODEL_READY_COLUMNS[14:22]],
                     F.lit(0).alias("reported_field_count"), F.lit(False).alias("all_fields_reported"))
    lab = labels.labeled_panel(full, cur)
    roll = {r.unitid: (r.in_directory, r.closed) for r in labels.entity_rollup(lab).collect()}
    assert roll[3] == (False, True) and roll[4] == (False, True)
    assert roll[7] == (True, True)           # a missing close date counts as set
    assert roll[8] == (True, False)          # a missing death year does not
