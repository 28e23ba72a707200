"""Column expressions: cell parsing, dates, ratios and report formats."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from exitwatch.functions import (
    cell_kind, parse_mdy_date, parse_number, parse_whole,
    safe_div, signed_log,
)


def test_numbers_in_their_written_forms(spark):
    cells = ["123", "123.0", "  123 ", "1.230000e+02", "-5", ".5", "12.", "\t7\n",
             None, " ", "NA", ".", "n/a", "-", "NULL", "#VALUE!", "NaN", "1d", "1,000"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [(r.c, r.v, r.k) for r in df.select("c", parse_number("c").alias("v"),
                                              cell_kind("c").alias("k")).collect()]
    expected_values = [123, 123, 123, 123, -5, 0.5, 12, 7] + [None] * 11
    for (c, v, k), e in zip(got, expected_values):
        assert v == e, (c, v)
    kinds = [k for _, _, k in got]
    assert kinds[:8] == ["parsed"] * 8
    assert kinds[8:10] == ["blank", "blank"]
    assert kinds[10:] == ["junk"] * 9


def test_whole_numbers_only_for_integer_fields(spark):
    df = spark.createDataFrame([("1",), ("2.0",), ("1.5",), ("x",), (None,)], "c string")
    got = [r.v for r in df.select(parse_whole("c").alias("v")).collect()]
    assert got == [1, 2, None, None, None]
    kinds = [r.k for r in df.select(cell_kind("c", whole=True).alias("k")).collect()]
    assert kinds == ["parsed", "parsed", "junk", "junk", "blank"]


def test_close_dates_parse_untrimmed(spark):
    cells = ["5/1/2021", "05/01/2021", " 05/01/2021", "15/40/2022", "2/30/2021", "-2", None, "1/1/20211"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.d for r in df.select(parse_mdy_date("c").alias("d")).collect()]
    assert [str(d) if d else None for d in got] == ["2021-05-01", "2021-05-01", None, None, None,
                                                     None, None, None]


def test_ratios_and_signed_log(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0), (None, 2.0), (3.0, None)], "a double, b double")
    got = [r.r for r in df.select(safe_div("a", "b").alias("r")).collect()]
    assert got == [0.5, None, None, None]
    vals = [60.0, 30.0, 10.0, -50.0, 7.0, 5.0, None]
    df2 = spark.createDataFrame([(v,) for v in vals], "v double")
    logs = [r.l for r in df2.select(signed_log("v").alias("l")).collect()]
    expected = [4.110874, 3.433987, 2.397895, -3.931826, 2.079442, 1.791759, None]
    for g, e in zip(logs, expected):
        assert (g is None and e is None) or math.isclose(g, e, abs_tol=1e-6)


def test_half_away_rounding_of_the_stand_in_score(spark):
    from exitwatch.plans.scoring import stand_in_score
    df = spark.createDataFrame([(0.0,), (None,), (1.0,), (-1.0,), (1 / 3,)], "f2d16__pct3 double")
    got = [r.s for r in df.select(stand_in_score().alias("s")).collect()]
    assert got == [0.5, 0.5, 0.25, 0.75, 0.38]
    assert df.select(F.lit(1)).count() == 5
