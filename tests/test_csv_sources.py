"""Drifting yearly CSV files bound by name (made-up files written by the test)."""

from __future__ import annotations

import os

import numpy as np
import pytest

from exitwatch.sources.csv_files import LATIN1, read_csv, read_period_files, read_typed_csv
from exitwatch.sources.csv_records import open_parts
from exitwatch.sources.tables import DIRECTORY_LEGACY_SCHEMA, FINANCE_FILINGS_SCHEMA


def _write(path: str, text: str, encoding: str = "utf-8") -> str:
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return path


def test_schema_drift_is_bound_by_name(spark, tmp_path):
    a = _write(os.path.join(tmp_path, "f1415.csv"),
               "UNITID,F2D16,XF2D16,F2H02   \n1,100,R,7\n2,200,A,\n")
    b = _write(os.path.join(tmp_path, "f1516.csv"),
               "F2H02,EXTRA,XF2D16,UNITID,F2D16,F2I07\n8,zz,C,1,110,90\n")
    c = _write(os.path.join(tmp_path, "f1617.csv"),
               "﻿UNITID,F2D16,F2H02\n1,NA,.\n3,\"1,5\",9\n", "utf-8")
    df = read_period_files(spark, {2015: a, 2016: b, 2017: c}, FINANCE_FILINGS_SCHEMA)
    assert df.columns == [f.name for f in FINANCE_FILINGS_SCHEMA.fields]
    rows = {(r.unitid, r.year): r for r in df.collect()}
    assert rows[(1, 2015)].f2d16 == "100" and rows[(1, 2015)].f2h02 == "7"
    assert rows[(2, 2015)].xf2d16 == "A" and rows[(2, 2015)].f2h02 is None
    assert rows[(1, 2016)].f2d16 == "110" and rows[(1, 2016)].f2h02 == "8" and rows[(1, 2016)].f2i07 == "90"
    assert rows[(1, 2017)].f2d16 is None and rows[(1, 2017)].f2h02 == "."
    assert rows[(3, 2017)].f2d16 == "1,5"


def test_latin1_directory_with_selected_columns(spark, tmp_path):
    p = _write(os.path.join(tmp_path, "hd2014.csv"),
               "UNITID,INSTNM,STABBR,CONTROL,SECTOR,OTHER\n1,Old,VT,2,2,x\n2,Café,PR,2,,y\n",
               "latin-1")
    df = read_typed_csv(spark, p, DIRECTORY_LEGACY_SCHEMA, LATIN1,
                        columns=["UNITID", "INSTNM", "STABBR", "CONTROL", "SECTOR"])
    got = {r.unitid: (r.instnm, r.stabbr, r.control, r.sector) for r in df.collect()}
    assert got == {1: ("Old", "VT", 2, 2), 2: ("Café", "PR", 2, None)}


def test_pipeline_over_frames_read_from_csv(spark, tmp_path):
    from datetime import datetime

    from exitwatch.plans.pipeline import Pipeline
    from exitwatch.sources.tables import DIRECTORY_CURRENT_SCHEMA, ENROLLMENT_COUNTS_SCHEMA

    files = {}
    for year in range(2015, 2020):
        rows = "".join(f"{u},{100 - 5 * (year - 2015) * (u == 2)},R\n" for u in (1, 2))
        files[year] = _write(os.path.join(tmp_path, f"f{year}.csv"), "UNITID,F2D16,XF2D16\n" + rows)
    filings = read_period_files(spark, files, FINANCE_FILINGS_SCHEMA)
    enrollment = spark.createDataFrame(
        [(u, y, 1, "50", "R", datetime(y + 1, 1, 1)) for u in (1, 2) for y in range(2015, 2020)],
        ENROLLMENT_COUNTS_SCHEMA)
    current = spark.createDataFrame(
        [(1, "One", "VT", 2, 2, "-2", 1, -2, "A"), (2, "Two", "VT", 2, 2, "-2", 1, -2, "A")],
        DIRECTORY_CURRENT_SCHEMA)
    p = Pipeline.from_frames(spark, filings, enrollment, current)
    feats = {r.unitid: r for r in p.finance_features.where("as_of_year = 2019").collect()}
    assert feats[1].f2d16__slope == 0.0 and feats[2].f2d16__slope == -5.0
    assert feats[2].f2d16__pct3 == (80 - 90) / 90


def test_quoted_cells_keep_line_breaks_quotes_and_commas(spark, tmp_path):
    p = _write(os.path.join(tmp_path, "hd.csv"),
               'UNITID,INSTNM,STABBR,CONTROL,SECTOR\n1,"Two\nlines, ""quoted"" \\",VT,2,2\n2,Plain,NY,2,2\n')
    got = {r.unitid: r.instnm for r in read_typed_csv(spark, p, DIRECTORY_LEGACY_SCHEMA).collect()}
    assert got == {1: 'Two\nlines, "quoted" \\', 2: "Plain"}


@pytest.mark.parametrize("encoding, end", [("utf-8-sig", "\n"), ("latin-1", "\r\n")])
def test_one_large_file_is_split_at_record_ends(spark, tmp_path, encoding, end):
    """Cells hold line breaks, quotes and commas, some of them over many parts of the file."""
    rng = np.random.default_rng(2)
    cells = ["plain", "", '"two\nlines"', '"a ""quoted"" word"', '"1,5"', '"\n\n"', '"x\n' + "long line\n" * 300 + '"', "café", " pad ",
             '""', '"""\n"""', "back\\slash"]
    lines = ["ID,Name  ,Note", *(f"{i},{a},{b}" for i, (a, b) in enumerate(rng.choice(cells, (2000, 2))))]
    path = _write(os.path.join(tmp_path, "large.csv"), end.join(lines) + end, encoding)
    spark_encoding = LATIN1 if encoding == "latin-1" else "UTF-8"
    want = read_csv(spark, path, spark_encoding).collect()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        split = read_csv(spark, path, spark_encoding, split=True)
        assert split.columns == ["ID", "Name", "Note"]
        got = split.collect()
        assert spark.read.text(path).rdd.getNumPartitions() > 50
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(got) == 2000
    assert sorted(got, key=lambda r: int(r.ID)) == want


def test_parts_that_begin_inside_quotes():
    assert open_parts([("b", 0, 2), ("a", 20, 0), ("a", 0, 3), ("a", 10, 2), ("a", 30, 1)]) == {
        ("a", 0): False, ("a", 10): True, ("a", 20): True, ("a", 30): True, ("b", 0): False}
    with pytest.raises(ValueError, match="odd number of quotes"):
        open_parts([("a", 0, 1), ("b", 0, 2)])


def test_files_of_one_series_in_two_encodings(spark, tmp_path):
    """Listings made up for the test; only a byte-order mark tells the encodings apart."""
    from exitwatch.plans.jobs import directory_from_files

    old = _write(os.path.join(tmp_path, "hd2014.csv"), "UNITID,INSTNM,STABBR\n1, Café \u00c3\u00a9,VT\n1, Café \u00c3\u00a9,VT\n", "latin-1")
    new = _write(os.path.join(tmp_path, "hd2020.csv"), 'UNITID,ACT,INSTNM\n2,A,"Écôle\n""Ŵ"", \\"\n3,,""\n', "utf-8-sig")
    rows = {(r.snapshot_year, r.unitid, r.instnm, r.stabbr, r.act) for r in directory_from_files(spark, {2014: old, 2020: new}).collect()}
    assert rows == {(2014, 1, " Café \u00c3\u00a9", "VT", None), (2020, 2, 'Écôle\n"Ŵ", \\', None, "A"), (2020, 3, None, None, None)}
