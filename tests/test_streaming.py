"""Streaming ingest: resume after a stop, late revisions, replayed batches (made-up filings)."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import types as T

from exitwatch.config import FINANCE_FEATURES
from exitwatch.plans import panels
from exitwatch.sources.tables import FINANCE_FILINGS_SCHEMA
from exitwatch.streaming import feature_refresh, ingest
from frames import assert_same_rows


def _filing(unitid, year, at, revenue):
    row = {f.name: None for f in FINANCE_FILINGS_SCHEMA.fields}
    row.update(unitid=unitid, year=year, submitted_at=at, source_file="made_up.csv", f2d16=revenue,
               xf2d16="R")
    return tuple(row[f.name] for f in FINANCE_FILINGS_SCHEMA.fields)


def test_resume_and_late_revisions(spark, tmp_path):
    first = [_filing(1, 2019, datetime(2020, 1, 1), "100"), _filing(2, 2019, datetime(2020, 1, 2), "5"),
             _filing(None, 2019, datetime(2020, 1, 3), "7")]
    # A revision of entity 1 arriving years later, an older duplicate of entity 2, a new year.
    second = [_filing(1, 2019, datetime(2023, 5, 1), " 1.2e+02"), _filing(2, 2019, datetime(2019, 12, 1), "9"),
              _filing(2, 2020, datetime(2021, 1, 1), "6")]
    src, table, ckpt = (os.path.join(str(tmp_path), n) for n in ("src", "panel", "ckpt"))
    spark.createDataFrame(first, FINANCE_FILINGS_SCHEMA).coalesce(1).write.parquet(f"{src}/a")
    ingest.ingest_finance(spark, f"{src}/*", table, ckpt)
    spark.createDataFrame(second, FINANCE_FILINGS_SCHEMA).coalesce(1).write.parquet(f"{src}/b")
    ingest.ingest_finance(spark, f"{src}/*", table, ckpt)           # resumes from the checkpoint
    got = ingest.finance_panel_from_store(ingest.read_finance_store(spark, table)).toPandas()
    batch = panels.finance_panel(spark.createDataFrame(first + second, FINANCE_FILINGS_SCHEMA)).toPandas()
    assert_same_rows(got, batch, ["unitid", "year"])
    assert sorted(zip(got.unitid, got.year, got.f2d16)) == [(1, 2019, 120.0), (2, 2019, 5.0), (2, 2020, 6.0)]
    quarantined = spark.read.parquet(f"{table}_quarantine").count()
    assert quarantined == 1


def _values(store):
    return sorted((r.unitid, r.year, r.f2d16) for r in store.read().collect())


def test_a_batch_applied_again_changes_nothing(spark, tmp_path):
    store = ingest.finance_store(spark, str(tmp_path / "t"))
    old, new = (spark.createDataFrame([_filing(1, 2019, at, value)], FINANCE_FILINGS_SCHEMA)
                for at, value in ((datetime(2020, 1, 1), "1"), (datetime(2021, 1, 1), "2")))
    for batch in (old, new, old):
        assert store.append(batch) == 1
    assert _values(store) == [(1, 2019, "2")]


def test_many_small_batches_are_merged_and_a_late_one_writes_its_own_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("exitwatch.streaming.store.MOST_PARTS", 3)
    store = ingest.finance_store(spark, str(tmp_path / "t"))
    at = datetime(2020, 1, 1)
    assert store.append(spark.createDataFrame([_filing(i, 2019, at, "0") for i in range(50)],
                                              FINANCE_FILINGS_SCHEMA)) == 50
    for day in range(2, 8):
        late = [_filing(1, 2019, datetime(2020, 1, day), str(day))]
        assert store.append(spark.createDataFrame(late, FINANCE_FILINGS_SCHEMA)) == 1
    parts = store.version()[1]
    assert len(parts) <= 3 and parts[0]["rows"] == 50       # the large part was never rewritten
    assert _values(store) == [(i, 2019, "7" if i == 1 else "0") for i in range(50)]
    assert store.superseded() and not {p["name"] for p in parts} & {s.rsplit("/", 1)[1] for s in store.superseded()}
    touched = spark.createDataFrame([(1,), (99,)], "unitid long")
    assert [(r.unitid, r.f2d16) for r in store.read(touched).collect()] == [(1, "7")]


def test_an_unpublished_part_is_not_read(spark, tmp_path):
    store = ingest.finance_store(spark, str(tmp_path / "t"))
    assert _values(store) == [] and store.append(spark.createDataFrame([], FINANCE_FILINGS_SCHEMA)) == 0
    rows = ingest.latest_raw(spark.createDataFrame([_filing(1, 2019, None, "1")], FINANCE_FILINGS_SCHEMA))
    rows.write.parquet(f"{store.path}/part-interrupted")
    assert _values(store) == []


def test_only_changed_feature_rows_are_added(spark, tmp_path):
    """Made-up features: one row stays, one changes, one leaves the cohort, one is new."""
    def frame(values):
        rows = [(unitid, year, *[value] * len(FINANCE_FEATURES)) for (unitid, year), value in values.items()]
        return spark.createDataFrame(rows, T.StructType(feature_refresh.FEATURE_SCHEMA.fields[:len(rows[0])]))

    table = feature_refresh.feature_store(spark, str(tmp_path / "f"))
    steps = [({(1, 2018): 1.0, (1, 2019): None, (2, 2018): 3.0}, 3),
             ({(1, 2018): 1.0, (1, 2019): 5.0, (3, 2018): 4.0}, 3),
             ({(1, 2018): 1.0, (1, 2019): 5.0, (3, 2018): 4.0}, 0),
             ({(1, 2018): 1.0, (1, 2019): 5.0, (3, 2018): 4.0, (2, 2018): 3.0}, 1)]
    for values, added in steps:
        new = feature_refresh.changed_rows(frame(values), table.read(), table.version()[0] + 1)
        assert table.append(new) == added
        got = feature_refresh.read_features(spark, table.path).collect()
        assert {(r.unitid, r.as_of_year): r[FINANCE_FEATURES[0]] for r in got} == values
