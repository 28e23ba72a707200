"""Directory snapshots over the years: hand-checked results on made-up listings."""

from __future__ import annotations

from exitwatch.plans import directory
from exitwatch.sources.tables import (
    DIRECTORY_CURRENT_SCHEMA, DIRECTORY_LEGACY_SCHEMA, DIRECTORY_YEARLY_SCHEMA,
)

OPEN, INACTIVE = ("-2", 1, -2, "A"), ("-2", 3, -2, "C")


def _snapshots(spark):
    legacy = [(1, "Oak", "VT", 2, 2), (2, "Elm", None, 2, 2), (3, "Ash", "NY", 2, None)]
    yearly = [
        (2015, 1, "Oak", "VT", 2, 2, *OPEN), (2015, 1, "Oak", None, 2, 2, *OPEN),     # listed twice
        (2017, 1, "Oak", "VT", 2, 2, *OPEN),                                          # missing in 2016
        (2018, 1, "Oak", "VT", 3, 3, *OPEN),
        (2015, 2, "Elm", None, 2, 2, *OPEN), (2016, 2, "Elm", None, 2, 2, *INACTIVE),
        (2018, 2, "Elm", None, 2, 2, *INACTIVE),
        (2016, 3, "Ash", "NY", 2, 2, "5/1/2017", 1, -2, "C"), (2014, 3, "Early", "NY", 2, 2, *OPEN),
    ]
    current = [(1, "Oak U", "VT", 3, 3, *OPEN)]
    return directory.dated_snapshots(spark.createDataFrame(legacy, DIRECTORY_LEGACY_SCHEMA),
                                     spark.createDataFrame(yearly, DIRECTORY_YEARLY_SCHEMA),
                                     spark.createDataFrame(current, DIRECTORY_CURRENT_SCHEMA))


def test_history_has_one_row_per_unchanged_run(spark):
    rows = directory.directory_history(_snapshots(spark)).collect()
    assert {tuple(r) for r in rows} == {
        (1, 2014, 2015, "Oak", "VT", 2, 2, False), (1, 2017, 2017, "Oak", "VT", 2, 2, False),
        (1, 2018, 2018, "Oak", "VT", 3, 3, True), (1, 2024, 2024, "Oak U", "VT", 3, 3, False),
        (2, 2014, 2016, "Elm", None, 2, 2, False), (2, 2018, 2018, "Elm", None, 2, 2, False),
        (3, 2014, 2014, "Ash", "NY", 2, None, False), (3, 2016, 2016, "Ash", "NY", 2, 2, True)}


def test_exits_are_dated_by_the_best_evidence(spark):
    exits = spark.createDataFrame([(1, 2024, None), (2, 2015, 2016), (3, 2016, 2018), (4, 2016, 2017)],
                                  "unitid long, last_year int, exit_year int")
    found = directory.exit_years_from_snapshots(exits, _snapshots(spark)).collect()
    assert {tuple(r) for r in found} == {
        (1, 2024, None, None, None, None), (2, 2015, 2016, 2016, "flagged", 0),
        (3, 2016, 2018, 2017, "close_date", -1), (4, 2016, 2017, 2017, "inferred", 0)}
