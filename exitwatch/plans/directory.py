"""Directory snapshots: exit signals, merging and comparing snapshots, exclusions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exitwatch.config import DEFAULT_PANEL, PanelParams
from exitwatch.functions import parse_mdy_date, trim_ws
from exitwatch.operators.latest import latest_non_null_aggs

EXIT_SIGNAL_COLUMNS = ("unitid", "closedat_set", "deathyr_set", "inactive", "closed",
                       "closed_date", "close_year")


def exit_signals(directory: DataFrame, keys=("unitid",)) -> DataFrame:
    """Per listed entity: the three exit signals, the closed flag and the parsed close date.

    * ``closedat_set``: trimmed close date is not ``-2`` (a null date counts as set);
    * ``deathyr_set``: death year is neither null nor ``-2``;
    * ``inactive``: the activity code is 3.

    The close date is parsed untrimmed as month/day/year, so padded or
    impossible dates give null.
    """
    c = F.col
    closedat_set = ~trim_ws("closedat").eqNullSafe(F.lit("-2"))
    deathyr_set = c("deathyr").isNotNull() & (c("deathyr") != -2)
    inactive = c("cyactive").eqNullSafe(F.lit(3))
    staged = directory.select(
        *keys,
        closedat_set.alias("closedat_set"),
        F.coalesce(deathyr_set, F.lit(False)).alias("deathyr_set"),
        inactive.alias("inactive"),
        "closedat",
    )
    closed_date = F.when(c("closedat_set"), parse_mdy_date("closedat"))
    return staged.select(
        *keys, "closedat_set", "deathyr_set", "inactive",
        (c("closedat_set") | c("deathyr_set") | c("inactive")).alias("closed"),
        closed_date.alias("closed_date"),
        F.year(closed_date).alias("close_year"),
    )


def duplicate_keys(df: DataFrame, key: str = "unitid") -> DataFrame:
    """Keys that occur more than once (empty when the key is unique)."""
    return df.groupBy(key).count().where(F.col("count") > 1)


def assert_unique(df: DataFrame, key: str = "unitid", what: str = "table") -> None:
    """Fail when ``key`` repeats; reads one row at most from the duplicate check."""
    dup = duplicate_keys(df, key).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: {key} {dup[0][key]} occurs {dup[0]['count']} times")


DIRECTORY_MERGED_COLUMNS = ("unitid", "instnm", "stabbr", "control", "sector",
                            "in_current", "in_legacy")


def merge_snapshots(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Cell-by-cell merge: the current value wins, the legacy one fills gaps, all keys survive.

    The snapshots are stacked with their recency and reduced per entity with
    ``latest_non_null_aggs`` -- one grouped aggregation, and it extends to any number
    of yearly snapshots.
    """
    attrs = ["instnm", "stabbr", "control", "sector"]
    stacked = (current.select("unitid", *attrs, F.lit(2).alias("_recency"))
               .unionByName(legacy.select("unitid", *attrs, F.lit(1).alias("_recency"))))
    merged = stacked.groupBy("unitid").agg(
        *latest_non_null_aggs("_recency", attrs),
        F.bool_or(F.col("_recency") == 2).alias("in_current"),
        F.bool_or(F.col("_recency") == 1).alias("in_legacy"))
    return merged.select(*DIRECTORY_MERGED_COLUMNS)


def snapshot_diff(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Entities dropped, added, or reclassified in control or sector between snapshots."""
    cur = current.select("unitid", F.col("control").alias("control_current"),
                         F.col("sector").alias("sector_current"),
                         F.lit(True).alias("_cur"))
    old = legacy.select("unitid", F.col("control").alias("control_legacy"),
                        F.col("sector").alias("sector_legacy"),
                        F.lit(True).alias("_old"))
    j = cur.join(old, "unitid", "full")
    changed = (~F.col("control_current").eqNullSafe(F.col("control_legacy"))
               | ~F.col("sector_current").eqNullSafe(F.col("sector_legacy")))
    status = (F.when(F.col("_old").isNull(), F.lit("only_current"))
               .when(F.col("_cur").isNull(), F.lit("only_legacy"))
               .when(changed, F.lit("reclassified")))
    return (j.select("unitid", status.alias("status"), "control_legacy", "sector_legacy",
                     "control_current", "sector_current")
             .where(F.col("status").isNotNull()))


def excluded_classes(current: DataFrame, params: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Directory entities in an excluded sector or control, with the reason."""
    by_control = F.coalesce(F.col("control").isin(*params.excluded_controls), F.lit(False))
    by_sector = F.coalesce(F.col("sector").isin(*params.excluded_sectors), F.lit(False))
    reason = (F.when(by_control & by_sector, F.lit("both"))
               .when(by_control, F.lit("control"))
               .when(by_sector, F.lit("sector")))
    return (current.select("unitid", "control", "sector", reason.alias("reason"))
                   .where(F.col("reason").isNotNull()))


def excluded_entities(panel_entities: DataFrame, current: DataFrame,
                      params: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Panel entities the current directory classes in an excluded sector or control.

    ``panel_entities`` holds one ``unitid`` per entity of the panel.  Null classes
    never exclude and entities absent from the directory are never excluded.
    """
    return excluded_classes(current, params).join(panel_entities, "unitid", "left_semi")


ATTRIBUTES = ("instnm", "stabbr", "control", "sector")


def dated_snapshots(legacy: DataFrame, yearly: DataFrame, current: DataFrame,
                    params: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """All directory snapshots in one table, each listing with its ``snapshot_year``.

    The legacy snapshot counts as the first year and the current one as the last;
    yearly snapshots of those years or outside them are left out.
    """
    first, last = params.first_period, params.last_period
    between = yearly.where((F.col("snapshot_year") > first) & (F.col("snapshot_year") < last))
    return (legacy.withColumn("snapshot_year", F.lit(first))
            .unionByName(between, allowMissingColumns=True)
            .unionByName(current.withColumn("snapshot_year", F.lit(last)), allowMissingColumns=True))


def directory_history(snapshots: DataFrame) -> DataFrame:
    """One row per entity and longest run of consecutive years listed with equal attributes.

    Of repeated listings in one snapshot each attribute takes its smallest non-null
    value.  ``reclassified`` tells that control or sector differs from the entity's
    previous run.  Windows hold one entity's snapshots: one row per year.
    """
    listed = snapshots.groupBy("unitid", "snapshot_year").agg(*[F.min(a).alias(a) for a in ATTRIBUTES])
    by_year = Window.partitionBy("unitid").orderBy("snapshot_year")
    year, all_of, classes = F.col("snapshot_year"), F.struct(*ATTRIBUTES), F.struct("control", "sector")
    before = F.lag(year).over(by_year)
    goes_on = F.coalesce(before == year - 1, F.lit(False)) & all_of.eqNullSafe(F.lag(all_of).over(by_year))
    changed = before.isNotNull() & ~classes.eqNullSafe(F.lag(classes).over(by_year))
    runs = listed.select("*", (~goes_on).cast("int").alias("starts"), changed.alias("changed")).withColumn(
        "run", F.sum("starts").over(by_year))
    return runs.groupBy("unitid", "run").agg(
        F.min(year).alias("from_year"), F.max(year).alias("to_year"),
        *[F.first(a).alias(a) for a in ATTRIBUTES], F.bool_or("changed").alias("reclassified")).drop("run")


def exit_years_from_snapshots(exits: DataFrame, snapshots: DataFrame,
                              params: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Exit years dated by what the snapshots show, beside those in ``exits``.

    For an entity that has exited, the first of these counts: the close date in the
    latest snapshot that has one; the first year of the closed listings that its last
    listing ends; the year after its last listing; without any listing, the year in
    ``exits``.  Listings of the first snapshot carry no exit signals.
    """
    year, signalled = F.col("snapshot_year"), F.col("snapshot_year") > params.first_period
    listed = exit_signals(snapshots, ("unitid", "snapshot_year")).groupBy("unitid", "snapshot_year").agg(
        F.bool_or(F.col("closed") & signalled).alias("closed"),
        F.max(F.when(signalled, F.col("closed_date"))).alias("closed_date"))
    # One value per snapshot at most in the list of closed years.
    per_entity = listed.groupBy("unitid").agg(
        F.year(F.max_by("closed_date", F.when(F.col("closed_date").isNotNull(), year))).alias("dated"),
        F.max(year).alias("last_listed"), F.max(F.when(~F.col("closed"), year)).alias("last_open"),
        F.collect_set(F.when(F.col("closed"), year)).alias("closed_years"))
    flagged = F.array_min(F.filter("closed_years", lambda y: y > F.coalesce("last_open", F.lit(0))))
    dates = {"close_date": F.col("dated"), "flagged": flagged, "dropped": F.col("last_listed") + 1,
             "inferred": F.col("old_exit_year")}
    exited = F.col("old_exit_year").isNotNull()
    found = exits.select("unitid", "last_year", F.col("exit_year").alias("old_exit_year")).join(
        per_entity, "unitid", "left")
    return found.select(
        "unitid", "last_year", "old_exit_year",
        F.when(exited, F.coalesce(*dates.values())).cast("int").alias("exit_year"),
        F.when(exited, F.coalesce(*[F.when(d.isNotNull(), F.lit(e)) for e, d in dates.items()])).alias("evidence"),
    ).withColumn("years_off", F.col("exit_year") - F.col("old_exit_year"))
