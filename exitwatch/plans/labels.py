"""Exit labels: the labeled panel, per-entity rollups, exit years and cohorts.

Exit years come from the whole history (a dated close in the directory, else
the last filing year + 1 for a closed entity); features never look past the
as-of year, only the label does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exitwatch.config import DEFAULT_PANEL, PanelParams
from exitwatch.plans.directory import excluded_classes, exit_signals
from exitwatch.plans.panels import MODEL_READY_COLUMNS

LABELED_EXTRA = ("instnm", "stabbr", "control", "sector", "act", "closed", "closed_date",
                 "in_directory")
LABELED_COLUMNS = (*MODEL_READY_COLUMNS, *LABELED_EXTRA)


def directory_labels(current: DataFrame) -> DataFrame:
    """Directory attributes plus the closed flag and date, one row per listed entity."""
    signals = exit_signals(current).select("unitid", "closed", "closed_date")
    return (current.select("unitid", "instnm", "stabbr", "control", "sector", "act")
                   .join(signals, "unitid", "left")
                   .withColumn("in_directory", F.lit(True)))


def labeled_panel(model_ready: DataFrame, current: DataFrame) -> DataFrame:
    """Every model-ready row with its current directory attributes and closed flag.

    An entity missing from the directory counts as closed (a silent exit) with
    no close date.  The directory is an entity-level dimension; the planner
    broadcasts it only when its measured size allows.
    """
    joined = model_ready.join(directory_labels(current), "unitid", "left")
    return joined.select(
        *MODEL_READY_COLUMNS, "instnm", "stabbr", "control", "sector", "act",
        F.coalesce("closed", F.lit(True)).alias("closed"),
        "closed_date",
        F.coalesce("in_directory", F.lit(False)).alias("in_directory"),
    )


def entity_rollup(labeled: DataFrame) -> DataFrame:
    """Per entity: matched in the directory, closed, filing years, first and last year."""
    return labeled.groupBy("unitid").agg(
        F.bool_or("in_directory").alias("in_directory"),
        F.bool_or("closed").alias("closed"),
        F.count_distinct("year").cast("int").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def panel_entity_years(model_ready: DataFrame) -> DataFrame:
    """Per panel entity: the last filing year (one small row per entity)."""
    return model_ready.groupBy("unitid").agg(F.max("year").alias("last_year"))


def exit_years(model_ready: DataFrame, current: DataFrame,
               params: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Per remaining (not excluded) entity: last filing year, exit year and its source.

    The exit year is the year of the directory close date when there is one;
    else, for a closed entity (silent exits included), the last filing year + 1;
    else null.  A death year sets the closed flag but never the year.
    Everything here is entity-level: the panel is first reduced to one row per
    entity, then joined with the directory.
    """
    return with_exit_years(panel_entity_years(model_ready), current, params)


def with_exit_years(rows: DataFrame, current: DataFrame, params: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """``rows`` (with ``unitid`` and ``last_year``) of remaining entities, with exit year and source."""
    excluded = excluded_classes(current, params)
    signals = exit_signals(current).select("unitid", "closed", "closed_date")
    j = (rows.join(excluded.select("unitid"), "unitid", "left_anti")
             .join(signals, "unitid", "left"))
    closed = F.coalesce("closed", F.lit(True))
    dated = F.year("closed_date")
    exit_year = F.coalesce(dated, F.when(closed, F.col("last_year") + 1))
    source = F.when(dated.isNotNull(), F.lit("dated")).when(closed, F.lit("inferred"))
    return j.select(*rows.columns, exit_year.cast("int").alias("exit_year"), source.alias("exit_source"))


def with_last_year(model_ready: DataFrame) -> DataFrame:
    """Panel rows with the last filing year of their entity; the rows stay grouped by entity.

    Later groupings and joins by entity need no further shuffle.
    """
    return model_ready.withColumn("last_year", F.max("year").over(Window.partitionBy("unitid")))


def _at_risk() -> Column:
    return F.col("exit_year").isNull() | (F.col("exit_year") > F.col("as_of_year"))


def _label(params: PanelParams) -> Column:
    within = F.coalesce(F.col("exit_year") <= F.col("as_of_year") + params.horizon, F.lit(False))
    return F.when(F.col("as_of_year") != params.inference_as_of, within.cast("int"))


def label_filed(filed: DataFrame, current: DataFrame, params: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """The cohort rows among ``filed``, with their label.

    ``filed`` holds one row per entity and as-of year in which it filed, with the
    entity's ``last_year``, and any other columns.
    """
    rows = with_exit_years(filed, current, params).where(_at_risk())
    return rows.withColumn("label", _label(params)).drop("last_year", "exit_year", "exit_source")


def cohort_labels(model_ready: DataFrame, exits: DataFrame,
                  params: PanelParams = DEFAULT_PANEL,
                  as_of_years: tuple[int, ...] | None = None) -> DataFrame:
    """Cohort rows (unitid, as_of_year, label) for every as-of year at once.

    An entity belongs to the cohort of year Y when it is not excluded (it has an
    ``exits`` row), filed in Y, and its exit year is null or after Y.  The label
    is 1 when it exits within the horizon; null for the inference year.
    """
    years = as_of_years or params.all_as_of
    filed = (model_ready.where(F.col("year").isin(*years))
                        .select("unitid", F.col("year").alias("as_of_year")))
    j = filed.join(exits.select("unitid", "exit_year"), "unitid", "inner")
    return j.where(_at_risk()).select("unitid", "as_of_year", _label(params).alias("label"))
