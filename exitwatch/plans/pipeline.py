"""Lazy wiring of the stages, from the raw tables to the feature matrices.

``Pipeline`` builds each stage's DataFrame on first use and hands back the
same object afterwards, so one query plan shares every upstream stage and
Spark reuses its shuffles.  Nothing here triggers a Spark action.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitwatch.config import DEFAULT_PANEL, PER_CAPITA_FEATURES, PanelParams
from exitwatch.plans import directory, features, labels, panels
from exitwatch.sources import tables


class Pipeline:
    """Stages of one early-warning run over the four raw tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, params: PanelParams = DEFAULT_PANEL):
        self.spark = spark
        self.data_dir = data_dir
        self.params = params

    @classmethod
    def from_frames(cls, spark: SparkSession, filings: DataFrame, enrollment_counts: DataFrame,
                    current: DataFrame, legacy: DataFrame | None = None,
                    params: PanelParams = DEFAULT_PANEL, name: str | None = None) -> "Pipeline":
        """A pipeline over raw tables already loaded (for example from yearly CSV files).

        The frames must follow the declared raw schemas (``exitwatch.sources.tables``);
        ``name`` identifies the input in saved model runs; without it the runs are this
        pipeline's own.
        """
        p = cls(spark, name or f"frames-{uuid.uuid4().hex}", params)
        p.__dict__.update(filings=filings, enrollment_counts=enrollment_counts, current=current)
        if legacy is not None:
            p.__dict__["legacy"] = legacy
        return p

    # raw tables
    @cached_property
    def filings(self) -> DataFrame:
        return tables.finance_filings(self.spark, self.data_dir)

    @cached_property
    def enrollment_counts(self) -> DataFrame:
        return tables.enrollment_counts(self.spark, self.data_dir)

    @cached_property
    def current(self) -> DataFrame:
        return tables.directory_current(self.spark, self.data_dir)

    @cached_property
    def legacy(self) -> DataFrame:
        return tables.directory_legacy(self.spark, self.data_dir)

    @cached_property
    def yearly(self) -> DataFrame:
        return tables.directory_yearly(self.spark, self.data_dir)

    @cached_property
    def snapshots(self) -> DataFrame:
        return directory.dated_snapshots(self.legacy, self.yearly, self.current, self.params)

    # panels
    @cached_property
    def finance_panel(self) -> DataFrame:
        return panels.finance_panel(self.filings)

    @cached_property
    def enrollment_panel(self) -> DataFrame:
        return panels.enrollment_panel(self.enrollment_counts)

    @cached_property
    def model_ready(self) -> DataFrame:
        return panels.model_ready_panel(self.finance_panel)

    @cached_property
    def labeled(self) -> DataFrame:
        return labels.labeled_panel(self.model_ready, self.current)

    @cached_property
    def proxy_lineage(self) -> DataFrame:
        return panels.proxy_lineage(self.finance_panel)

    # entities and labels
    @cached_property
    def panel_entities(self) -> DataFrame:
        return self.model_ready.select("unitid").distinct()

    @cached_property
    def excluded(self) -> DataFrame:
        return directory.excluded_entities(self.panel_entities, self.current, self.params)

    @cached_property
    def exits(self) -> DataFrame:
        return labels.exit_years(self.model_ready, self.current, self.params)

    @cached_property
    def cohort(self) -> DataFrame:
        return labels.cohort_labels(self.model_ready, self.exits, self.params)

    @cached_property
    def training_cohort(self) -> DataFrame:
        return self.cohort.where(F.col("as_of_year").isin(*self.params.training_as_of))

    @cached_property
    def inference_cohort(self) -> DataFrame:
        return self.cohort.where(F.col("as_of_year") == self.params.inference_as_of)

    # features
    @cached_property
    def cohort_finance(self) -> DataFrame:
        """Finance features and label of every cohort row (all as-of years)."""
        return features.cohort_finance(self.model_ready, self.current, self.params)

    @cached_property
    def finance_features(self) -> DataFrame:
        return self.cohort_finance.drop("label")

    @cached_property
    def enrollment_features(self) -> DataFrame:
        return features.enrollment_features(self.enrollment_panel, self.cohort, self.params)

    @cached_property
    def per_capita_features(self) -> DataFrame:
        return self.all_features.select(*features.KEYS, *PER_CAPITA_FEATURES)

    @cached_property
    def training_matrix(self) -> DataFrame:
        rows = self.cohort_finance.where(F.col("as_of_year").isin(*self.params.training_as_of))
        return features.feature_matrix(rows, self.enrollment_panel, self.params)

    @cached_property
    def inference_matrix(self) -> DataFrame:
        rows = self.cohort_finance.where(F.col("as_of_year") == self.params.inference_as_of)
        return features.feature_matrix(rows, self.enrollment_panel, self.params, with_label=False)

    @cached_property
    def all_features(self) -> DataFrame:
        """The 37 features of every cohort row (all as-of years), with the label."""
        return features.feature_matrix(self.cohort_finance, self.enrollment_panel, self.params)
