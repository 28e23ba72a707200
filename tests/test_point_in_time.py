"""Features never look past their as-of year; only the label does."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from exitwatch.config import MODEL_READY_MEASURES
from exitwatch.plans.pipeline import Pipeline
from frames import assert_same_rows


def test_changing_later_years_changes_no_earlier_feature(spark):
    folder = data_dir("sf0.001")
    base = Pipeline(spark, folder)
    changed = Pipeline(spark, folder)
    late = F.col("year") > 2019
    # Later values are scrambled; the years filed (and so exit years and cohorts) stay the same.
    changed.__dict__["model_ready"] = base.model_ready.select(
        "unitid", "year",
        *[F.when(late, F.col(c) * -3 + 1).otherwise(F.col(c)).alias(c) for c in MODEL_READY_MEASURES],
        *[c for c in base.model_ready.columns if c not in ("unitid", "year", *MODEL_READY_MEASURES)]
    ).select(*base.model_ready.columns)
    changed.__dict__["enrollment_panel"] = base.enrollment_panel.withColumn(
        "total_enrollment", F.when(late, F.lit(1.0)).otherwise(F.col("total_enrollment")))
    a = base.training_matrix.toPandas()
    b = changed.training_matrix.toPandas()
    assert len(a) > 0
    assert_same_rows(a, b, ["unitid", "as_of_year"], rel=1e-12)
    c = changed.inference_matrix.toPandas()
    d = base.inference_matrix.toPandas()
    assert len(c) == len(d)
