"""The model stages on a planted-signal matrix built by the test (made-up entities)."""

from __future__ import annotations

import uuid
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from exitwatch.config import DEFAULT_PANEL, MATRIX_FEATURES, ModelParams
from exitwatch.plans.model import ModelRun

SMALL = ModelParams(trees=20, max_depth=3, min_rows_per_leaf=10)


def _matrix(spark, shuffle: bool):
    """2,000 made-up entities x 4 as-of years; falling revenue and enrollment precede exits."""
    k = len(DEFAULT_PANEL.training_as_of)
    first = min(DEFAULT_PANEL.training_as_of)
    rows = spark.range(2000 * k).select(
        (F.floor(F.col("id") / k) + 10_000_000).cast("long").alias("unitid"),
        (F.col("id") % k + first).cast("int").alias("as_of_year"))

    def noise(i):
        return (F.abs(F.xxhash64("unitid", "as_of_year", F.lit(i))) % 10000) / 10000.0

    risk = noise(1000)
    label = (risk < 0.09).cast("int")
    cols = []
    for i, f in enumerate(MATRIX_FEATURES):
        base = noise(i)
        if f in ("f2d16__pct3", "total_enrollment__pct3"):
            base = base - 0.8 * label            # the planted signal
        if f == "endowment_eoy__last":
            base = F.when((label == 1) & (noise(500) < 0.7), None).otherwise(base)
        cols.append(F.when(noise(2000 + i) < 0.1, None).otherwise(base).alias(f))
    m = rows.select("unitid", "as_of_year", *cols, label.alias("label"))
    if shuffle:
        # Shuffle labels between entities: each entity takes another entity's labels.
        perm = (m.select("unitid", "as_of_year", "label")
                 .withColumn("unitid", (F.col("unitid") - 10_000_000 + 7) % 2000 + 10_000_000))
        m = m.drop("label").join(perm, ["unitid", "as_of_year"])
    return m


def _run(spark, shuffle):
    m = _matrix(spark, shuffle).cache()
    p = SimpleNamespace(spark=spark, data_dir="planted", params=DEFAULT_PANEL, training_matrix=m,
                        inference_matrix=m.limit(0).drop("label"), all_features=m)
    return ModelRun(p, SMALL, fingerprint=f"planted-{uuid.uuid4().hex[:8]}")


def test_attributions_run_on_the_executors_and_add_up(spark):
    from pyspark.ml.functions import vector_to_array

    from exitwatch.plans.model import assemble
    run = _run(spark, shuffle=False)
    rows = run.p.all_features.where(F.col("as_of_year") == 2019).limit(50)
    att = run.attributions(rows).groupBy("unitid", "as_of_year").agg(
        F.sum("attribution").alias("total"), F.first("base_value").alias("base"),
        F.count("*").alias("features"))
    scored = (run.final_model.transform(assemble(rows))
              .select("unitid", "as_of_year", vector_to_array("probability")[1].alias("p")))
    j = att.join(scored, ["unitid", "as_of_year"]).toPandas()
    assert len(j) == 50 and (j["features"] == len(MATRIX_FEATURES)).all()
    log_odds = np.log(j["p"] / (1 - j["p"]))
    assert np.allclose(j["base"] + j["total"], log_odds, atol=1e-6)
