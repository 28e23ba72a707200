"""Medians and spreads without one fold, against NumPy, on made-up values."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from exitwatch.plans.model import preprocessing_stats


@pytest.mark.parametrize("partitions", [1, 7])
def test_statistics_equal_numpy(spark, partitions):
    rng = np.random.default_rng(3)
    data = pd.DataFrame({"fold": rng.integers(0, 4, 501), "a": rng.normal(size=501) * 1e6,
                         "tied": rng.integers(-2, 3, 501).astype(float), "close": 1e9 + rng.normal(size=501) * 1e-3,
                         "gaps": np.where(rng.random(501) < 0.7, np.nan, rng.normal(size=501))})
    df = spark.createDataFrame(data).repartition(partitions)
    for r in preprocessing_stats(df, "fold", 4, list(data.columns[1:])).collect():
        x = data.loc[data["fold"] != r["fold"], r["feature"]].to_numpy()
        median = np.nanmedian(x)
        filled = np.where(np.isnan(x), median, x)
        assert r["median"] == pytest.approx(median, rel=1e-15)
        assert (r["mean"], r["std"]) == pytest.approx((filled.mean(), filled.std()), rel=1e-6)
