"""Equivalent SQL (DuckDB dialect) for the model-preparation queries with a fixed result."""

from __future__ import annotations

from exitwatch.config import DEFAULT_PANEL, MATRIX_FEATURES
from exitwatch.plans.features_sql import FEATURES_CTE

_TRAIN = ", ".join(str(a) for a in DEFAULT_PANEL.training_as_of)

CLASS_WEIGHTS_SQL = "WITH" + FEATURES_CTE + f""",
t AS (SELECT unitid % 5 AS fold, label FROM cohort WHERE as_of_year IN ({_TRAIN})),
splits AS (
  SELECT CAST(f.fold AS INTEGER) AS fold, count(*) AS n, sum(t.label) AS positives
  FROM (SELECT DISTINCT fold FROM t) f JOIN t ON t.fold <> f.fold GROUP BY f.fold
  UNION ALL SELECT NULL, count(*), sum(label) FROM t)
SELECT fold, n, CAST(n - positives AS BIGINT) AS negatives, CAST(positives AS BIGINT) AS positives,
  CASE WHEN n - positives > 0 THEN n / (2 * (n - positives)) END AS balanced_w0,
  CASE WHEN positives > 0 THEN n / (2 * positives) END AS balanced_w1,
  1.0 AS ratio_w0, (n - positives) / greatest(positives, 1) AS ratio_w1
FROM splits"""

FOLD_PREPROCESSING_STATS_SQL = "WITH" + FEATURES_CTE + f""",
m AS (SELECT unitid % 5 AS fold, * EXCLUDE (unitid, as_of_year, label) FROM all_feats
      WHERE as_of_year IN ({_TRAIN})),
long AS (SELECT * FROM m UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(MATRIX_FEATURES)}))),
train AS (SELECT f.fold AS held, l.feature, l.v FROM (SELECT DISTINCT fold FROM m) f
          JOIN long l ON l.fold <> f.fold),
med AS (SELECT held, feature, quantile_cont(v, 0.5) AS median FROM train GROUP BY held, feature),
filled AS (SELECT t.held, t.feature, coalesce(t.v, med.median) AS x, med.median
           FROM train t JOIN med USING (held, feature))
SELECT CAST(held AS INTEGER) AS fold, feature, any_value(median) AS median, avg(x) AS mean,
  stddev_pop(x) AS std,
  CASE WHEN stddev_pop(x) IS NULL OR stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM filled GROUP BY held, feature"""
