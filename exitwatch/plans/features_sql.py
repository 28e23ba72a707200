"""Equivalent SQL (DuckDB dialect) for the look-back features and matrices."""

from __future__ import annotations

from exitwatch.config import (
    DEFAULT_PANEL, ENROLLMENT_FEATURES, FINANCE_FEATURES, LAST_COLS, LOG_COLS, MEAN_COLS,
    PER_CAPITA_FEATURES, TREND_COLS,
)
from exitwatch.plans.labels_sql import EXITS_CTE
from exitwatch.plans.panels_sql import ENROLLMENT_PANEL_CTE

_P = DEFAULT_PANEL
_W = _P.lookback - 1


def _last(c: str) -> str:
    return f"arg_max({c}, year) FILTER (WHERE {c} IS NOT NULL)"


def _first(c: str) -> str:
    return f"arg_min({c}, year) FILTER (WHERE {c} IS NOT NULL)"


def _slope(c: str) -> str:
    return f"CASE WHEN count({c}) >= 2 THEN regr_slope({c}, year) END"


def _pct(c: str) -> str:
    return (f"CASE WHEN count({c}) >= 2 AND {_first(c)} <> 0 "
            f"THEN ({_last(c)} - {_first(c)}) / abs({_first(c)}) END")


def _slog(x: str) -> str:
    return f"sign({x}) * ln(1 + abs({x}))"


def _div(a: str, b: str) -> str:
    return f"CASE WHEN {b} <> 0 THEN {a} / {b} END"


FEATURES_CTE = EXITS_CTE + "," + ENROLLMENT_PANEL_CTE + f""",
fin_agg AS (
  SELECT c.unitid, c.as_of_year,
    {", ".join(f"{_last(x)} AS {x}__last" for x in LAST_COLS)},
    {", ".join(f"avg({x}) AS {x}__mean3" for x in MEAN_COLS)},
    {", ".join(f"{_slope(x)} AS {x}__slope" for x in TREND_COLS)},
    {", ".join(f"{_pct(x)} AS {x}__pct3" for x in TREND_COLS)}
  FROM cohort c JOIN model_ready m
    ON m.unitid = c.unitid AND m.year BETWEEN c.as_of_year - {_W} AND c.as_of_year
  GROUP BY c.unitid, c.as_of_year),
fin_feats AS (
  SELECT unitid, as_of_year,
    {", ".join(f"{x}__last" for x in LAST_COLS)},
    {", ".join(f"{x}__mean3" for x in MEAN_COLS)},
    {", ".join(f"{x}__slope" for x in TREND_COLS)},
    {", ".join(f"{x}__pct3" for x in TREND_COLS)},
    {", ".join(f"{_slog(x + '__last')} AS log_{x}" for x in LOG_COLS)},
    {_div('f2d01__last', 'f2d16__last')} AS tuition_dependence
  FROM fin_agg),
enr_agg AS (
  SELECT c.unitid, c.as_of_year,
    {_last('total_enrollment')} AS total_enrollment__last,
    {_last('undergrad_enrollment')} AS undergrad_enrollment__last,
    {_slope('total_enrollment')} AS total_enrollment__slope,
    {_pct('total_enrollment')} AS total_enrollment__pct3
  FROM cohort c JOIN enrollment_panel e
    ON e.unitid = c.unitid AND e.year BETWEEN c.as_of_year - {_W} AND c.as_of_year
  GROUP BY c.unitid, c.as_of_year),
enr_feats AS (
  SELECT c.unitid, c.as_of_year, total_enrollment__last, undergrad_enrollment__last,
    total_enrollment__slope, total_enrollment__pct3,
    {_div('undergrad_enrollment__last', 'total_enrollment__last')} AS undergrad_share__last
  FROM cohort c LEFT JOIN enr_agg USING (unitid, as_of_year)),
all_feats AS (
  SELECT c.unitid, c.as_of_year,
    {", ".join(f"f.{x}" for x in FINANCE_FEATURES)},
    {", ".join(f"e.{x}" for x in ENROLLMENT_FEATURES)},
    {_div('f.endowment_eoy__last', 'e.total_enrollment__last')} AS endowment_per_student,
    {_div('f.f2d16__last', 'e.total_enrollment__last')} AS revenue_per_student,
    {_div('f.f2d01__last', 'e.total_enrollment__last')} AS tuition_per_student,
    {_slog('e.total_enrollment__last')} AS log_total_enrollment,
    c.label
  FROM cohort c JOIN fin_feats f USING (unitid, as_of_year)
  LEFT JOIN enr_feats e USING (unitid, as_of_year))"""

_TRAIN = ", ".join(str(a) for a in _P.training_as_of)

FINANCE_FEATURES_SQL = "WITH" + FEATURES_CTE + f"""
SELECT unitid, as_of_year, {", ".join(FINANCE_FEATURES)} FROM fin_feats"""
ENROLLMENT_FEATURES_SQL = "WITH" + FEATURES_CTE + f"""
SELECT unitid, as_of_year, {", ".join(ENROLLMENT_FEATURES)} FROM enr_feats"""
PER_CAPITA_FEATURES_SQL = "WITH" + FEATURES_CTE + f"""
SELECT unitid, as_of_year, {", ".join(PER_CAPITA_FEATURES)} FROM all_feats"""
MULTI_COHORT_MATRIX_SQL = "WITH" + FEATURES_CTE + f"""
SELECT * FROM all_feats WHERE as_of_year IN ({_TRAIN})"""
INFERENCE_MATRIX_SQL = "WITH" + FEATURES_CTE + f"""
SELECT * EXCLUDE (label) FROM all_feats WHERE as_of_year = {_P.inference_as_of}"""
