"""Equivalent SQL (DuckDB dialect) for the panel stages.

Each constant is a complete query over the raw tables registered as views
under their own names.  Tests run them on small inputs and compare the Spark
jobs' results with them.  The shared common table expressions are built from
the same field lists as the Spark code, then fixed as module constants.
"""

from __future__ import annotations

from exitwatch.config import (
    ENDOWMENT_INDICATOR, FINANCE_FLAGS, FINANCE_MEASURES, QUALITY_FIELDS,
)

NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _num(x: str) -> str:
    return (f"CASE WHEN regexp_matches({_trim(x)}, '{NUMERAL}') "
            f"THEN TRY_CAST({_trim(x)} AS DOUBLE) END")


def _whole(x: str) -> str:
    v = _num(x)
    return f"CASE WHEN ({v}) = floor({v}) THEN CAST({v} AS INTEGER) END"


def _rep(flag: str) -> str:
    return f"coalesce({flag} IN ('R', 'A'), false)"


_VALUES = [*FINANCE_MEASURES, ENDOWMENT_INDICATOR, *FINANCE_FLAGS]
_TIEBREAK = ", ".join(f"{c} DESC NULLS LAST" for c in _VALUES)

# Latest submission per (unitid, year), cells parsed.
FINANCE_PANEL_CTE = f"""
fp_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY unitid, year
                                 ORDER BY submitted_at DESC, {_TIEBREAK}) AS rn
    FROM finance_filings WHERE unitid IS NOT NULL AND year IS NOT NULL) WHERE rn = 1),
finance_panel AS (
  SELECT unitid, year,
    {", ".join(f"{_num(m)} AS {m}" for m in FINANCE_MEASURES)},
    {_whole(ENDOWMENT_INDICATOR)} AS {ENDOWMENT_INDICATOR},
    {", ".join(FINANCE_FLAGS)}
  FROM fp_latest)"""

_Q = {
    "f2d01": _rep("xf2d01"), "f2d16": _rep("xf2d16"), "f2a02": _rep("xf2a02"),
    "f2a03": _rep("xf2a03"),
    "total_expenses": f"CASE WHEN f2i07 IS NOT NULL THEN {_rep('xf2i07')} ELSE {_rep('xf2b02')} END",
    "change_in_net_assets": f"CASE WHEN f2i03 IS NOT NULL THEN {_rep('xf2i03')} ELSE {_rep('xf2b04')} END",
    "expendable_net_assets": (f"CASE WHEN f2i05 IS NOT NULL THEN {_rep('xf2i05')} "
                              f"ELSE {_rep('xf2a04')} AND {_rep('xf2a05b')} END"),
    "endowment_eoy": _rep("xf2h02"),
}

MODEL_READY_CTE = FINANCE_PANEL_CTE + f""",
mr_base AS (
  SELECT unitid, year, f2d01, f2d16, f2a02, f2a03,
    coalesce(f2i07, f2b02) AS total_expenses,
    coalesce(f2i03, f2b04) AS change_in_net_assets,
    coalesce(f2i05, f2a04 + f2a05b) AS expendable_net_assets,
    f2h01 AS endowment_boy, f2h02 AS endowment_eoy,
    {", ".join(f"{_Q[f]} AS q_{f}" for f in QUALITY_FIELDS)}
  FROM finance_panel),
model_ready AS (
  SELECT unitid, year, f2d01, f2d16, f2a02, f2a03, total_expenses, change_in_net_assets,
    expendable_net_assets,
    CASE WHEN f2a03 <> 0 THEN f2a02 / f2a03 END AS assets_to_liabilities,
    CASE WHEN f2d16 <> 0 THEN change_in_net_assets / f2d16 END AS operating_margin,
    CASE WHEN f2d16 <> 0 THEN total_expenses / f2d16 END AS expenses_to_revenue,
    endowment_boy, endowment_eoy,
    {", ".join(f"q_{f}" for f in QUALITY_FIELDS)},
    CAST({" + ".join(f"CAST(q_{f} AS INTEGER)" for f in QUALITY_FIELDS)} AS INTEGER) AS reported_field_count,
    ({" + ".join(f"CAST(q_{f} AS INTEGER)" for f in QUALITY_FIELDS)}) = {len(QUALITY_FIELDS)} AS all_fields_reported
  FROM mr_base)"""

# Long enrollment lines to one wide row per (unitid, year).
ENROLLMENT_PANEL_CTE = f"""
en_lines AS (
  SELECT unitid, year, effylev, {_num('efytotlt')} AS v, xeytotlt AS flag
  FROM enrollment_counts
  WHERE effylev IN (1, 2, 4) AND unitid IS NOT NULL AND year IS NOT NULL),
en_flag AS (
  SELECT unitid, year, flag AS xeytotlt_total FROM (
    SELECT unitid, year, flag, row_number() OVER (
      PARTITION BY unitid, year
      ORDER BY v IS NULL, v, flag IS NULL, flag) AS rn
    FROM en_lines WHERE effylev = 1) WHERE rn = 1),
en_wide AS (
  SELECT unitid, year,
    min(v) FILTER (WHERE effylev = 1) AS total_enrollment,
    min(v) FILTER (WHERE effylev = 2) AS undergrad_enrollment,
    min(v) FILTER (WHERE effylev = 4) AS grad_enrollment
  FROM en_lines GROUP BY unitid, year),
enrollment_panel AS (
  SELECT w.unitid, w.year, total_enrollment, undergrad_enrollment, grad_enrollment,
         f.xeytotlt_total
  FROM en_wide w LEFT JOIN en_flag f USING (unitid, year)
  WHERE total_enrollment IS NOT NULL OR undergrad_enrollment IS NOT NULL
     OR grad_enrollment IS NOT NULL)"""

FINANCE_PANEL_SQL = "WITH" + FINANCE_PANEL_CTE + "\nSELECT * FROM finance_panel"
MODEL_READY_PANEL_SQL = "WITH" + MODEL_READY_CTE + "\nSELECT * FROM model_ready"
ENROLLMENT_PANEL_SQL = "WITH" + ENROLLMENT_PANEL_CTE + "\nSELECT * FROM enrollment_panel"

PROXY_LINEAGE_SQL = "WITH" + FINANCE_PANEL_CTE + """
SELECT unitid, year,
  CASE WHEN f2i07 IS NOT NULL THEN 'f2i07' ELSE 'f2b02' END AS src_total_expenses,
  CASE WHEN f2i03 IS NOT NULL THEN 'f2i03' ELSE 'f2b04' END AS src_change_in_net_assets,
  CASE WHEN f2i05 IS NOT NULL THEN 'f2i05' ELSE 'f2a04+f2a05b' END AS src_expendable_net_assets,
  CAST((f2i07 IS NULL)::INT + (f2i03 IS NULL)::INT + (f2i05 IS NULL)::INT AS INTEGER) AS proxy_used
FROM finance_panel"""
