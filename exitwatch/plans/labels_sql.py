"""Equivalent SQL (DuckDB dialect) for directory signals, labels, exits and cohorts."""

from __future__ import annotations

from exitwatch.config import DEFAULT_PANEL
from exitwatch.plans.panels_sql import MODEL_READY_CTE

_P = DEFAULT_PANEL
_SECTORS = ", ".join(str(s) for s in _P.excluded_sectors)
_CONTROLS = ", ".join(str(c) for c in _P.excluded_controls)
_AS_OF = ", ".join(f"({a})" for a in _P.all_as_of)

DIRECTORY_SIGNALS_CTE = r"""
dir_signals AS (
  SELECT unitid, instnm, stabbr, control, sector, act, closedat,
    NOT (regexp_replace(closedat, '^\s+|\s+$', '', 'g') IS NOT DISTINCT FROM '-2') AS closedat_set,
    coalesce(deathyr IS NOT NULL AND deathyr <> -2, false) AS deathyr_set,
    coalesce(cyactive = 3, false) AS inactive
  FROM directory_current),
dir_exit AS (
  SELECT unitid, instnm, stabbr, control, sector, act, closedat_set, deathyr_set, inactive,
    closedat_set OR deathyr_set OR inactive AS closed,
    CASE WHEN closedat_set AND regexp_matches(closedat, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
         THEN CAST(try_strptime(closedat, '%m/%d/%Y') AS DATE) END AS closed_date
  FROM dir_signals)"""

DIRECTORY_EXIT_SIGNALS_SQL = "WITH" + DIRECTORY_SIGNALS_CTE + """
SELECT unitid, closedat_set, deathyr_set, inactive, closed, closed_date,
       CAST(year(closed_date) AS INTEGER) AS close_year
FROM dir_exit"""

LABELED_CTE = MODEL_READY_CTE + "," + DIRECTORY_SIGNALS_CTE + """,
labeled AS (
  SELECT m.*, d.instnm, d.stabbr, d.control, d.sector, d.act,
    coalesce(d.closed, true) AS closed, d.closed_date,
    d.unitid IS NOT NULL AS in_directory
  FROM model_ready m LEFT JOIN dir_exit d USING (unitid))"""

LABELED_PANEL_SQL = "WITH" + LABELED_CTE + "\nSELECT * FROM labeled"

EXITS_CTE = LABELED_CTE + f""",
entities AS (SELECT unitid, max(year) AS last_year FROM model_ready GROUP BY unitid),
excluded AS (
  SELECT d.unitid, d.control, d.sector,
    CASE WHEN coalesce(d.control IN ({_CONTROLS}), false) AND coalesce(d.sector IN ({_SECTORS}), false) THEN 'both'
         WHEN coalesce(d.control IN ({_CONTROLS}), false) THEN 'control'
         WHEN coalesce(d.sector IN ({_SECTORS}), false) THEN 'sector' END AS reason
  FROM directory_current d SEMI JOIN entities e USING (unitid)
  WHERE coalesce(d.control IN ({_CONTROLS}), false) OR coalesce(d.sector IN ({_SECTORS}), false)),
exits AS (
  SELECT e.unitid, e.last_year,
    CAST(coalesce(year(d.closed_date),
                  CASE WHEN coalesce(d.closed, true) THEN e.last_year + 1 END) AS INTEGER) AS exit_year,
    CASE WHEN d.closed_date IS NOT NULL THEN 'dated'
         WHEN coalesce(d.closed, true) THEN 'inferred' END AS exit_source
  FROM entities e ANTI JOIN excluded x USING (unitid)
  LEFT JOIN dir_exit d USING (unitid)),
as_of(as_of_year) AS (VALUES {_AS_OF}),
cohort AS (
  SELECT m.unitid, a.as_of_year,
    CASE WHEN a.as_of_year <> {_P.inference_as_of}
         THEN CAST(coalesce(x.exit_year <= a.as_of_year + {_P.horizon}, false) AS INTEGER) END AS label
  FROM model_ready m JOIN as_of a ON m.year = a.as_of_year
  JOIN exits x USING (unitid)
  WHERE x.exit_year IS NULL OR x.exit_year > a.as_of_year)"""

EXCLUDED_ENTITIES_SQL = "WITH" + EXITS_CTE + "\nSELECT unitid, control, sector, reason FROM excluded"
EXIT_YEARS_SQL = "WITH" + EXITS_CTE + "\nSELECT * FROM exits"
COHORT_LABELS_SQL = "WITH" + EXITS_CTE + "\nSELECT * FROM cohort"

ENTITY_LABEL_ROLLUP_SQL = "WITH" + LABELED_CTE + """
SELECT unitid, bool_or(in_directory) AS in_directory, bool_or(closed) AS closed,
  CAST(count(DISTINCT year) AS INTEGER) AS n_years,
  min(year) AS first_year, max(year) AS last_year
FROM labeled GROUP BY unitid"""

DIRECTORY_MERGED_SQL = """
SELECT coalesce(c.unitid, l.unitid) AS unitid,
  coalesce(c.instnm, l.instnm) AS instnm, coalesce(c.stabbr, l.stabbr) AS stabbr,
  coalesce(c.control, l.control) AS control, coalesce(c.sector, l.sector) AS sector,
  c.unitid IS NOT NULL AS in_current, l.unitid IS NOT NULL AS in_legacy
FROM directory_current c FULL OUTER JOIN directory_legacy l ON c.unitid = l.unitid"""

DIRECTORY_SNAPSHOT_DIFF_SQL = """
SELECT * FROM (
  SELECT coalesce(c.unitid, l.unitid) AS unitid,
    CASE WHEN l.unitid IS NULL THEN 'only_current'
         WHEN c.unitid IS NULL THEN 'only_legacy'
         WHEN c.control IS DISTINCT FROM l.control OR c.sector IS DISTINCT FROM l.sector
           THEN 'reclassified' END AS status,
    l.control AS control_legacy, l.sector AS sector_legacy,
    c.control AS control_current, c.sector AS sector_current
  FROM directory_current c FULL OUTER JOIN directory_legacy l ON c.unitid = l.unitid)
WHERE status IS NOT NULL"""
