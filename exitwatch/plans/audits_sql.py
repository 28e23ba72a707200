"""Equivalent SQL (DuckDB dialect) for the audits and stage counts."""

from __future__ import annotations

from exitwatch.config import (
    DEFAULT_PANEL, ENDOWMENT_INDICATOR, FINANCE_FEATURES, FINANCE_MEASURES, MODEL_READY_MEASURES,
)
from exitwatch.plans.features_sql import FEATURES_CTE
from exitwatch.plans.labels_sql import EXITS_CTE, LABELED_CTE
from exitwatch.plans.panels_sql import ENROLLMENT_PANEL_CTE, FINANCE_PANEL_CTE, MODEL_READY_CTE

_P = DEFAULT_PANEL
_CELL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_FIELDS = [*FINANCE_MEASURES, ENDOWMENT_INDICATOR]
_TRAIN = ", ".join(str(a) for a in _P.training_as_of)


def _kind(text: str, whole: str) -> str:
    parsed = (f"regexp_matches({text}, '{_CELL}') AND ({whole} IS NULL OR "
              f"TRY_CAST(trim({text}, ' \t\n\r') AS DOUBLE) = floor(TRY_CAST(trim({text}, ' \t\n\r') AS DOUBLE)))")
    return (f"CASE WHEN {text} IS NULL OR regexp_matches({text}, '^\\s*$') THEN 'blank' "
            f"WHEN {parsed} THEN 'parsed' ELSE 'junk' END")


_SUMMARY = """count(*) AS rows, count(*) FILTER (WHERE kind = 'parsed') AS parsed,
  count(*) FILTER (WHERE kind = 'blank') AS blank, count(*) FILTER (WHERE kind = 'junk') AS junk,
  min(text) FILTER (WHERE kind = 'junk') AS junk_sample"""

FINANCE_CELL_PARSE_AUDIT_SQL = f"""
WITH cells AS (
  SELECT * FROM (SELECT year, unitid, {", ".join(_FIELDS)} FROM finance_filings)
  UNPIVOT INCLUDE NULLS (text FOR field IN ({", ".join(_FIELDS)}))),
kinds AS (
  SELECT year, field, text,
    {_kind("text", f"CASE WHEN field = '{ENDOWMENT_INDICATOR}' THEN NULL ELSE 1 END")} AS kind
  FROM cells)
SELECT year, field, {_SUMMARY} FROM kinds GROUP BY year, field"""

ENROLLMENT_CELL_PARSE_AUDIT_SQL = f"""
WITH kinds AS (SELECT year, efytotlt AS text, {_kind("efytotlt", "1")} AS kind FROM enrollment_counts)
SELECT year, {_SUMMARY} FROM kinds GROUP BY year"""

REVISION_AUDIT_SQL = """
WITH keyed AS (SELECT * FROM finance_filings WHERE unitid IS NOT NULL),
dist AS (SELECT DISTINCT * FROM keyed),
per_key AS (SELECT year, unitid, count(*) AS versions FROM dist GROUP BY year, unitid),
raw AS (SELECT year, count(*) AS raw_rows, max(submitted_at) AS last_arrival FROM keyed GROUP BY year)
SELECT r.year, r.raw_rows, sum(k.versions)::BIGINT AS distinct_rows,
  (r.raw_rows - sum(k.versions))::BIGINT AS exact_repeats, count(*) AS keys,
  count(*) FILTER (WHERE k.versions >= 2) AS revised_keys,
  (sum(k.versions) - count(*))::BIGINT AS superseded_rows, r.last_arrival
FROM raw r JOIN per_key k USING (year) GROUP BY r.year, r.raw_rows, r.last_arrival"""

DUPLICATE_LEVEL_AUDIT_SQL = f"""
WITH lines AS (
  SELECT *, CASE WHEN regexp_matches(efytotlt, '{_CELL}') THEN TRY_CAST(trim(efytotlt, ' \t\n\r') AS DOUBLE) END AS v
  FROM enrollment_counts),
per_key AS (
  SELECT year, unitid, effylev, count(*) AS n, count(DISTINCT v) AS nv FROM lines
  GROUP BY year, unitid, effylev),
dist AS (SELECT year, count(*) AS d FROM (SELECT DISTINCT * FROM enrollment_counts) GROUP BY year),
raw AS (SELECT year, count(*) AS r, count(*) FILTER (WHERE unitid = {_P.reserved_entity}) AS hot
        FROM enrollment_counts GROUP BY year)
SELECT k.year, count(*) AS keys, count(*) FILTER (WHERE n >= 2) AS repeated_keys,
  count(*) FILTER (WHERE nv >= 2) AS conflicting_keys,
  (any_value(raw.r) - any_value(dist.d))::BIGINT AS exact_repeat_rows, any_value(raw.hot)::BIGINT AS hot_rows
FROM per_key k JOIN dist USING (year) JOIN raw USING (year) GROUP BY k.year"""

# Ties on the arrival time resolve to the smallest (first) or greatest (latest) whole row.
_ROW = [*FINANCE_MEASURES, ENDOWMENT_INDICATOR, *(f"x{m}" for m in FINANCE_MEASURES)]
_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in _ROW)
_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in _ROW)

REVISION_DELTAS_SQL = f"""
WITH keyed AS (SELECT DISTINCT * FROM finance_filings WHERE unitid IS NOT NULL),
revised AS (SELECT unitid, year FROM keyed GROUP BY unitid, year HAVING count(*) >= 2),
ranked AS (
  SELECT k.*,
    row_number() OVER (PARTITION BY unitid, year ORDER BY submitted_at, {_ASC}) AS rf,
    row_number() OVER (PARTITION BY unitid, year ORDER BY submitted_at DESC, {_DESC}) AS rl
  FROM keyed k SEMI JOIN revised USING (unitid, year)),
parsed AS (
  SELECT unitid, year, submitted_at, rf, rl,
    {", ".join(f"CASE WHEN regexp_matches({m}, '{_CELL}') THEN TRY_CAST(trim({m}, ' \t\n\r') AS DOUBLE) END AS {m}" for m in FINANCE_MEASURES)}
  FROM ranked WHERE rf = 1 OR rl = 1),
long AS (
  SELECT * FROM parsed UNPIVOT INCLUDE NULLS (v FOR field IN ({", ".join(FINANCE_MEASURES)})))
SELECT f.unitid, f.year, f.field, f.v AS first_value, l.v AS latest_value,
  f.submitted_at AS first_at, l.submitted_at AS latest_at
FROM long f JOIN long l ON f.unitid = l.unitid AND f.year = l.year AND f.field = l.field
WHERE f.rf = 1 AND l.rl = 1 AND f.v IS DISTINCT FROM l.v"""

FLAG_MIX_BY_YEAR_SQL = "WITH" + FINANCE_PANEL_CTE + f""",
long AS (
  SELECT * FROM (SELECT year, {", ".join("x" + m for m in FINANCE_MEASURES)} FROM finance_panel)
  UNPIVOT INCLUDE NULLS (flag FOR xfield IN ({", ".join("x" + m for m in FINANCE_MEASURES)})))
SELECT year, substr(xfield, 2) AS field, flag, coalesce(flag IN ('R', 'A'), false) AS reported,
  count(*) AS rows
FROM long GROUP BY year, xfield, flag"""

ENTITY_YEAR_GAPS_SQL = "WITH" + FINANCE_PANEL_CTE + """,
spans AS (SELECT unitid, min(year) AS first_year, max(year) AS last_year FROM finance_panel GROUP BY unitid),
cand AS (SELECT unitid, CAST(unnest(range(first_year, last_year + 1)) AS INTEGER) AS missing_year,
                first_year, last_year FROM spans)
SELECT c.unitid, c.missing_year, c.first_year, c.last_year FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM finance_panel p WHERE p.unitid = c.unitid AND p.year = c.missing_year)"""

FINANCE_ENROLLMENT_MATCH_SQL = "WITH" + FINANCE_PANEL_CTE + "," + ENROLLMENT_PANEL_CTE + """
SELECT coalesce(f.year, e.year) AS year,
  count(*) FILTER (WHERE f.unitid IS NOT NULL AND e.unitid IS NOT NULL) AS both,
  count(*) FILTER (WHERE e.unitid IS NULL) AS finance_only,
  count(*) FILTER (WHERE f.unitid IS NULL) AS enrollment_only
FROM (SELECT unitid, year FROM finance_panel) f
FULL OUTER JOIN (SELECT unitid, year FROM enrollment_panel) e
  ON f.unitid = e.unitid AND f.year = e.year
GROUP BY 1"""

UNMATCHED_ENROLLMENT_AUDIT_SQL = """
WITH known AS (
  SELECT unitid FROM finance_filings WHERE unitid IS NOT NULL
  UNION SELECT unitid FROM directory_current UNION SELECT unitid FROM directory_legacy),
lines AS (
  SELECT e.year, e.unitid, k.unitid IS NULL AS unmatched
  FROM enrollment_counts e LEFT JOIN known k ON e.unitid = k.unitid)
SELECT year, count(*) AS rows, count(*) FILTER (WHERE unmatched) AS unmatched_rows,
  count(DISTINCT unitid) FILTER (WHERE unmatched) AS unmatched_entities,
  count(*) FILTER (WHERE unmatched) / count(*) AS unmatched_share
FROM lines GROUP BY year"""

FINANCE_YEAR_COVERAGE_SQL = "WITH" + FINANCE_PANEL_CTE + f"""
SELECT year, count(*) AS rows, count(DISTINCT unitid) AS entities,
  CAST({" + ".join(f"(count({f}) > 0)::INT" for f in _FIELDS)} AS INTEGER) AS columns_with_data,
  {", ".join(f"count({f}) AS nn_{f}" for f in _FIELDS)}
FROM finance_panel GROUP BY year"""

ENROLLMENT_YEAR_COVERAGE_SQL = "WITH" + ENROLLMENT_PANEL_CTE + """
SELECT year, count(*) AS rows, count(DISTINCT unitid) AS entities,
  count(total_enrollment) AS nn_total, count(undergrad_enrollment) AS nn_undergrad,
  count(grad_enrollment) AS nn_grad, count(xeytotlt_total) AS nn_flag
FROM enrollment_panel GROUP BY year"""

NULL_KEY_AUDIT_SQL = """
SELECT 'finance_filings' AS table_name, 'unitid' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE unitid IS NULL) AS nulls FROM finance_filings
UNION ALL SELECT 'finance_filings', 'year', count(*), count(*) FILTER (WHERE year IS NULL) FROM finance_filings
UNION ALL SELECT 'enrollment_counts', 'unitid', count(*), count(*) FILTER (WHERE unitid IS NULL) FROM enrollment_counts
UNION ALL SELECT 'enrollment_counts', 'year', count(*), count(*) FILTER (WHERE year IS NULL) FROM enrollment_counts
UNION ALL SELECT 'enrollment_counts', 'effylev', count(*), count(*) FILTER (WHERE effylev IS NULL) FROM enrollment_counts"""

COMPLETENESS_DISTRIBUTION_SQL = "WITH" + MODEL_READY_CTE + """
SELECT reported_field_count, count(*) AS rows, count(*) / (SELECT count(*) FROM model_ready) AS share
FROM model_ready GROUP BY reported_field_count"""

MEASURE_SUMMARY_SQL = "WITH" + MODEL_READY_CTE + f""",
long AS (SELECT * FROM (SELECT {", ".join(MODEL_READY_MEASURES)} FROM model_ready)
         UNPIVOT INCLUDE NULLS (v FOR measure IN ({", ".join(MODEL_READY_MEASURES)})))
SELECT measure, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
  min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
  quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY measure"""

FEATURE_SUMMARY_BY_COHORT_SQL = "WITH" + FEATURES_CTE + f""",
sizes AS (SELECT as_of_year, count(*) AS rows FROM fin_feats GROUP BY as_of_year),
long AS (SELECT * FROM (SELECT as_of_year, {", ".join(FINANCE_FEATURES)} FROM fin_feats)
         UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(FINANCE_FEATURES)})))
SELECT l.as_of_year, l.feature, count(v) AS n, avg(v) AS mean, min(v) AS min, max(v) AS max,
  1 - count(v) / any_value(s.rows) AS null_share
FROM long l JOIN sizes s USING (as_of_year) GROUP BY l.as_of_year, l.feature"""

PANEL_QUALITY_SCORECARD_SQL = "WITH" + MODEL_READY_CTE + """
SELECT m.year, count(*) AS rows, avg(all_fields_reported::INT) AS all_reported_share,
  avg(reported_field_count) AS mean_reported_fields,
  count(*) FILTER (WHERE (p.f2i07 IS NULL)::INT + (p.f2i03 IS NULL)::INT + (p.f2i05 IS NULL)::INT > 0) AS proxy_rows,
  count(*) FILTER (WHERE operating_margin IS NULL) AS null_margin_rows,
  count(*) FILTER (WHERE m.f2a03 = 0) AS zero_liability_rows
FROM model_ready m JOIN finance_panel p USING (unitid, year) GROUP BY m.year"""

ENTITY_COUNTS_SQL = "WITH" + EXITS_CTE + "," + ENROLLMENT_PANEL_CTE + f"""
SELECT 'finance_rows' AS stage, (SELECT count(*) FROM finance_panel) AS value
UNION ALL SELECT 'finance_entities', (SELECT count(DISTINCT unitid) FROM finance_panel)
UNION ALL SELECT 'enrollment_rows', (SELECT count(*) FROM enrollment_panel)
UNION ALL SELECT 'enrollment_entities', (SELECT count(DISTINCT unitid) FROM enrollment_panel)
UNION ALL SELECT 'entities_before_exclusion', (SELECT count(DISTINCT unitid) FROM labeled)
UNION ALL SELECT 'entities_after_exclusion', (SELECT count(*) FROM exits)
UNION ALL SELECT 'directory_current_entities', (SELECT count(*) FROM directory_current)
UNION ALL SELECT 'directory_legacy_entities', (SELECT count(*) FROM directory_legacy)
UNION ALL SELECT 'matrix_rows', (SELECT count(*) FROM cohort WHERE as_of_year IN ({_TRAIN}))
UNION ALL SELECT 'matrix_entities', (SELECT count(DISTINCT unitid) FROM cohort WHERE as_of_year IN ({_TRAIN}))
UNION ALL SELECT 'inference_rows', (SELECT count(*) FROM cohort WHERE as_of_year = {_P.inference_as_of})"""

_ROLLUP = """,
rollup_e AS (
  SELECT unitid, bool_or(in_directory) AS in_directory, bool_or(closed) AS closed,
    max(year) AS last_year FROM labeled GROUP BY unitid)"""

EXIT_AUDIT_SQL = "WITH" + EXITS_CTE + _ROLLUP + """
SELECT (SELECT count(*) FROM rollup_e) AS entities,
  (SELECT count(*) FROM rollup_e WHERE in_directory) AS matched,
  (SELECT count(*) FROM rollup_e WHERE closed) AS closed,
  (SELECT count(*) FROM exits) AS remaining,
  (SELECT count(*) FROM exits WHERE exit_source = 'dated') AS exits_dated,
  (SELECT count(*) FROM exits WHERE exit_source = 'inferred') AS exits_inferred"""

EXITS_BY_LAST_YEAR_SQL = "WITH" + LABELED_CTE + _ROLLUP + """
SELECT last_year, count(*) AS closed_entities, count(*) FILTER (WHERE NOT in_directory) AS silent
FROM rollup_e WHERE closed GROUP BY last_year"""

COHORT_BALANCE_SQL = "WITH" + EXITS_CTE + f""",
t AS (SELECT * FROM cohort WHERE as_of_year IN ({_TRAIN}))
SELECT as_of_year, count(*) AS rows, sum(label)::BIGINT AS positives, avg(label) AS positive_rate,
  count(DISTINCT unitid) AS entities FROM t GROUP BY as_of_year
UNION ALL
SELECT NULL, count(*), sum(label)::BIGINT, avg(label), count(DISTINCT unitid) FROM t"""
