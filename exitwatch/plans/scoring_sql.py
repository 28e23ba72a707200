"""Equivalent SQL (DuckDB dialect) for the scored-cohort ranking and evaluation queries."""

from __future__ import annotations

from exitwatch.config import DEFAULT_PANEL, LOG_COLS
from exitwatch.plans.features_sql import FEATURES_CTE
from exitwatch.plans.labels_sql import EXITS_CTE

_P = DEFAULT_PANEL
_Y = _P.backtest_as_of

SCORED_CTE = FEATURES_CTE + f""",
scored AS (
  SELECT c.unitid, c.as_of_year,
    round(0.5 - 0.5 * coalesce(f.f2d16__pct3, 0) / (1 + abs(coalesce(f.f2d16__pct3, 0))), 2) AS s,
    c.label AS y
  FROM cohort c JOIN fin_feats f USING (unitid, as_of_year) WHERE c.as_of_year = {_Y}),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY s DESC, unitid) AS rank FROM scored),
totals AS (SELECT count(*) AS n, sum(y) AS P FROM scored),
edges AS (
  SELECT list_sort(list_distinct(quantile_cont(s, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]))) AS e
  FROM scored),
deciles AS (
  SELECT unitid, s, y,
    CASE WHEN len(e) >= 2 AND s >= e[1] AND s <= e[len(e)]
         THEN CAST(1 + len(list_filter(e[2:len(e) - 1], lambda x: x < s)) AS INTEGER) END AS decile
  FROM scored, edges)"""

RANKING_METRICS_SQL = "WITH" + SCORED_CTE + """,
g AS (SELECT s, sum(y) AS pos, count(*) - sum(y) AS neg FROM scored GROUP BY s),
c AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS cp, sum(neg) OVER (ORDER BY s DESC) AS cn FROM g),
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM g)
SELECT CAST(any_value(P + N) AS BIGINT) AS n, CAST(any_value(P) AS BIGINT) AS positives,
  CASE WHEN any_value(P) > 0 AND any_value(N) > 0
       THEN sum(pos * (N - cn + 0.5 * neg)) / any_value(P * N) END AS auc,
  CASE WHEN any_value(P) > 0 THEN sum(pos * cp / (cp + cn)) / any_value(P) END AS average_precision
FROM c, t"""

TOPK_CAPTURE_SQL = "WITH" + SCORED_CTE + """,
depths(k) AS (VALUES (25), (50), (100), (200))
SELECT CAST(d.k AS INTEGER) AS k,
  CAST(coalesce(sum(r.y) FILTER (WHERE r.rank <= d.k), 0) AS BIGINT) AS caught,
  coalesce(sum(r.y) FILTER (WHERE r.rank <= d.k), 0) / d.k AS hit_rate,
  CASE WHEN any_value(t.P) > 0 THEN coalesce(sum(r.y) FILTER (WHERE r.rank <= d.k), 0) / any_value(t.P) END AS share_of_exits,
  any_value(t.P) / any_value(t.n) AS base_rate,
  least(d.k, any_value(t.n)) / any_value(t.n) AS reviewed_share
FROM depths d, ranked r, totals t GROUP BY d.k"""

CUMULATIVE_GAINS_SQL = "WITH" + SCORED_CTE + """
SELECT CAST(rank AS BIGINT) AS rank, unitid, s,
  CAST(sum(y) OVER (ORDER BY rank) AS BIGINT) AS caught,
  rank * t.P / t.n AS baseline, CAST(t.P AS BIGINT) AS total_exits
FROM ranked, totals t"""

SCORE_DECILES_SQL = "WITH" + SCORED_CTE + "\nSELECT unitid, s, decile FROM deciles"

DECILE_RATES_SQL = "WITH" + SCORED_CTE + """
SELECT decile, count(*) AS rows, CAST(sum(y) AS BIGINT) AS exits, sum(y) / count(*) AS exit_rate,
  any_value(t.P) / any_value(t.n) AS base_rate
FROM deciles, totals t WHERE decile IS NOT NULL GROUP BY decile"""

SCORE_HISTOGRAM_SQL = "WITH" + SCORED_CTE + """,
grid AS (SELECT CAST(y AS INTEGER) AS y, CAST(b AS INTEGER) AS bin
         FROM range(0, 2) t1(y), range(1, 25) t2(b)),
binned AS (
  SELECT CAST(y AS INTEGER) AS y, CAST(least(floor(24 * s) + 1, 24) AS INTEGER) AS bin
  FROM scored WHERE s >= 0 AND s <= 1)
SELECT g.y, g.bin, CAST(count(b.y) AS BIGINT) AS rows
FROM grid g LEFT JOIN binned b ON g.y = b.y AND g.bin = b.bin GROUP BY g.y, g.bin"""

# Pooled adjacent violators through the max-min formula over distinct scores.
ISOTONIC_CALIBRATION_SQL = "WITH" + SCORED_CTE + """,
pts AS (SELECT s, count(*) AS w, sum(y) AS sy, row_number() OVER (ORDER BY s) AS i FROM scored GROUP BY s),
seg AS (
  SELECT a.i AS j, b.i AS k, sum(c.sy) / sum(c.w) AS v
  FROM pts a JOIN pts b ON a.i <= b.i JOIN pts c ON c.i BETWEEN a.i AND b.i GROUP BY a.i, b.i),
mins AS (SELECT p.i, seg.j, min(seg.v) AS mn FROM pts p JOIN seg ON seg.j <= p.i AND seg.k >= p.i
         GROUP BY p.i, seg.j),
fit AS (SELECT pts.s, max(mn) AS f FROM mins JOIN pts USING (i) GROUP BY pts.s)
SELECT unitid, scored.s, y, fit.f AS calibrated FROM scored JOIN fit USING (s)"""

_LOGS = [f"log_{c}" for c in LOG_COLS]

TOP_DRIVERS_SQL = "WITH" + FEATURES_CTE + f""",
rows AS (SELECT unitid, as_of_year, {", ".join(_LOGS)} FROM fin_feats WHERE as_of_year = {_Y}),
long AS (
  SELECT unitid, as_of_year, name, v,
    list_position([{", ".join(f"'{n}'" for n in _LOGS)}], name) AS pos
  FROM rows UNPIVOT (v FOR name IN ({", ".join(_LOGS)}))),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unitid, as_of_year ORDER BY v DESC, pos) AS r
  FROM long WHERE v IS NOT NULL)
SELECT rows.unitid, rows.as_of_year,
  max(name) FILTER (WHERE r = 1) AS driver_1, max(name) FILTER (WHERE r = 2) AS driver_2,
  max(name) FILTER (WHERE r = 3) AS driver_3
FROM rows LEFT JOIN ranked USING (unitid, as_of_year) GROUP BY rows.unitid, rows.as_of_year"""

REVENUE_DECLINE_TOP25_SQL = "WITH" + FEATURES_CTE + f""",
r AS (
  SELECT c.unitid, f.f2d16__slope, f.f2d16__pct3, c.label,
    row_number() OVER (ORDER BY f.f2d16__slope, c.unitid) AS rank
  FROM cohort c JOIN fin_feats f USING (unitid, as_of_year)
  WHERE c.as_of_year = {_Y} AND f.f2d16__slope IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, r.unitid, d.instnm, f2d16__slope, f2d16__pct3, label
FROM r LEFT JOIN directory_current d USING (unitid) WHERE rank <= 25"""

REPORT_WATCHLIST_SQL = "WITH" + SCORED_CTE + """,
names AS (
  SELECT coalesce(c.unitid, l.unitid) AS unitid, coalesce(c.instnm, l.instnm) AS instnm,
         coalesce(c.stabbr, l.stabbr) AS stabbr
  FROM directory_current c FULL OUTER JOIN directory_legacy l ON c.unitid = l.unitid)
SELECT CAST(r.rank AS BIGINT) AS rank, r.unitid, n.instnm, n.stabbr, r.s AS risk_score,
  CASE WHEN r.s > -0.01 AND r.s <= 0.25 THEN 'low' WHEN r.s > 0.25 AND r.s <= 0.5 THEN 'medium'
       WHEN r.s > 0.5 AND r.s <= 0.75 THEN 'high' WHEN r.s > 0.75 AND r.s <= 1.01 THEN 'very high' END AS risk_band,
  r.y = 1 AS actual_exit, a.operating_margin__last AS operating_margin, a.f2d16__pct3 AS revenue_3y_pct,
  a.total_enrollment__pct3 AS enrollment_3y_pct, a.tuition_dependence, a.endowment_per_student
FROM ranked r LEFT JOIN all_feats a USING (unitid, as_of_year) LEFT JOIN names n USING (unitid)"""

_TRAIN = ", ".join(map(str, _P.training_as_of))

COMPOSITE_SCORE_SQL = "WITH" + EXITS_CTE + f""",
ratios AS (
  SELECT c.unitid, c.as_of_year, c.label, m.operating_margin AS net_income,
    CASE WHEN m.total_expenses <> 0 THEN m.expendable_net_assets / m.total_expenses END AS primary_reserve,
    CASE WHEN m.f2a02 <> 0 THEN (m.f2a02 - m.f2a03) / m.f2a02 END AS equity
  FROM cohort c JOIN model_ready m ON m.unitid = c.unitid AND m.year = c.as_of_year
  WHERE c.as_of_year IN ({_TRAIN})),
scores AS (
  SELECT *, CASE WHEN primary_reserve + equity + net_income IS NOT NULL THEN
      0.4 * least(3, greatest(-1, 10 * primary_reserve)) + 0.4 * least(3, greatest(-1, 6 * equity))
      + 0.2 * least(3, greatest(-1, 1 + net_income * CASE WHEN net_income > 0 THEN 50 ELSE 25 END)) END AS composite
  FROM ratios)
SELECT unitid, as_of_year, primary_reserve, equity, net_income, composite,
  CASE WHEN composite >= 1.5 THEN 'pass' WHEN composite >= 1 THEN 'zone' WHEN composite < 1 THEN 'fail' END AS band, label
FROM scores"""
