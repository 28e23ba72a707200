"""Raw survey tables to typed panels.

* ``finance_panel``: one typed row per (entity, year), latest submission wins.
* ``enrollment_panel``: long headcount lines pivoted to one wide row per (entity, year).
* ``model_ready_panel``: proxies for fields missing in early years, per-field
  reporting quality and health ratios.
* ``proxy_lineage``: which source field fed each proxied measure.

All four are narrow projections plus at most one grouped aggregation, so each
panel costs a single shuffle keyed by (entity, year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exitwatch.config import (
    ENDOWMENT_INDICATOR, ENROLLMENT_FLAG_OUT, ENROLLMENT_LEVELS, FINANCE_FLAGS,
    FINANCE_MEASURES, QUALITY_FIELDS, REPORTED_CODES,
)
from exitwatch.functions import is_reported, parse_number, parse_whole, safe_div
from exitwatch.operators.latest import latest_per_key

FINANCE_VALUES = (*FINANCE_MEASURES, ENDOWMENT_INDICATOR, *FINANCE_FLAGS)
FINANCE_PANEL_COLUMNS = ("unitid", "year", *FINANCE_VALUES)
ENROLLMENT_PANEL_COLUMNS = ("unitid", "year", *[n for _, n in ENROLLMENT_LEVELS], ENROLLMENT_FLAG_OUT)


def split_null_keys(df: DataFrame, keys=("unitid",)) -> tuple[DataFrame, DataFrame]:
    """(rows with every key set, rows missing a key) -- the second is the quarantine."""
    has_keys = F.lit(True)
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()
    return df.where(has_keys), df.where(~has_keys)


def parse_finance_cells(df: DataFrame) -> DataFrame:
    """Measures to doubles, the endowment indicator to int; flags and keys unchanged."""
    out = []
    for c in df.columns:
        if c in FINANCE_MEASURES:
            out.append(parse_number(c).alias(c))
        elif c == ENDOWMENT_INDICATOR:
            out.append(parse_whole(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def finance_panel(filings: DataFrame) -> DataFrame:
    """One typed row per (unitid, year): the latest submission wins.

    Rows without a unitid are left out (see ``split_null_keys`` for the
    quarantine).  Only the winning rows are parsed, after the aggregation.
    """
    keyed, _ = split_null_keys(filings, ("unitid", "year"))
    latest = latest_per_key(keyed, ["unitid", "year"], "submitted_at", FINANCE_VALUES)
    return parse_finance_cells(latest.select(*FINANCE_PANEL_COLUMNS))


def enrollment_lines(counts: DataFrame) -> DataFrame:
    """Kept levels only, headcounts parsed: (unitid, year, effylev, value, flag)."""
    levels = [lvl for lvl, _ in ENROLLMENT_LEVELS]
    return (counts.where(F.col("effylev").isin(*levels) & F.col("unitid").isNotNull()
                         & F.col("year").isNotNull())
                  .select("unitid", "year", "effylev",
                          parse_number("efytotlt").alias("value"),
                          F.col("xeytotlt").alias("flag")))


def enrollment_panel(counts: DataFrame) -> DataFrame:
    """One wide row per (unitid, year) with the headcount of each kept level.

    Per level the smallest non-null headcount wins.  The flag is that of the
    winning total-level row (smallest flag among equal values, nulls last);
    without a total value, the smallest non-null total-level flag.  Entity-years
    whose three values are all null are dropped.  Every aggregate is partial,
    so a hot entity is pre-reduced in each task before the shuffle.
    """
    lines = enrollment_lines(counts)
    lvl, v, flag = F.col("effylev"), F.col("value"), F.col("flag")
    total_level = ENROLLMENT_LEVELS[0][0]
    aggs = [F.min(F.when(lvl == code, v)).alias(name) for code, name in ENROLLMENT_LEVELS]
    flag_pick = F.min(F.when(lvl == total_level,
                             F.struct(v.isNull().alias("no_value"), v.alias("value"),
                                      flag.isNull().alias("no_flag"), flag.alias("flag"))))
    aggs.append(flag_pick.getField("flag").alias(ENROLLMENT_FLAG_OUT))
    names = [name for _, name in ENROLLMENT_LEVELS]
    any_value = F.lit(False)
    for n in names:
        any_value = any_value | F.col(n).isNotNull()
    return (lines.groupBy("unitid", "year").agg(*aggs)
                 .where(any_value)
                 .select(*ENROLLMENT_PANEL_COLUMNS))


MODEL_READY_COLUMNS = (
    "unitid", "year", "f2d01", "f2d16", "f2a02", "f2a03", "total_expenses",
    "change_in_net_assets", "expendable_net_assets", "assets_to_liabilities",
    "operating_margin", "expenses_to_revenue", "endowment_boy", "endowment_eoy",
    *[f"q_{c}" for c in QUALITY_FIELDS], "reported_field_count", "all_fields_reported",
)


def _rep(flag: str):
    return is_reported(flag, REPORTED_CODES)


def model_ready_panel(panel: DataFrame) -> DataFrame:
    """Typed measures, proxies, reporting quality and health ratios per entity-year.

    Newer fields fall back to older proxies: expenses ``f2i07`` else ``f2b02``;
    change in net assets ``f2i03`` else ``f2b04``; expendable net assets
    ``f2i05`` else ``f2a04 + f2a05b`` (null if either addend is).  Each quality
    flag follows the field that supplied the value; a summed proxy needs both
    flags reported.  Ratios are null on a null or zero denominator.  No shuffle.
    """
    p = panel.where(F.col("unitid").isNotNull() & F.col("year").isNotNull())
    c = F.col
    total_expenses = F.coalesce(c("f2i07"), c("f2b02"))
    change = F.coalesce(c("f2i03"), c("f2b04"))
    expendable = F.coalesce(c("f2i05"), c("f2a04") + c("f2a05b"))
    q = {
        "f2d01": _rep("xf2d01"),
        "f2d16": _rep("xf2d16"),
        "f2a02": _rep("xf2a02"),
        "f2a03": _rep("xf2a03"),
        "total_expenses": F.when(c("f2i07").isNotNull(), _rep("xf2i07")).otherwise(_rep("xf2b02")),
        "change_in_net_assets": F.when(c("f2i03").isNotNull(), _rep("xf2i03")).otherwise(_rep("xf2b04")),
        "expendable_net_assets": F.when(c("f2i05").isNotNull(), _rep("xf2i05"))
                                  .otherwise(_rep("xf2a04") & _rep("xf2a05b")),
        "endowment_eoy": _rep("xf2h02"),
    }
    count = sum((q[f].cast("int") for f in QUALITY_FIELDS[1:]), q[QUALITY_FIELDS[0]].cast("int"))
    staged = p.select(
        "unitid", "year", "f2d01", "f2d16", "f2a02", "f2a03",
        total_expenses.alias("total_expenses"),
        change.alias("change_in_net_assets"),
        expendable.alias("expendable_net_assets"),
        c("f2h01").alias("endowment_boy"), c("f2h02").alias("endowment_eoy"),
        *[q[f].alias(f"q_{f}") for f in QUALITY_FIELDS],
        count.alias("reported_field_count"),
    )
    return staged.select(
        "unitid", "year", "f2d01", "f2d16", "f2a02", "f2a03", "total_expenses",
        "change_in_net_assets", "expendable_net_assets",
        safe_div("f2a02", "f2a03").alias("assets_to_liabilities"),
        safe_div("change_in_net_assets", "f2d16").alias("operating_margin"),
        safe_div("total_expenses", "f2d16").alias("expenses_to_revenue"),
        "endowment_boy", "endowment_eoy",
        *[f"q_{f}" for f in QUALITY_FIELDS],
        "reported_field_count",
        (F.col("reported_field_count") == len(QUALITY_FIELDS)).alias("all_fields_reported"),
    )


def proxy_lineage(panel: DataFrame) -> DataFrame:
    """Which source field supplied each proxied measure, and how many came from proxies."""
    c = F.col
    src = {
        "src_total_expenses": F.when(c("f2i07").isNotNull(), F.lit("f2i07")).otherwise(F.lit("f2b02")),
        "src_change_in_net_assets": F.when(c("f2i03").isNotNull(), F.lit("f2i03")).otherwise(F.lit("f2b04")),
        "src_expendable_net_assets": F.when(c("f2i05").isNotNull(), F.lit("f2i05"))
                                      .otherwise(F.lit("f2a04+f2a05b")),
    }
    used = (c("f2i07").isNull().cast("int") + c("f2i03").isNull().cast("int")
            + c("f2i05").isNull().cast("int"))
    return panel.select("unitid", "year", *[e.alias(n) for n, e in src.items()],
                        used.alias("proxy_used"))
