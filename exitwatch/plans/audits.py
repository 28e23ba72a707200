"""Data-quality audits and stage counts of the panels.

Each audit is a grouped aggregation over a whole raw table or panel.  Wide
"per field" reports unpivot the fields first (``stack``) and aggregate once,
so the cost is one pass and one small shuffle regardless of the field count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exitwatch.config import (
    ENDOWMENT_INDICATOR, FINANCE_FEATURES, FINANCE_MEASURES, MODEL_READY_MEASURES,
    REPORTED_CODES,
)
from exitwatch.functions import cell_kind, is_reported, parse_number
from exitwatch.operators.quantiles import approx_quantiles, exact_quantile_table
from exitwatch.plans.panels import FINANCE_VALUES


def unpivot(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "field",
            value: str = "value") -> DataFrame:
    """Long form (ids..., name, value) of the given columns (cast to a common type first)."""
    return df.unpivot(list(ids), list(cols), name, value)


# ---------------------------------------------------------------- raw finance cells

def finance_cell_kinds(filings: DataFrame) -> DataFrame:
    """(year, unitid, field, text, kind) for every finance cell of every raw row."""
    fields = [*FINANCE_MEASURES, ENDOWMENT_INDICATOR]
    long = unpivot(filings.select("year", "unitid", *fields), ["year", "unitid"], fields,
                   "field", "text")
    kind = (F.when(F.col("field") == ENDOWMENT_INDICATOR, cell_kind("text", whole=True))
             .otherwise(cell_kind("text")))
    return long.withColumn("kind", kind)


def cell_parse_summary(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """rows, parsed, blank, junk and the smallest junk text per group.

    Cells are counted by kind and junk text first, so texts are compared only once each.
    """
    k, n = F.col("kind"), F.col("n")
    counted = cells.groupBy(*group_cols, "kind", F.when(k == "junk", F.col("text")).alias("junk_text")).agg(
        F.count("*").alias("n"))
    return counted.groupBy(*group_cols).agg(
        F.sum(n).alias("rows"),
        *[F.sum(F.when(k == kind, n).otherwise(0)).alias(kind) for kind in ("parsed", "blank", "junk")],
        F.min("junk_text").alias("junk_sample"))


def finance_cell_parse_audit(filings: DataFrame) -> DataFrame:
    return cell_parse_summary(finance_cell_kinds(filings), ["year", "field"])


def enrollment_cell_kinds(counts: DataFrame) -> DataFrame:
    return counts.select("year", "unitid", "effylev", F.col("efytotlt").alias("text"),
                         cell_kind("efytotlt").alias("kind"))


def enrollment_cell_parse_audit(counts: DataFrame) -> DataFrame:
    return cell_parse_summary(enrollment_cell_kinds(counts), ["year"])


# ---------------------------------------------------------------- revisions and repeats

def revision_audit(filings: DataFrame) -> DataFrame:
    """Per year: raw rows, distinct rows, exact repeats, keys, revised keys, superseded rows."""
    keyed = filings.where(F.col("unitid").isNotNull())
    distinct_rows = keyed.groupBy(*keyed.columns).agg(F.count("*").alias("copies"))
    per_key = distinct_rows.groupBy("unitid", "year").agg(
        F.sum("copies").alias("raw"), F.count("*").alias("versions"),
        F.max("submitted_at").alias("last_at"))
    per_year = per_key.groupBy("year").agg(
        F.sum("raw").alias("raw_rows"), F.sum("versions").alias("distinct_rows"),
        F.count("*").alias("keys"), F.count_if(F.col("versions") >= 2).alias("revised_keys"),
        F.max("last_at").alias("last_arrival"))
    return per_year.select(
        "year", F.col("raw_rows").cast("long").alias("raw_rows"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
        (F.col("raw_rows") - F.col("distinct_rows")).cast("long").alias("exact_repeats"),
        F.col("keys").cast("long").alias("keys"),
        F.col("revised_keys").cast("long").alias("revised_keys"),
        (F.col("distinct_rows") - F.col("keys")).cast("long").alias("superseded_rows"),
        "last_arrival")


def duplicate_level_audit(counts: DataFrame, reserved_entity: int) -> DataFrame:
    """Per year: keys, repeated keys, conflicting keys, exact repeat rows, reserved-entity rows."""
    lines = counts.withColumn("value", parse_number("efytotlt"))
    per_row = lines.groupBy(*counts.columns).agg(F.count("*").alias("copies"))
    per_value = (lines.where(F.col("value").isNotNull())
                      .groupBy("unitid", "year", "effylev", "value").agg(F.lit(1).alias("one")))
    conflicting = (per_value.groupBy("unitid", "year", "effylev").agg(F.count("*").alias("values"))
                            .where(F.col("values") >= 2)
                            .groupBy("year").agg(F.count("*").alias("conflicting_keys")))
    per_key = per_row.groupBy("unitid", "year", "effylev").agg(
        F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("repeats"))
    per_year = per_key.groupBy("year").agg(
        F.count("*").alias("keys"), F.count_if(F.col("rows") >= 2).alias("repeated_keys"),
        F.sum("repeats").alias("exact_repeat_rows"),
        F.sum(F.when(F.col("unitid") == reserved_entity, F.col("rows")).otherwise(0)).alias("hot_rows"))
    return (per_year.join(conflicting, "year", "left")
                    .select("year", F.col("keys").cast("long").alias("keys"),
                            F.col("repeated_keys").cast("long").alias("repeated_keys"),
                            F.coalesce("conflicting_keys", F.lit(0)).cast("long").alias("conflicting_keys"),
                            F.col("exact_repeat_rows").cast("long").alias("exact_repeat_rows"),
                            F.col("hot_rows").cast("long").alias("hot_rows")))


def revision_deltas(filings: DataFrame) -> DataFrame:
    """Fields whose parsed value changed between the first and latest submission of a revised key.

    One grouped aggregation finds both submissions, with ties resolved as in the finance
    panel, and whether the key has rows that differ at all.
    """
    keyed = filings.where(F.col("unitid").isNotNull())
    version, whole = F.struct("submitted_at", *FINANCE_VALUES), F.struct(*keyed.columns)
    ends = (keyed.groupBy("unitid", "year")
                 .agg(F.min(version).alias("first"), F.max(version).alias("latest"),
                      F.min(whole).alias("least"), F.max(whole).alias("greatest"))
                 .where(~F.col("least").eqNullSafe(F.col("greatest"))))
    fields = [F.struct(F.lit(m).alias("field"), parse_number(F.col(f"first.{m}")).alias("first_value"),
                       parse_number(F.col(f"latest.{m}")).alias("latest_value")) for m in FINANCE_MEASURES]
    return (ends.select("unitid", "year", F.inline(F.array(*fields)),
                        F.col("first.submitted_at").alias("first_at"),
                        F.col("latest.submitted_at").alias("latest_at"))
                .where(~F.col("first_value").eqNullSafe(F.col("latest_value"))))


# ---------------------------------------------------------------- panels

def flag_mix_by_year(panel: DataFrame) -> DataFrame:
    """Rows per (year, field, exact flag text), null flags as their own group."""
    flags = [f"x{m}" for m in FINANCE_MEASURES]
    long = unpivot(panel.select("year", *flags), ["year"], flags, "xfield", "flag")
    return (long.groupBy("year", "xfield", "flag").agg(F.count("*").alias("rows"))
                .select("year", F.substring("xfield", 2, 100).alias("field"), "flag",
                        is_reported("flag", REPORTED_CODES).alias("reported"), "rows"))


def entity_year_gaps(panel: DataFrame) -> DataFrame:
    """Years inside an entity's filing span without a panel row."""
    spans = panel.groupBy("unitid").agg(F.min("year").alias("first_year"),
                                        F.max("year").alias("last_year"))
    candidates = (spans.where(F.col("last_year") - F.col("first_year") >= 2)
                       .select("unitid", "first_year", "last_year",
                               F.explode(F.sequence(F.col("first_year") + 1,
                                                    F.col("last_year") - 1)).alias("missing_year")))
    filed = panel.select("unitid", F.col("year").alias("missing_year"))
    return (candidates.join(filed, ["unitid", "missing_year"], "left_anti")
                      .select("unitid", "missing_year", "first_year", "last_year"))


def finance_enrollment_match(finance: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Per year: entity-years in both panels, in finance only, in enrollment only."""
    f = finance.select("unitid", "year", F.lit(True).alias("_f"))
    e = enrollment.select("unitid", "year", F.lit(True).alias("_e"))
    j = f.join(e, ["unitid", "year"], "full")
    return j.groupBy("year").agg(
        F.count_if(F.col("_f").isNotNull() & F.col("_e").isNotNull()).alias("both"),
        F.count_if(F.col("_f").isNotNull() & F.col("_e").isNull()).alias("finance_only"),
        F.count_if(F.col("_f").isNull() & F.col("_e").isNotNull()).alias("enrollment_only"))


def unmatched_enrollment_audit(counts: DataFrame, filings: DataFrame, current: DataFrame,
                               legacy: DataFrame) -> DataFrame:
    """Per year: enrollment lines whose entity files no finance data and is in no directory.

    Lines are pre-aggregated to (unitid, year) counts before the join, so an
    entity holding a large share of the lines adds no skew to the join.
    """
    known = (filings.where(F.col("unitid").isNotNull()).select("unitid")
             .union(current.select("unitid")).union(legacy.select("unitid"))
             .distinct().withColumn("_known", F.lit(True)))
    per_key = counts.groupBy("unitid", "year").agg(F.count("*").alias("lines"))
    j = per_key.join(known, "unitid", "left")
    unmatched = F.col("_known").isNull()
    agg = j.groupBy("year").agg(
        F.sum("lines").alias("rows"),
        F.sum(F.when(unmatched, F.col("lines")).otherwise(0)).alias("unmatched_rows"),
        F.count_distinct(F.when(unmatched, F.col("unitid"))).alias("unmatched_entities"))
    return agg.select("year", F.col("rows").cast("long").alias("rows"),
                      F.col("unmatched_rows").cast("long").alias("unmatched_rows"),
                      F.col("unmatched_entities").cast("long").alias("unmatched_entities"),
                      (F.col("unmatched_rows") / F.col("rows")).alias("unmatched_share"))


def approx_entities_by_year(counts: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per year: exact line count and a HyperLogLog++ estimate of distinct entities."""
    return counts.groupBy("year").agg(F.count("*").alias("rows"),
                                      F.approx_count_distinct("unitid", rsd).alias("entities_approx"))


def finance_year_coverage(panel: DataFrame) -> DataFrame:
    """Per year: rows, entities, non-null counts per field, fields carrying any data."""
    fields = [*FINANCE_MEASURES, ENDOWMENT_INDICATOR]
    agg = panel.groupBy("year").agg(F.count("*").alias("rows"),
                                    F.count_distinct("unitid").alias("entities"),
                                    *[F.count(f).alias(f"nn_{f}") for f in fields])
    with_data = sum((F.when(F.col(f"nn_{f}") > 0, 1).otherwise(0) for f in fields), F.lit(0))
    return agg.select("year", "rows", "entities", with_data.cast("int").alias("columns_with_data"),
                      *[f"nn_{f}" for f in fields])


def enrollment_year_coverage(panel: DataFrame) -> DataFrame:
    return panel.groupBy("year").agg(
        F.count("*").alias("rows"), F.count_distinct("unitid").alias("entities"),
        F.count("total_enrollment").alias("nn_total"),
        F.count("undergrad_enrollment").alias("nn_undergrad"),
        F.count("grad_enrollment").alias("nn_grad"),
        F.count("xeytotlt_total").alias("nn_flag"))


def null_key_audit(filings: DataFrame, counts: DataFrame) -> DataFrame:
    """Null key cells of the raw finance and enrollment tables."""
    def one(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
        agg = df.agg(F.count("*").alias("rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"))
                                   for c in cols]))
        return agg.select(F.lit(table).alias("table_name"), "rows", rows.alias("r")).select(
            "table_name", "r.column_name", "rows", "r.nulls")
    return (one(filings, "finance_filings", ["unitid", "year"])
            .unionByName(one(counts, "enrollment_counts", ["unitid", "year", "effylev"])))


def completeness_distribution(model_ready: DataFrame) -> DataFrame:
    """Rows per reported-field count and their share of all rows."""
    counts = model_ready.groupBy("reported_field_count").agg(F.count("*").alias("rows"))
    total = model_ready.select(F.count("*")).scalar()
    return counts.select("reported_field_count", "rows", (F.col("rows") / total).alias("share"))


def measure_summary(model_ready: DataFrame, approximate: bool = False,
                    accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles, max of each model-ready measure."""
    cols = list(MODEL_READY_MEASURES)
    long = unpivot(model_ready.select(*cols), [], cols, "measure", "v")
    moments = long.groupBy("measure").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    if approximate:
        q = long.groupBy("measure").agg(approx_quantiles("v", [0.25, 0.5, 0.75], accuracy).alias("q"))
    else:
        # Exact quantiles by bracketing: no group's values are ever held in one task.
        q = (exact_quantile_table(long, ["measure"], "v", [0.25, 0.5, 0.75])
             .groupBy("measure").agg(F.sort_array(F.collect_list(F.struct("p", "q"))).alias("_q"))
             .select("measure", F.transform("_q", lambda x: x["q"]).alias("q")))
    agg = moments.join(q, "measure", "left")
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("measure"))
    return agg.select("measure", "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"),
                      "min", F.get("q", 0).alias("q25"), F.get("q", 1).alias("q50"),
                      F.get("q", 2).alias("q75"), "max").orderBy(order)


def approx_measure_quartiles(model_ready: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error at most n / accuracy) and exact counts per measure."""
    cols = list(MODEL_READY_MEASURES)
    long = unpivot(model_ready.select(*cols), [], cols, "measure", "v")
    agg = long.groupBy("measure").agg(F.count("v").alias("n"),
                                      approx_quantiles("v", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return agg.select("measure", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75"))


def feature_summary_by_cohort(features: DataFrame) -> DataFrame:
    """Per (as-of year, finance feature): non-null count, mean, min, max and null share."""
    cols = list(FINANCE_FEATURES)
    sizes = features.groupBy("as_of_year").agg(F.count("*").alias("_rows"))
    long = unpivot(features.select("as_of_year", *cols), ["as_of_year"], cols, "feature", "v")
    agg = long.groupBy("as_of_year", "feature").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.min("v").alias("min"),
        F.max("v").alias("max"))
    return (agg.join(F.broadcast(sizes), "as_of_year")
               .select("as_of_year", "feature", "n", "mean", "min", "max",
                       (1 - F.col("n") / F.col("_rows")).alias("null_share")))


def panel_quality_scorecard(model_ready: DataFrame, lineage: DataFrame) -> DataFrame:
    """Per year: full-reporting share, mean reported fields, proxy rows, unusable ratios.

    ``lineage`` describes the same rows; the two are joined as one row per year each.
    """
    proxied = (lineage.where(F.col("unitid").isNotNull()).groupBy("year")
               .agg(F.count_if(F.col("proxy_used") > 0).alias("proxy_rows")))
    per_year = model_ready.groupBy("year").agg(
        F.count("*").alias("rows"),
        F.avg(F.col("all_fields_reported").cast("double")).alias("all_reported_share"),
        F.avg("reported_field_count").alias("mean_reported_fields"),
        F.count_if(F.col("operating_margin").isNull()).alias("null_margin_rows"),
        F.count_if(F.col("f2a03") == 0).alias("zero_liability_rows"))
    return per_year.join(F.broadcast(proxied), "year").select(
        "year", "rows", "all_reported_share", "mean_reported_fields", "proxy_rows", "null_margin_rows",
        "zero_liability_rows")


def entity_drift(features: DataFrame, cols=None, threshold: float = 3.0) -> DataFrame:
    """Feature moves of an entity between consecutive as-of cohorts that stand out.

    For every entity, feature and pair of consecutive as-of years in which the
    entity has a row, the change is standardised by the spread of that
    feature's changes across all entities for the same pair of years; moves
    with |z| above ``threshold`` are listed.  The consecutive pairing is a
    ``lag`` window per (entity, feature) -- at most one row per as-of year -- and
    the spreads are one small row per (feature, year pair).
    """
    from pyspark.sql import Window
    cols = list(cols or [c for c in features.columns if c not in ("unitid", "as_of_year", "label")])
    long = unpivot(features.select("unitid", "as_of_year", *cols), ["unitid", "as_of_year"], cols,
                   "feature", "to_value")
    w = Window.partitionBy("unitid", "feature").orderBy("as_of_year")
    pairs = (long.withColumn("from_value", F.lag("to_value").over(w))
                 .withColumn("from_as_of", F.lag("as_of_year").over(w))
                 .where(F.col("from_as_of").isNotNull())
                 .withColumn("change", F.col("to_value") - F.col("from_value")))
    spread = pairs.groupBy("feature", "from_as_of", "as_of_year").agg(
        F.avg("change").alias("_mean"), F.stddev_samp("change").alias("_sd"))
    z = (F.col("change") - F.col("_mean")) / F.col("_sd")
    return (pairs.join(F.broadcast(spread), ["feature", "from_as_of", "as_of_year"])
                 .where((F.col("_sd") > 0) & (F.abs(z) > threshold))
                 .select("unitid", F.col("from_as_of").cast("int").alias("from_as_of"),
                         F.col("as_of_year").alias("to_as_of"), "feature", "from_value",
                         "to_value", "change", z.alias("z")))
