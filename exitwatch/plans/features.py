"""Look-back features of every cohort row and the training and inference matrices.

Finance features come from the model-ready panel, enrollment features from the
enrollment panel; both use one exploded aggregation for all as-of years (see
``exitwatch.operators.lookback``).  Exit years and labels follow ``exitwatch.plans.labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exitwatch.config import (
    DEFAULT_PANEL, ENROLLMENT_FEATURES, FINANCE_FEATURES, LAST_COLS, LOG_COLS,
    MATRIX_FEATURES, MEAN_COLS, PER_CAPITA_FEATURES, TREND_COLS, PanelParams,
)
from exitwatch.functions import finite_or_null, safe_div, signed_log
from exitwatch.operators.lookback import (
    explode_to_as_of, last_value, pct_change, pct_change_parts, slope,
)
from exitwatch.plans.labels import label_filed, with_last_year

KEYS = ("unitid", "as_of_year")


def _clean_inputs(df: DataFrame, cols) -> DataFrame:
    """Non-finite inputs count as missing."""
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, *[finite_or_null(F.col(c)).alias(c) for c in cols])


def cohort_finance(model_ready: DataFrame, current: DataFrame,
                   params: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Every cohort row with its 28 finance look-back features and its label.

    The window of a row covers the ``lookback`` years up to and including its as-of
    year.  Exit years, cohort membership and features all come from one pass over the
    panel, grouped by entity once.
    """
    value_cols = sorted(set(LAST_COLS) | set(MEAN_COLS) | set(TREND_COLS))
    years = params.all_as_of
    rows = explode_to_as_of(
        _clean_inputs(with_last_year(model_ready.select("unitid", "year", *value_cols)), value_cols),
        years, params.lookback)
    aggs = [last_value(c).alias(f"{c}__last") for c in LAST_COLS]
    aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean3") for c in MEAN_COLS]
    aggs += [slope(c).alias(f"{c}__slope") for c in TREND_COLS]
    for c in TREND_COLS:
        aggs += pct_change_parts(c)
    aggs += [F.max("last_year").alias("last_year"), F.bool_or(F.col("year") == F.col("as_of_year")).alias("filed")]
    agg = rows.groupBy(*KEYS).agg(*aggs).where("filed")
    derived = {
        **{f"{c}__last": F.col(f"{c}__last") for c in LAST_COLS},
        **{f"{c}__mean3": F.col(f"{c}__mean3") for c in MEAN_COLS},
        **{f"{c}__slope": F.col(f"{c}__slope") for c in TREND_COLS},
        **{f"{c}__pct3": pct_change(c) for c in TREND_COLS},
        **{f"log_{c}": signed_log(f"{c}__last") for c in LOG_COLS},
        "tuition_dependence": safe_div("f2d01__last", "f2d16__last"),
    }
    return label_filed(agg.select(*KEYS, "last_year", *[finite_or_null(derived[f]).alias(f) for f in FINANCE_FEATURES]),
                       current, params)


def enrollment_features(enrollment: DataFrame, cohort: DataFrame,
                        params: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """The five enrollment look-back features of every cohort row (null without enrollment)."""
    feats = enrollment_lookback(enrollment, params)
    out = cohort.select(*KEYS).join(feats, list(KEYS), "left")
    return out.select(*KEYS, *[finite_or_null(F.col(f)).alias(f) for f in ENROLLMENT_FEATURES])


def enrollment_lookback(enrollment: DataFrame, params: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """The five enrollment look-back features of every (entity, as-of year) with enrollment rows."""
    cols = ["total_enrollment", "undergrad_enrollment"]
    rows = explode_to_as_of(
        _clean_inputs(enrollment.select("unitid", "year", *cols), cols),
        params.all_as_of, params.lookback)
    agg = rows.groupBy(*KEYS).agg(
        last_value("total_enrollment").alias("total_enrollment__last"),
        last_value("undergrad_enrollment").alias("undergrad_enrollment__last"),
        slope("total_enrollment").alias("total_enrollment__slope"),
        *pct_change_parts("total_enrollment"),
    )
    return agg.select(
        *KEYS, "total_enrollment__last", "undergrad_enrollment__last",
        "total_enrollment__slope",
        pct_change("total_enrollment").alias("total_enrollment__pct3"),
        safe_div("undergrad_enrollment__last", "total_enrollment__last").alias("undergrad_share__last"),
    )


def per_capita_columns():
    n = F.col("total_enrollment__last")
    return [
        safe_div("endowment_eoy__last", n).alias("endowment_per_student"),
        safe_div("f2d16__last", n).alias("revenue_per_student"),
        safe_div("f2d01__last", n).alias("tuition_per_student"),
        signed_log(n).alias("log_total_enrollment"),
    ]


def feature_matrix(finance: DataFrame, enrollment: DataFrame, params: PanelParams = DEFAULT_PANEL,
                   with_label: bool = True) -> DataFrame:
    """Cohort rows with the 37 features in matrix order (and the label, when asked).

    ``finance`` holds the cohort rows of ``cohort_finance``, which are grouped by entity.
    The enrollment panel is grouped likewise, so that the join needs no shuffle.
    """
    enr = enrollment_lookback(enrollment.repartition("unitid"), params)
    return finance.join(enr, list(KEYS), "left").select(
        *KEYS, *FINANCE_FEATURES, *[finite_or_null(F.col(f)).alias(f) for f in ENROLLMENT_FEATURES],
        *per_capita_columns(), *(["label"] if with_label else []))


assert len(MATRIX_FEATURES) == 37
assert len(FINANCE_FEATURES) == 28 and len(PER_CAPITA_FEATURES) == 4
