"""The regulator's financial responsibility composite: the baseline that an exit model has to beat.

Three ratios of one filing year are turned into strengths from -1 to 3 and weighted.
A composite of 1.5 or more passes, one below 1 fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exitwatch.config import DEFAULT_PANEL, PanelParams
from exitwatch.functions import safe_div
from exitwatch.plans.labels import label_filed, with_last_year


def _strength(value: Column) -> Column:
    """``value`` limited to -1 to 3; null stays null."""
    return F.when(value.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(3.0), value)))


def composite_scores(model_ready: DataFrame, current: DataFrame, params: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Ratios, composite and band of every training cohort row, from its as-of year alone.

    A ratio is null on a null input or a zero denominator, and the composite is null
    when any ratio is.
    """
    filed = with_last_year(model_ready).where(F.col("year").isin(*params.training_as_of)).select(
        "unitid", F.col("year").alias("as_of_year"), "last_year",
        safe_div("expendable_net_assets", "total_expenses").alias("primary_reserve"),
        safe_div(F.col("f2a02") - F.col("f2a03"), "f2a02").alias("equity"),
        F.col("operating_margin").alias("net_income"))
    income = F.col("net_income")
    # Weights 0.4, 0.4 and 0.2 as whole numbers over 5, so that rounding can't leave the range.
    composite = (2 * _strength(10 * F.col("primary_reserve")) + 2 * _strength(6 * F.col("equity"))
                 + _strength(1 + F.when(income > 0, 50 * income).otherwise(25 * income))) / 5
    score = F.col("composite")
    return label_filed(filed, current, params).withColumn("composite", composite).select(
        "unitid", "as_of_year", "primary_reserve", "equity", "net_income", "composite",
        F.when(score >= 1.5, "pass").when(score >= 1, "zone").when(score < 1, "fail").alias("band"), "label")
