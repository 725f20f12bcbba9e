"""Trend tables over the attributed fact and the outcome reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachbook.config import RunConfig
from reachbook.functions.expressions import ratio, round_half_away


def trend_monthly(attributed: DataFrame, outcomes: DataFrame, cfg: RunConfig, by: tuple[str, ...] = ()) -> DataFrame:
    """Reported new patients (all markets, corrections summed) and ROI per fact month.

    A month without reports has 0 new patients, so with cost its ROI is -1.
    Modelled new patients are used only when there are no reports at all.
    """
    per_month = attributed.groupBy(*by, "month").agg(
        F.sum("all_in_cost").alias("_cost"), F.sum("online_nps_attributed").alias("_modelled")
    )
    reported = outcomes.groupBy(F.col("month_label").alias("month")).agg(
        F.sum("new_patients_online").alias("_reported")
    )
    nps = F.when(outcomes.exists(), F.coalesce(F.col("_reported"), F.lit(0.0))).otherwise(F.col("_modelled"))
    joined = per_month.join(reported, "month", "left").withColumn("_nps", nps)
    profit = F.col("_nps") * F.lit(cfg.revenue_per_np) - F.col("_cost")
    return joined.select(
        *by,
        "month",
        round_half_away("_nps", 1).alias("new_patients"),
        round_half_away(ratio(profit, "_cost"), 4).alias("roi"),
    )


def trend_market_month(outcomes: DataFrame) -> DataFrame:
    """Reported new patients per market and month, the greatest ``row_seq`` winning."""
    return outcomes.groupBy("market", F.col("month_label").alias("month")).agg(
        F.max_by("new_patients_online", "row_seq").alias("new_patients")
    )


def trend_channel_month(attributed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return attributed.groupBy(*by, "channel", "month").agg(
        round_half_away(F.sum("online_nps_attributed"), 1).alias("new_patients")
    )


def trend_weekly(attributed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return attributed.groupBy(*by, "period").agg(
        round_half_away(F.sum("media_spend"), 2).alias("media_spend"),
        F.sum("leads").cast("long").alias("leads"),
    )


def roi_swing_check(trend: DataFrame, cfg: RunConfig) -> DataFrame:
    """Flags months whose ROI moved beyond the swing limit from the month before.

    The trend has one row per month, so the single ordered window holds as
    many rows as there are months in the window.
    """
    previous = F.lag("roi").over(Window.orderBy("month"))
    change = F.when(
        F.col("roi").isNotNull() & F.col("previous_roi").isNotNull() & (F.col("previous_roi") != 0),
        (F.col("roi") - F.col("previous_roi")) / F.abs(F.col("previous_roi")),
    )
    return (
        trend.withColumn("previous_roi", previous)
        .withColumn("change", change)
        .select(
            "month",
            "roi",
            "previous_roi",
            "change",
            F.coalesce((F.col("change") > cfg.roi_swing) | (F.col("change") < -cfg.roi_swing), F.lit(False)).alias(
                "flagged"
            ),
            F.lit("warning").alias("severity"),
        )
    )
