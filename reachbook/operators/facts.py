"""From staged rows to the fact table at the grain (period, market, channel).

The grain aggregation is the one large shuffle of a run: each side is reduced
with partial (map-side) aggregation first, so what crosses the network is one
row per task and grain. Everything after it works on a table whose size is
bounded by periods x markets x channels, not by the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachbook.config import AD_CHANNEL, UNCLASSIFIED, RunConfig
from reachbook.functions.expressions import classify_market, map_channel, with_period_columns
from reachbook.operators.windows import in_window

GRAIN = ("period", "period_start", "month", "market", "channel")
FACT_MEASURES = ("sessions", "leads", "spend", "clicks", "impressions")
_MEASURE_TYPES = {"sessions": "long", "leads": "double", "spend": "double", "clicks": "long", "impressions": "long"}


def web_with_market(staged_web: DataFrame, properties: DataFrame, cfg: RunConfig) -> DataFrame:
    """Adds ``market`` (the property's override, else the city's market) and ``channel``.

    The property registry is small and joined by key; the planner broadcasts
    it when its measured size is under the broadcast threshold.
    """
    overrides = properties.select("property_id", "market_override")
    return staged_web.join(overrides, "property_id", "left").withColumns(
        {
            "market": F.coalesce(F.col("market_override"), classify_market("city", cfg.markets, cfg.whole_word_markets)),
            "channel": map_channel("channel_group", cfg.channels),
        }
    )


def ads_with_market(staged_ads: DataFrame, cfg: RunConfig) -> DataFrame:
    return staged_ads.withColumns(
        {"market": classify_market("campaign_name", cfg.markets, cfg.whole_word_markets), "channel": F.lit(AD_CHANNEL)}
    )


def aggregate_web(
    staged_web: DataFrame,
    properties: DataFrame,
    cfg: RunConfig,
    window: tuple[dt.date, dt.date] | None,
    bucket: str | None = None,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Sessions and leads (key events) per grain for classified rows in the window.

    ``bucket='day'`` keeps the date instead of the period columns; ``by``
    adds leading key columns. A ``window`` of None keeps every date.
    """
    rows = web_with_market(in_window(staged_web, window), properties, cfg).filter(
        F.col("market") != F.lit(UNCLASSIFIED)
    )
    rows, keys = _bucketed(rows, cfg, bucket, by)
    return rows.groupBy(*keys).agg(
        F.sum("sessions").alias("sessions"), F.sum("conversions").alias("leads")
    )


def days_with_market(web_days: DataFrame, properties: DataFrame) -> DataFrame:
    """Daily web sums (with ``city_market``) with ``market``: the property's override, else the city's market."""
    overrides = properties.select("property_id", "market_override")
    return web_days.join(overrides, "property_id", "left").withColumn("market", F.coalesce("market_override", "city_market"))


def aggregate_web_days(
    web_days: DataFrame,
    properties: DataFrame,
    cfg: RunConfig,
    window: tuple[dt.date, dt.date] | None,
    bucket: str | None = None,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """As :func:`aggregate_web`, from sums that were taken for each property and day before."""
    rows = days_with_market(in_window(web_days, window), properties).filter(F.col("market") != F.lit(UNCLASSIFIED))
    rows, keys = _bucketed(rows, cfg, bucket, by)
    return rows.groupBy(*keys).agg(F.sum("sessions").alias("sessions"), F.sum("leads").alias("leads"))


def aggregate_ads(
    staged_ads: DataFrame,
    cfg: RunConfig,
    window: tuple[dt.date, dt.date] | None,
    bucket: str | None = None,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Spend, clicks and impressions per grain for classified campaigns in the window."""
    rows = ads_with_market(in_window(staged_ads, window), cfg).filter(F.col("market") != F.lit(UNCLASSIFIED))
    rows, keys = _bucketed(rows, cfg, bucket, by)
    return rows.groupBy(*keys).agg(
        F.sum("cost").alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
    )


def _bucketed(rows: DataFrame, cfg: RunConfig, bucket: str | None, by: tuple[str, ...] = ()):
    if bucket == "day":
        return rows, [*by, "date", "market", "channel"]
    return with_period_columns(rows, cfg.cadence), [*by, *GRAIN]


def blend(web_agg: DataFrame, ads_agg: DataFrame, keys=GRAIN) -> DataFrame:
    """Full blend of the two aggregates on ``keys``, zero-filling the absent side.

    Written as a union and one more aggregation: both inputs are already at
    the grain, and unlike a full outer join this needs no null-key handling.
    """
    keys = list(keys)

    def side(df: DataFrame) -> DataFrame:
        return df.select(
            *keys,
            *[
                (F.col(m) if m in df.columns else F.lit(0)).cast(_MEASURE_TYPES[m]).alias(m)
                for m in FACT_MEASURES
            ],
        )

    return (
        side(web_agg)
        .unionByName(side(ads_agg))
        .groupBy(*keys)
        .agg(*[F.sum(m).cast(_MEASURE_TYPES[m]).alias(m) for m in FACT_MEASURES])
    )


def build_fact(web_agg: DataFrame, ads_agg: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return blend(web_agg, ads_agg, (*by, *GRAIN))


def order_fact(fact: DataFrame) -> DataFrame:
    return fact.orderBy("period", "market", "channel")

