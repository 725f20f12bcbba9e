"""Reporting month, reported-versus-modelled totals and the KPI tables.

Overview and market KPIs take new patients and leads from outcome reports
when a report exists; channel and market-channel KPIs always use modelled
(attributed) new patients and web leads, so the grains need not add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachbook.config import RunConfig
from reachbook.functions.expressions import ratio, round_half_away

KPI_COLUMNS = (
    "online_new_patients",
    "total_leads",
    "all_in_cost",
    "media_spend",
    "marketing_profitability",
    "roi",
    "cost_per_online_new_patient",
    "blended_cpl",
)


def kpi_block(nps, leads, all_in, media, revenue_per_np: float) -> list:
    """The KPI columns from four unrounded inputs, rounded on output only."""
    nps, leads, all_in, media = (F.col(c) if isinstance(c, str) else c for c in (nps, leads, all_in, media))
    profit = nps * F.lit(revenue_per_np) - all_in
    return [
        round_half_away(nps, 1).alias("online_new_patients"),
        F.bround(leads, 0).cast("long").alias("total_leads"),
        round_half_away(all_in, 2).alias("all_in_cost"),
        round_half_away(media, 2).alias("media_spend"),
        round_half_away(profit, 2).alias("marketing_profitability"),
        round_half_away(ratio(profit, all_in), 4).alias("roi"),
        round_half_away(ratio(all_in, nps), 2).alias("cost_per_online_new_patient"),
        round_half_away(ratio(media, leads), 2).alias("blended_cpl"),
    ]


def reporting_month(attributed: DataFrame, min_periods: int = 4, by: tuple[str, ...] = ()) -> DataFrame:
    """The greatest month with at least ``min_periods`` distinct periods, else the greatest month.

    One row (per ``by`` key), none for an empty input.
    """
    by = list(by)
    per_month = attributed.groupBy(*by, "month").agg(F.countDistinct("period").alias("distinct_periods"))
    chosen = per_month.groupBy(*by).agg(
        F.coalesce(
            F.max(F.when(F.col("distinct_periods") >= min_periods, F.col("month"))), F.max("month")
        ).alias("reporting_month")
    )
    return chosen.join(
        per_month.withColumnRenamed("month", "reporting_month"), [*by, "reporting_month"]
    ).select(*by, "reporting_month", "distinct_periods")


def reporting_rows(attributed: DataFrame, min_periods: int = 4, by: tuple[str, ...] = ()) -> DataFrame:
    """Attributed rows of the reporting month, by a semi join on one row per ``by`` key."""
    month = reporting_month(attributed, min_periods, by).select(*by, F.col("reporting_month").alias("month"))
    if not by:
        month = F.broadcast(month)
    return attributed.join(month, [*by, "month"], "left_semi")


def prefer_reported_totals(attributed: DataFrame, outcomes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (month, market), and per month with market null: reported sums if any report, else modelled."""
    modelled = (
        attributed.rollup(*by, "month", "market")
        .agg(
            F.grouping_id().alias("_level"),
            F.sum("online_nps_attributed").alias("_m_np"),
            F.sum("leads").alias("_m_leads"),
        )
        .filter(F.col("_level") <= 1)
    )
    reported = (
        outcomes.rollup(F.col("month_label").alias("month"), "market")
        .agg(
            F.grouping_id().alias("_level"),
            F.sum("new_patients_online").alias("_r_np"),
            F.sum("total_leads").alias("_r_leads"),
        )
        .filter(F.col("_level") <= 1)
        .withColumnsRenamed({"month": "_r_month", "market": "_r_market", "_level": "_r_level"})
    )
    joined = modelled.join(
        reported,
        (modelled["month"] == reported["_r_month"])
        & modelled["market"].eqNullSafe(reported["_r_market"])
        & (modelled["_level"] == reported["_r_level"]),
        "left",
    )
    is_reported = F.col("_r_level").isNotNull()
    return joined.select(
        *by,
        "month",
        "market",
        is_reported.alias("reported"),
        F.when(is_reported, F.col("_r_np")).otherwise(F.col("_m_np")).alias("new_patients"),
        F.when(is_reported, F.col("_r_leads")).otherwise(F.col("_m_leads")).alias("leads"),
    )


def kpi_overview(attributed: DataFrame, outcomes: DataFrame, cfg: RunConfig, by: tuple[str, ...] = ()) -> DataFrame:
    rows = reporting_rows(attributed, cfg.min_periods, by)
    costs = rows.groupBy(*by, "month").agg(F.sum("all_in_cost").alias("_all_in"), F.sum("media_spend").alias("_media"))
    totals = prefer_reported_totals(rows, outcomes, by).filter(F.col("market").isNull())
    return costs.join(totals.drop("market"), [*by, "month"]).select(
        *by,
        "month",
        *kpi_block("new_patients", "leads", "_all_in", "_media", cfg.revenue_per_np),
        F.lit(None).cast("double").alias("online_pct_of_self_referrals"),
        F.lit(None).cast("double").alias("self_referrals_pct_of_total"),
    )


def kpi_by_market(
    attributed: DataFrame, outcomes: DataFrame, cfg: RunConfig, by: tuple[str, ...] = ()
) -> DataFrame:
    rows = reporting_rows(attributed, cfg.min_periods, by)
    costs = rows.groupBy(*by, "month", "market").agg(
        F.sum("all_in_cost").alias("_all_in"), F.sum("media_spend").alias("_media")
    )
    totals = prefer_reported_totals(rows, outcomes, by).filter(F.col("market").isNotNull())
    return costs.join(totals, [*by, "month", "market"]).select(
        *by, "month", "market", *kpi_block("new_patients", "leads", "_all_in", "_media", cfg.revenue_per_np)
    )


def _modelled_block(rows: DataFrame, cfg: RunConfig, keys: list[str]) -> DataFrame:
    sums = rows.groupBy(*keys).agg(
        F.sum("online_nps_attributed").alias("_np"),
        F.sum("leads").alias("_leads"),
        F.sum("all_in_cost").alias("_all_in"),
        F.sum("media_spend").alias("_media"),
    )
    return sums.select(*keys, *kpi_block("_np", "_leads", "_all_in", "_media", cfg.revenue_per_np))


def _modelled_kpis(attributed: DataFrame, cfg: RunConfig, keys: list[str], by: tuple[str, ...]) -> DataFrame:
    return _modelled_block(reporting_rows(attributed, cfg.min_periods, by), cfg, [*by, "month", *keys])


def kpi_by_channel(attributed: DataFrame, cfg: RunConfig, by: tuple[str, ...] = ()) -> DataFrame:
    return _modelled_kpis(attributed, cfg, ["channel"], by)


def kpi_by_market_channel(attributed: DataFrame, cfg: RunConfig, by: tuple[str, ...] = ()) -> DataFrame:
    return _modelled_kpis(attributed, cfg, ["market", "channel"], by)


def kpi_trend_by_market(attributed: DataFrame, cfg: RunConfig) -> DataFrame:
    """KPIs per period and market with all channels together (channel null), and per channel.

    New patients are modelled ones and leads come from web analytics, since reports are monthly.
    """
    keys = ["period", "period_start", "market", "channel"]
    together = attributed.withColumn("channel", F.lit(None).cast("string"))
    return _modelled_block(together.unionByName(attributed), cfg, keys)


def kpi_grid(
    spark: SparkSession,
    overview: DataFrame,
    by_market: DataFrame,
    by_channel: DataFrame,
    by_market_channel: DataFrame,
    cfg: RunConfig,
) -> DataFrame:
    """One row per configured dashboard view, with status ``ok``, ``empty`` or ``tbd``."""
    views = [("overview", None, None)]
    views += [("market", m.id, None) for m in cfg.markets]
    views += [("channel", None, c) for c in cfg.channel_ids]
    views += [("market_channel", m.id, c) for m in cfg.markets for c in cfg.channel_ids]
    planned = [m.id for m in cfg.markets if m.planned]
    dims = spark.createDataFrame(views, "scope string, market string, channel string")
    kpi_cols = list(KPI_COLUMNS)

    def scoped(df: DataFrame, scope: str) -> DataFrame:
        market = F.col("market") if "market" in df.columns else F.lit(None).cast("string")
        channel = F.col("channel") if "channel" in df.columns else F.lit(None).cast("string")
        return df.select(
            F.lit(scope).alias("scope"), market.alias("market"), channel.alias("channel"), *kpi_cols
        ).withColumn("_present", F.lit(True))

    kpis = (
        scoped(overview, "overview")
        .unionByName(scoped(by_market, "market"))
        .unionByName(scoped(by_channel, "channel"))
        .unionByName(scoped(by_market_channel, "market_channel"))
    )
    joined = dims.join(
        kpis,
        (dims["scope"] == kpis["scope"])
        & dims["market"].eqNullSafe(kpis["market"])
        & dims["channel"].eqNullSafe(kpis["channel"]),
        "left",
    )
    is_planned = F.coalesce(dims["market"].isin(*planned), F.lit(False)) if planned else F.lit(False)
    status = (
        F.when(is_planned, F.lit("tbd"))
        .when(F.coalesce(F.col("_present"), F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("empty"))
    )
    return joined.select(
        dims["scope"],
        dims["market"],
        dims["channel"],
        status.alias("status"),
        *[F.when(~is_planned, kpis[c]).alias(c) for c in kpi_cols],
    )


def cpl_vs_benchmark(overview: DataFrame, by_market: DataFrame, cfg: RunConfig) -> DataFrame:
    rows = overview.select(
        F.lit("overview").alias("scope"), F.lit(None).cast("string").alias("market"), "blended_cpl"
    ).unionByName(by_market.select(F.lit("market").alias("scope"), "market", "blended_cpl"))
    bench = F.lit(cfg.cpl_benchmark)
    return rows.select(
        "scope",
        "market",
        "blended_cpl",
        bench.alias("benchmark"),
        round_half_away(F.col("blended_cpl") - bench, 2).alias("difference"),
        (F.col("blended_cpl") > bench).alias("above"),
    )


def fact_profile(attributed: DataFrame) -> DataFrame:
    """Size, distinct dimensions, cost and outcome totals and sorted month and period axes."""
    return attributed.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("market").alias("markets"),
        F.countDistinct("channel").alias("channels"),
        F.countDistinct("period").alias("periods"),
        *[
            F.coalesce(F.sum(c), F.lit(0.0)).alias(c)
            for c in ("media_spend", "agency_fee", "all_in_cost", "online_nps_attributed")
        ],
        F.sort_array(F.collect_set("month")).alias("month_axis"),
        F.sort_array(F.collect_set("period")).alias("period_axis"),
    )
