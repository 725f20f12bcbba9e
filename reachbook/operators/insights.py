"""Dashboard insight tables: deltas, heatmaps, drilldowns, funnel, mix, referrals, exceptions.

Period-over-period comparisons are equi-joins on a shifted period start
rather than ordered windows, so they need no single ordered partition and a
gap between periods simply finds no previous row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachbook.config import UNCLASSIFIED, RunConfig
from reachbook.functions.expressions import (
    classify_market,
    normalize_name,
    period_start,
    ratio,
    with_period_columns,
)
from reachbook.operators.windows import in_window

SELF_REFERRAL_CATEGORIES = ("online", "wom_friends_family", "direct_phone", "other_self_ref")
PHYSICIAN_CATEGORY = "physician_referrals"


def previous_start(start: Column, cadence: str) -> Column:
    return F.date_sub(start, 7) if cadence == "weekly" else F.add_months(start, -1)


def change(current: Column, previous: Column) -> Column:
    """Relative change, null without a positive previous value."""
    return F.when(previous > 0, (current - previous) / previous)


def period_deltas(attributed: DataFrame, cfg: RunConfig) -> DataFrame:
    """Change in modelled new patients and cost per new patient from the previous period."""
    per = attributed.groupBy("market", "period", "period_start").agg(
        F.sum("online_nps_attributed").alias("new_patients"), F.sum("all_in_cost").alias("all_in_cost")
    ).withColumn("cpnp", ratio("all_in_cost", "new_patients"))
    prev = per.select(
        "market",
        F.col("period_start").alias("_prev_start"),
        F.col("new_patients").alias("_prev_np"),
        F.col("cpnp").alias("_prev_cpnp"),
    )
    joined = per.withColumn("_prev_start", previous_start(F.col("period_start"), cfg.cadence)).join(
        prev, ["market", "_prev_start"], "left"
    )
    return joined.select(
        "market",
        "period",
        "period_start",
        "new_patients",
        "all_in_cost",
        "cpnp",
        change(F.col("new_patients"), F.col("_prev_np")).alias("np_change"),
        change(F.col("cpnp"), F.col("_prev_cpnp")).alias("cpnp_change"),
    )


def campaign_type(name: Column) -> Column:
    """non_brand, brand or other; a negated brand is checked first."""
    lowered = F.lower(name)
    negated = lowered.contains("non-brand") | lowered.contains("nonbrand") | lowered.contains("non brand")
    return (
        F.when(negated, F.lit("non_brand"))
        .when(lowered.contains("brand"), F.lit("brand"))
        .otherwise(F.lit("other"))
    )


def cpc_heatmap(staged_ads: DataFrame, cfg: RunConfig, window: tuple[dt.date, dt.date]) -> DataFrame:
    """Cost per click per market, campaign type and period, with the change from the previous period."""
    rows = in_window(staged_ads, window).withColumns(
        {"market": classify_market("campaign_name", cfg.markets, cfg.whole_word_markets), "campaign_type": campaign_type(F.col("campaign_name"))}
    ).filter(F.col("market") != F.lit(UNCLASSIFIED))
    rows = with_period_columns(rows, cfg.cadence)
    per = rows.groupBy("market", "campaign_type", "period", "period_start").agg(
        F.sum("cost").alias("cost"), F.sum("clicks").alias("clicks")
    ).withColumn("cpc", ratio("cost", "clicks"))
    prev = per.select(
        "market", "campaign_type", F.col("period_start").alias("_prev_start"), F.col("cpc").alias("_prev_cpc")
    )
    joined = per.withColumn("_prev_start", previous_start(F.col("period_start"), cfg.cadence)).join(
        prev, ["market", "campaign_type", "_prev_start"], "left"
    )
    wow = F.when(F.col("_prev_cpc") != 0, (F.col("cpc") - F.col("_prev_cpc")) / F.col("_prev_cpc"))
    direction = F.when(wow > 0, F.lit("up")).when(wow < 0, F.lit("down")).when(wow == 0, F.lit("flat"))
    return joined.select(
        "market", "campaign_type", "period", "cost", "clicks", "cpc", wow.alias("wow_change"), direction.alias("direction")
    )


def campaign_drilldown(staged_ads: DataFrame, cfg: RunConfig, window: tuple[dt.date, dt.date]) -> DataFrame:
    """Spend, clicks, cost per click and ad leads per campaign in the window."""
    per = in_window(staged_ads, window).groupBy("customer_id", "campaign_id").agg(
        F.max_by("campaign_name", "date").alias("campaign_name"),
        F.sum("cost").alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("leads"),
    )
    return per.select(
        "customer_id",
        "campaign_id",
        "campaign_name",
        classify_market("campaign_name", cfg.markets, cfg.whole_word_markets).alias("market"),
        "spend",
        "clicks",
        ratio("spend", "clicks").alias("cpc"),
        "leads",
        F.lit(None).cast("double").alias("new_patients"),
        F.lit(None).cast("double").alias("cpnp"),
    )


def funnel(reporting: DataFrame) -> DataFrame:
    """Funnel steps per market and channel; paid search starts from spend, others from sessions."""
    sums = reporting.groupBy("market", "channel").agg(
        F.sum("spend").alias("spend"),
        F.sum("clicks").cast("double").alias("clicks"),
        F.sum("leads").alias("leads"),
        F.sum("sessions").cast("double").alias("sessions"),
        F.sum("online_nps_attributed").alias("new_patients"),
    )

    def step(no: int, name: str, prev: str | None):
        return F.struct(
            F.lit(no).alias("step_no"),
            F.lit(name).alias("step"),
            F.col(name).alias("value"),
            (F.col(prev) if prev else F.lit(None).cast("double")).alias("_prev"),
        )

    paid = F.array(step(1, "spend", None), step(2, "clicks", "spend"), step(3, "leads", "clicks"), step(4, "new_patients", "leads"))
    other = F.array(step(1, "sessions", None), step(2, "leads", "sessions"), step(3, "new_patients", "leads"))
    steps = F.when(F.col("channel") == "paid_search", paid).otherwise(other)
    return sums.select("market", "channel", F.inline(steps)).select(
        "market",
        "channel",
        F.col("step_no").cast("int").alias("step_no"),
        "step",
        "value",
        ratio("value", "_prev").alias("rate"),
    )


def channel_mix(reporting: DataFrame) -> DataFrame:
    """Each channel's share of its market's leads and modelled new patients."""
    per = reporting.groupBy("market", "channel").agg(
        F.sum("leads").alias("leads"), F.sum("online_nps_attributed").alias("new_patients")
    )
    by_market = Window.partitionBy("market")
    return per.select(
        "market",
        "channel",
        "leads",
        "new_patients",
        ratio("leads", F.sum("leads").over(by_market)).alias("lead_share"),
        ratio("new_patients", F.sum("new_patients").over(by_market)).alias("np_share"),
    )


def referral_composition(referrals: DataFrame) -> DataFrame:
    """Self-referral shares per month, market and category, with online and self-referral ratios."""
    clean = referrals.dropDuplicates().select(
        "month",
        normalize_name("market").alias("market"),
        normalize_name("category").alias("category"),
        F.coalesce(F.col("new_patients"), F.lit(0.0)).alias("new_patients"),
    )
    known = clean.filter(F.col("category").isin(*SELF_REFERRAL_CATEGORIES, PHYSICIAN_CATEGORY))
    per = known.groupBy("month", "market", "category").agg(F.sum("new_patients").alias("new_patients"))
    mm = Window.partitionBy("month", "market")
    is_self = F.col("category").isin(*SELF_REFERRAL_CATEGORIES)
    self_sum = F.sum(F.when(is_self, F.col("new_patients")).otherwise(0.0)).over(mm)
    online = F.sum(F.when(F.col("category") == "online", F.col("new_patients")).otherwise(0.0)).over(mm)
    physician = F.sum(F.when(F.col("category") == PHYSICIAN_CATEGORY, F.col("new_patients")).otherwise(0.0)).over(mm)
    with_sums = per.withColumns({"_self": self_sum, "_online": online, "_phys": physician})
    return with_sums.select(
        "month",
        "market",
        "category",
        "new_patients",
        F.when(is_self, ratio("new_patients", "_self")).alias("share_of_self_referrals"),
        ratio("_online", "_self").alias("online_pct_of_self_referrals"),
        ratio("_self", F.col("_self") + F.col("_phys")).alias("self_referrals_pct_of_total"),
    )


def referral_share_check(composition: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per month and market with self-referrals, whether the category shares sum to one."""
    is_self = F.col("category").isin(*SELF_REFERRAL_CATEGORIES)
    per = composition.groupBy("month", "market").agg(
        F.sum(F.when(is_self, F.col("new_patients")).otherwise(0.0)).alias("_self"),
        F.sum("share_of_self_referrals").alias("share_sum"),
    )
    return per.filter(F.col("_self") > 0).select(
        "month",
        "market",
        "share_sum",
        (F.abs(F.col("share_sum") - 1.0) <= tolerance).alias("passed"),
        F.lit("warning").alias("severity"),
    )


def exceptions(
    by_market: DataFrame,
    deltas: DataFrame,
    staged_ads: DataFrame,
    cfg: RunConfig,
    window: tuple[dt.date, dt.date],
) -> DataFrame:
    """What is off this run: high cost per patient, large campaign CPC moves, falling new patients."""
    last_start = _start_of(window[1], cfg.cadence)
    prev_start = _shift_back(last_start, cfg.cadence)
    last_label = _label(last_start, cfg.cadence)

    cpnp = by_market.filter(F.col("cost_per_online_new_patient") > cfg.cpnp_ceiling).select(
        F.lit("cpnp_above_ceiling").alias("kind"),
        F.col("market").alias("subject"),
        F.col("month").alias("period"),
        F.col("cost_per_online_new_patient").alias("value"),
        F.lit(cfg.cpnp_ceiling).alias("threshold"),
    )

    ads = staged_ads.filter(F.col("date").between(F.lit(prev_start), F.lit(window[1])))
    ads = ads.withColumn("_start", period_start("date", cfg.cadence)).filter(
        F.col("_start").isin(F.lit(prev_start), F.lit(last_start))
    )
    per = ads.groupBy("customer_id", "campaign_id").agg(
        F.sum(F.when(F.col("_start") == F.lit(last_start), F.col("cost"))).alias("_cost_l"),
        F.sum(F.when(F.col("_start") == F.lit(last_start), F.col("clicks"))).alias("_clicks_l"),
        F.sum(F.when(F.col("_start") == F.lit(prev_start), F.col("cost"))).alias("_cost_p"),
        F.sum(F.when(F.col("_start") == F.lit(prev_start), F.col("clicks"))).alias("_clicks_p"),
    )
    cpc_l = ratio("_cost_l", "_clicks_l")
    cpc_p = ratio("_cost_p", "_clicks_p")
    move = F.when(cpc_p != 0, (cpc_l - cpc_p) / cpc_p)
    cpc = (
        per.withColumn("value", move)
        .filter(F.col("value").isNotNull() & (F.abs(F.col("value")) > cfg.cpc_band))
        .select(
            F.lit("cpc_move").alias("kind"),
            F.concat_ws("|", F.col("customer_id").cast("string"), F.col("campaign_id").cast("string")).alias("subject"),
            F.lit(last_label).alias("period"),
            "value",
            F.lit(cfg.cpc_band).alias("threshold"),
        )
    )

    drops = deltas.filter((F.col("period") == F.lit(last_label)) & (F.col("np_change") < cfg.np_drop)).select(
        F.lit("np_drop").alias("kind"),
        F.col("market").alias("subject"),
        "period",
        F.col("np_change").alias("value"),
        F.lit(cfg.np_drop).alias("threshold"),
    )
    return cpnp.unionByName(cpc).unionByName(drops)


def _start_of(day: dt.date, cadence: str) -> dt.date:
    if cadence == "weekly":
        return day - dt.timedelta(days=day.weekday())
    return day.replace(day=1)


def _shift_back(start: dt.date, cadence: str) -> dt.date:
    if cadence == "weekly":
        return start - dt.timedelta(days=7)
    return (start - dt.timedelta(days=1)).replace(day=1)


def _label(start: dt.date, cadence: str) -> str:
    if cadence == "weekly":
        year, week, _ = start.isocalendar()
        return f"{year}-W{week:02d}"
    return start.strftime("%Y-%m")


def campaign_np_attribution(staged_ads: DataFrame, outcomes: DataFrame, matched: DataFrame, cfg: RunConfig) -> DataFrame:
    """New patients per ad campaign and month of intake, from the leads that brought them.

    ``matched`` are patients with the campaign of their lead (see ``leads.match_leads_to_patients``), and
    ``new_patients`` counts them, so campaigns add up to all patients that an ad brought, also where a campaign
    had no spend in that month. Markets that don't record contact details have no such patients; for them
    ``estimated_new_patients`` splits the market's reported new patients by the paid share of its reported leads, then by
    each campaign's share of the market's ad conversions. It is null without a report or conversions.
    """
    keys = ["month", "customer_id", "campaign_id"]
    spent = staged_ads.groupBy(F.date_format("date", "yyyy-MM").alias("month"), "customer_id", "campaign_id").agg(
        F.max_by("campaign_name", "date").alias("campaign_name"),
        F.sum("cost").alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("ad_leads"),
    ).withColumn("market", classify_market("campaign_name", cfg.markets, cfg.whole_word_markets))
    brought = (
        matched.where("customer_id is not null and campaign_id is not null")
        .groupBy(F.date_format("intake_date", "yyyy-MM").alias("month"), "customer_id", "campaign_id")
        .agg(F.count(F.lit(1)).alias("new_patients"))
    )
    reported = outcomes.groupBy(F.col("month_label").alias("month"), "market").agg(
        F.max_by(F.struct("new_patients_online", "paid_conversions", "total_leads"), "row_seq").alias("r")
    )
    conversions = spent.groupBy("month", "market").agg(F.sum("ad_leads").alias("_all"))
    paid = F.col("r.new_patients_online") * ratio(F.col("r.paid_conversions"), F.col("r.total_leads"))
    estimates = conversions.join(reported, ["month", "market"]).select("month", "market", ratio(paid, F.col("_all")).alias("_each"))
    return (
        spent.join(estimates, ["month", "market"], "left").join(brought, keys, "full")
        .select(
            *keys,
            "campaign_name",
            "market",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("spend", "clicks", "ad_leads", "new_patients")],
            (F.col("ad_leads") * F.col("_each")).alias("estimated_new_patients"),
        )
        .withColumn("cpnp", ratio("spend", "new_patients"))
    )


def explain_cpnp_change(attributed: DataFrame, staged_ads: DataFrame, cfg: RunConfig, window: tuple[dt.date, dt.date]) -> DataFrame:
    """The change in cost per new patient from the period before, split into effects that add up to it.

    Per market: what its campaigns' clicks cost more or less, how many clicks there were, which campaigns they came
    from, the agency fee, and the number of new patients.
    """
    names = {"n": "online_nps_attributed", "s": "media_spend", "f": "agency_fee", "k": "clicks"}
    sums = attributed.groupBy("market", "period", "period_start").agg(*[F.sum(c).alias(n) for n, c in names.items()])
    ads = with_period_columns(in_window(staged_ads, window), cfg.cadence).groupBy(
        classify_market("campaign_name", cfg.markets, cfg.whole_word_markets).alias("market"), "period_start", "customer_id", "campaign_id"
    ).agg(F.sum("cost").alias("cost"), F.sum("clicks").alias("clicks")).where("clicks > 0")

    def before(rows: DataFrame) -> DataFrame:
        """``rows`` with the same row of the previous period, whose columns end in 0."""
        keys = [c for c in ("market", "customer_id", "campaign_id") if c in rows.columns]
        earlier = rows.select(*keys, F.col("period_start").alias("_start0"), *[F.col(c).alias(f"{c}0") for c in rows.columns if c not in (*keys, "period", "period_start")])
        return rows.withColumn("_start0", previous_start(F.col("period_start"), cfg.cadence)).join(earlier, [*keys, "_start0"])

    price = before(ads).groupBy("market", "period_start").agg(
        F.sum(F.col("cost") - F.col("clicks") * F.col("cost0") / F.col("clicks0")).alias("_price")
    )
    c = F.col
    effects = {
        "price_effect": F.coalesce("_price", F.lit(0.0)) / c("n"),
        "volume_effect": F.when(c("k0") == 0, 0.0).otherwise(F.try_divide((c("k") - c("k0")) * c("s0"), c("k0")) / c("n")),
        "mix_effect": (c("s") - c("s0")) / c("n") - c("price_effect") - c("volume_effect"),
        "fee_effect": (c("f") - c("f0")) / c("n"),
        "patient_effect": (c("s0") + c("f0")) * (1 / c("n") - 1 / c("n0")),
    }
    found = before(sums).where("n > 0 and n0 > 0").join(price, ["market", "period_start"], "left")
    for name, value in effects.items():
        found = found.withColumn(name, value)
    cpnp, cpnp0 = (c("s") + c("f")) / c("n"), (c("s0") + c("f0")) / c("n0")
    rounded = {"cpnp": cpnp, "cpnp_change": cpnp - cpnp0, **{name: c(name) for name in effects}}
    return found.select("market", "period", *[F.round(v, 4).alias(name) for name, v in rounded.items()])


def metric_outliers(web_days: DataFrame, ad_days: DataFrame, weeks: int = 13, threshold: float = 8.0) -> DataFrame:
    """Days on which a market and channel's sessions, leads or spend break from their level on that weekday.

    The level is the median of the same weekday in the ``weeks`` before, and the score the distance from it in median
    distances (of at least 1). Days without rows count as zero, so a channel that falls silent is found. Takes daily sums
    per date, market and channel; the series are as many as markets and channels.
    """

    def series(days: DataFrame, measures: dict[str, str]) -> DataFrame:
        last = days.agg(F.max("date").alias("_last"))
        every = (
            days.groupBy("market", "channel").agg(F.min("date").alias("_first")).crossJoin(F.broadcast(last))
            .select("market", "channel", F.explode(F.sequence("_first", "_last")).alias("date"))
        )
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("value")) for m, c in measures.items()])
        return every.join(days, ["market", "channel", "date"], "left").select("market", "channel", "date", F.inline(values))

    def median(values: Column) -> Column:
        ordered = F.sort_array(values)
        return (F.get(ordered, F.lit((weeks - 1) // 2)) + F.get(ordered, F.lit(weeks // 2))) / 2

    weekday = Window.partitionBy("market", "channel", "measure", F.dayofweek("date")).orderBy("date").rowsBetween(-weeks, -1)
    rows = series(web_days, {"sessions": "sessions", "leads": "leads"}).union(series(ad_days, {"spend": "spend"}))
    judged = (
        rows.withColumn("_before", F.collect_list("value").over(weekday)).where(F.size("_before") == weeks)
        .withColumn("expected", median(F.col("_before")))
        .withColumn("_spread", median(F.transform("_before", lambda v: F.abs(v - F.col("expected")))))
        .withColumn("score", (F.col("value") - F.col("expected")) / F.greatest("_spread", F.lit(1.0)))
    )
    return judged.where(F.abs("score") > threshold).select("date", "market", "channel", "measure", "value", "expected", "score")
