"""Ready-made jobs over a folder of landed tables.

Every function takes a ``SparkSession`` and the folder holding the landed
tables (``web_traffic.parquet``, ``ad_performance.parquet`` and so on) and
returns a DataFrame with the default run parameters (as of 2026-06-29, weekly
cadence, 13 periods). For other parameters use the operators directly, or
build an :class:`~reachbook.plans.run.AttributionRun` with a ``RunConfig``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachbook.config import RunConfig
from reachbook.functions.expressions import classify_market as market_of
from reachbook.functions.expressions import is_branded
from reachbook.functions.expressions import map_channel as channel_of
from reachbook.functions.expressions import with_period_columns
from reachbook.operators import allocate, facts, insights, kpis, leads, market_spelling, people, quality, trends
from reachbook.operators.windows import lookback_window, reporting_window, window_counts
from reachbook.plans import pull_store
from reachbook.plans.attribution_run import ingestion_checks
from reachbook.plans.run import AttributionRun
from reachbook.plans.storage import ensure_checkpoint_dir, folder_for, shared_root
from reachbook.sources import staging
from reachbook.sources.tables import Tables, read_in_small_tasks

DEFAULT = RunConfig()


def _run(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> AttributionRun:
    return AttributionRun(spark, root, cfg)


# Staging and sources


def staged_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the staged form of landed table ``name`` is written; its quarantine has ``_quarantine`` behind that."""
    return f"{shared_root(spark)}/staged/{folder_for(root)}/{name}"


def stage_web_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Bring the staged web table and its quarantine up to date: latest pull per property and date, repeats once."""
    store = pull_store.web_store(spark, f"{shared_root(spark)}/staged/{folder_for(root)}", DEFAULT)
    batches = store.refresh(read_in_small_tasks(spark, root, "web_traffic"))
    return pull_store.staged_web(store.read("rows", batches), len(batches))


def stage_ad_performance(spark: SparkSession, root: str) -> DataFrame:
    """Bring the staged ad table and its quarantine up to date: latest pull, removed campaigns dropped, cost in dollars."""
    store = pull_store.ad_store(spark, f"{shared_root(spark)}/staged/{folder_for(root)}")
    return pull_store.staged_ads(store.read("rows", store.refresh(read_in_small_tasks(spark, root, "ad_performance"))))


def flatten_web_report(spark: SparkSession, root: str) -> DataFrame:
    """Web report payloads flattened to one row per report row; payloads that are not JSON are written to quarantine."""
    report = staging.flatten_web_report(Tables(spark, root).web_payloads)
    staging.refresh_staged_table(report.quarantine, f"{staged_path(spark, root, 'web_payloads')}_quarantine")
    return report.rows


def conform_web_export(spark: SparkSession, root: str) -> DataFrame:
    """Web exports renamed to the staged web schema with lenient numbers."""
    return staging.conform_web_export(Tables(spark, root).web_exports)


def load_outcome_reports(spark: SparkSession, root: str) -> DataFrame:
    """Monthly outcome reports with normalized markets, ordered by landing."""
    return staging.load_outcome_reports(Tables(spark, root).outcome_reports).orderBy("row_seq")


def union_web_sources(spark: SparkSession, root: str) -> DataFrame:
    """All three landed web paths stacked into one table, tagged by path."""
    t = Tables(spark, root)
    return staging.union_web_sources(
        staging.stage_web_traffic(t.web_traffic).rows,
        staging.flatten_web_report(t.web_payloads).rows,
        staging.conform_web_export(t.web_exports),
    )


def union_ad_accounts(spark: SparkSession, root: str, pattern: str = "") -> DataFrame:
    """Staged ad rows of the accounts whose name matches ``pattern``."""
    return staging.union_ad_accounts(staging.stage_ad_performance(Tables(spark, root).ad_performance).rows, pattern)


# Classification and windows


def classify_market(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Market of every distinct web city and ad campaign name, with row counts."""
    t = Tables(spark, root)
    values = t.web_traffic.select(F.lit("web").alias("kind"), F.col("city").alias("value")).unionByName(
        t.ad_performance.select(F.lit("ads").alias("kind"), F.col("campaign.name").alias("value"))
    )
    return (
        values.groupBy("kind", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("kind", "value", market_of("value", cfg.markets, cfg.whole_word_markets).alias("market"), "row_count")
    )


def flag_branded(spark: SparkSession, root: str) -> DataFrame:
    """Branded flag of every distinct ad campaign name, with row counts."""
    names = Tables(spark, root).ad_performance.select(F.col("campaign.name").alias("campaign_name"))
    return (
        names.groupBy("campaign_name")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("campaign_name", is_branded("campaign_name").alias("is_branded"), "row_count")
    )


def map_channel(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Reporting channel of every distinct web channel group, with row counts."""
    return (
        Tables(spark, root)
        .web_traffic.groupBy("channel_group")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("channel_group", channel_of("channel_group", cfg.channels).alias("channel"), "row_count")
    )


def bucket_period(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Period, period start and month of every valid staged activity date."""
    run = _run(spark, root, cfg)
    dates = run.web_rows("date").unionByName(run.staged_ads.select("date")).distinct()
    return with_period_columns(dates, cfg.cadence).select("date", "period", "period_start", "month")


def filter_reporting_window(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The reporting window before the run date and the staged rows inside it."""
    run = _run(spark, root, cfg)
    return window_counts(
        spark,
        run.staged_web,
        run.staged_ads,
        reporting_window(cfg.as_of, cfg.cadence, cfg.periods),
        cadence=cfg.cadence,
        as_of=cfg.as_of,
    )


def filter_lookback(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The extraction lookback window ending on the run date and the staged rows inside it."""
    run = _run(spark, root, cfg)
    return window_counts(
        spark, run.staged_web, run.staged_ads, lookback_window(cfg.as_of, cfg.lookback_days), as_of=cfg.as_of
    )


# Fact, costs and attribution


def aggregate_web(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Web sessions and leads per period, market and channel in the reporting window."""
    return _run(spark, root, cfg).web_agg


def aggregate_ads(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Ad spend, clicks and impressions per period, market and channel in the reporting window."""
    return _run(spark, root, cfg).ads_agg


def build_fact(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The blended fact, one row per period, market and channel, sorted by that key."""
    return facts.order_fact(_run(spark, root, cfg).fact)


def allocate_fee(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The fact with media spend, agency fee and all-in cost."""
    return _run(spark, root, cfg).costed


def online_lead_share(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each costed row's share of online leads in its period and market."""
    shared = allocate.with_online_lead_share(_run(spark, root, cfg).costed, cfg)
    return shared.select("period", "market", "channel", "leads", "online_lead_share")


def attach_outcomes(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Reported new patients for each month and market of the fact."""
    run = _run(spark, root, cfg)
    return allocate.attach_outcomes(run.fact, run.outcomes)


def attribute_outcomes(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The attributed fact: costs plus new patients spread by online leads."""
    return _run(spark, root, cfg).attributed


def attribute_direct(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Measured new patients where a market-month has them, proportional ones elsewhere."""
    run = _run(spark, root, cfg)
    return allocate.attribute_direct(run.attributed, run.tables.direct_outcomes)


# Reporting month, KPIs and trends


def select_reporting_month(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The month reported on and its number of distinct periods."""
    return kpis.reporting_month(_run(spark, root, cfg).attributed, cfg.min_periods)


def prefer_reported_totals(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Reported or modelled new patients and leads per month and market, and per month."""
    run = _run(spark, root, cfg)
    return kpis.prefer_reported_totals(run.attributed, run.outcomes)


def kpi_overview(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The headline KPI row of the reporting month."""
    return _run(spark, root, cfg).overview


def kpi_by_market(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """KPIs per market of the reporting month."""
    return _run(spark, root, cfg).by_market


def kpi_by_channel(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """KPIs per channel of the reporting month, from modelled new patients."""
    return _run(spark, root, cfg).by_channel


def kpi_by_market_channel(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """KPIs per observed market and channel of the reporting month."""
    return _run(spark, root, cfg).by_market_channel


def kpi_grid(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """One KPI row per configured dashboard view."""
    run = _run(spark, root, cfg)
    return kpis.kpi_grid(spark, run.overview, run.by_market, run.by_channel, run.by_market_channel, cfg)


def kpi_trend_by_market(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """KPIs per period and market, with all channels together and per channel."""
    return kpis.kpi_trend_by_market(_run(spark, root, cfg).attributed, cfg)


def cpl_vs_benchmark(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Blended cost per lead against the benchmark, overall and per market."""
    run = _run(spark, root, cfg)
    return kpis.cpl_vs_benchmark(run.overview, run.by_market, cfg)


def fact_profile(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Size, dimensions, totals and axes of the attributed fact."""
    return kpis.fact_profile(_run(spark, root, cfg).attributed)


def trend_monthly(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Reported new patients and ROI per month of the fact."""
    return _run(spark, root, cfg).trend_monthly


def trend_market_month(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Reported new patients per market and month, latest correction winning."""
    return trends.trend_market_month(_run(spark, root, cfg).outcomes)


def trend_channel_month(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Modelled new patients per channel and month."""
    return trends.trend_channel_month(_run(spark, root, cfg).attributed)


def trend_weekly(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Media spend and whole leads per period."""
    return trends.trend_weekly(_run(spark, root, cfg).attributed)


def roi_swing_check(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Months whose ROI moved more than the swing limit from the month before."""
    return trends.roi_swing_check(_run(spark, root, cfg).trend_monthly, cfg)


# Data-quality checks


def _web_split(run: AttributionRun, *columns: str):
    return quality.split_web_by_pinning(run.web_rows("property_id", *columns), run.properties)


def date_gaps(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Days missing from each property's staged series between its first and last date."""
    return quality.date_gaps(_run(spark, root, cfg).staged_web)


def market_match_rate(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """How many staged campaign-days yield a market from their campaign name."""
    return quality.market_match_rate(_run(spark, root, cfg).staged_ads, cfg)


def market_allowlist(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Reported outcome markets that are not configured, with their row counts."""
    return quality.market_allowlist(_run(spark, root, cfg).outcomes, cfg)


def no_rows_dropped(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Rows lost by market classification across the staged sources."""
    run = _run(spark, root, cfg)
    classified = [
        facts.web_with_market(run.web_rows("property_id", "city", "channel_group"), run.properties, cfg),
        facts.ads_with_market(run.staged_ads, cfg),
        run.outcomes,
    ]
    return quality.classification_drop(spark, classified, cfg.drop_tolerance)


def no_row_multiplication(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Whether costing the fact multiplied its rows."""
    run = AttributionRun.from_sums(spark, root, cfg)
    return quality.no_row_multiplication(spark, run.fact, run.costed, cfg.multiplication_factor)


def shares_sum_to_one(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Whether online lead shares sum to one in every period and market."""
    shares = allocate.with_online_lead_share(_run(spark, root, cfg).costed, cfg)
    return quality.shares_sum_to_one(shares, cfg.share_tolerance)


def output_checks(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Headline KPI checks: positive cost per new patient, new patients within leads."""
    return quality.output_checks(_run(spark, root, cfg).overview)


def unclassified_rate(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Share of staged web and ad rows that get no market."""
    run = AttributionRun.from_sums(spark, root, cfg)
    main, _ = quality.split_web_by_pinning(run.web_days, run.properties)
    return quality.unclassified_rate(main, run.staged_ads, cfg)


def unclassified_values(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The 20 most frequent unmatched cities and campaign names."""
    run = _run(spark, root, cfg)
    main, _ = _web_split(run, "city", "sessions")
    return quality.unclassified_values(main, run.staged_ads, cfg)


def suggest_markets(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Every unmatched city and campaign name with the market whose token it seems to misspell."""
    run = _run(spark, root, cfg)
    return market_spelling.suggest_markets(_web_split(run, "city")[0], run.staged_ads, cfg)


def unclassified_trend(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Weekly share of web and ad rows that get no market, with its change from the week before."""
    run = AttributionRun.from_sums(spark, root, cfg)
    main, _ = quality.split_web_by_pinning(run.web_days, run.properties)
    return quality.unclassified_trend(main, run.staged_ads, cfg)


def whole_word_market_impact(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """What would change market if market tokens matched whole words only."""
    run = _run(spark, root, cfg)
    return quality.whole_word_market_impact(_web_split(run, "city", "sessions", "conversions")[0], run.staged_ads, cfg)


def flag_anomalies(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Fact rows that spend without leads or have many sessions without leads."""
    return quality.flag_anomalies(_run(spark, root, cfg).fact)


def input_check_suite(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Every declared input check per source, with each source's first failure.

    Columns that the landed files lack are reported, and count as nulls in the other checks.
    """
    return ingestion_checks(AttributionRun.from_sums(spark, root, cfg))


def source_freshness_gate(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Freshness verdict per extraction source from its latest logged run."""
    as_of = dt.datetime.combine(cfg.as_of, dt.time(18, 0), tzinfo=dt.timezone.utc)
    return quality.source_freshness(Tables(spark, root).extract_runs, as_of, cfg.freshness_hours)


# Insights


def period_deltas(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Change in modelled new patients and cost per new patient from the previous period, per market."""
    return insights.period_deltas(_run(spark, root, cfg).attributed, cfg)


def cpc_heatmap(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Cost per click by market, brand or non-brand campaign type and period."""
    run = _run(spark, root, cfg)
    return insights.cpc_heatmap(run.staged_ads, cfg, run.window)


def campaign_drilldown(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Media results per ad campaign over the reporting window."""
    run = _run(spark, root, cfg)
    return insights.campaign_drilldown(run.staged_ads, cfg, run.window)


def drilldown_series(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Daily web and ad series per market and channel over the reporting window."""
    run = _run(spark, root, cfg)
    web = facts.aggregate_web(run.staged_web, run.properties, cfg, run.window, bucket="day")
    ads = facts.aggregate_ads(run.staged_ads, cfg, run.window, bucket="day")
    return facts.blend(web, ads, ("date", "market", "channel"))


def funnel(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Funnel steps per market and channel for the reporting month."""
    return insights.funnel(_run(spark, root, cfg).reporting)


def channel_mix(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each channel's share of its market's leads and new patients in the reporting month."""
    return insights.channel_mix(_run(spark, root, cfg).reporting)


def referral_composition(spark: SparkSession, root: str) -> DataFrame:
    """Self-referral composition of new patients per month and market."""
    return insights.referral_composition(Tables(spark, root).referral_counts)


def referral_share_check(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Whether self-referral category shares sum to one per month and market."""
    return insights.referral_share_check(referral_composition(spark, root), cfg.share_tolerance)


def exceptions(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """High cost per patient, large campaign CPC moves and falling new patients."""
    run = _run(spark, root, cfg)
    deltas = insights.period_deltas(run.attributed, cfg)
    return insights.exceptions(run.by_market, deltas, run.staged_ads, cfg, run.window)


def match_leads_to_patients(spark: SparkSession, root: str) -> DataFrame:
    """Every new patient with the lead that brought them, where one can be told."""
    t = Tables(spark, root)
    return leads.match_leads_to_patients(t.ad_leads, t.patient_intakes)


def lead_reconciliation(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Leads per month and market as web analytics, the ad platform and the monthly reports count them."""
    run = _run(spark, root, cfg)
    web = run.web_rows("property_id", "date", "channel_group", "city", "conversions")
    return leads.lead_reconciliation(web, run.staged_ads, run.tables.outcome_reports, run.properties, cfg)


def campaign_np_attribution(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """New patients and cost per new patient of each ad campaign and month, from matched leads, beside an estimate."""
    run = _run(spark, root, cfg)
    return insights.campaign_np_attribution(run.staged_ads, run.outcomes, match_leads_to_patients(spark, root), cfg)


def campaign_market_audit(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The market in each campaign's name against the one its patients came in."""
    t = Tables(spark, root)
    return leads.campaign_market_audit(_run(spark, root, cfg).staged_ads, t.ad_leads, t.patient_intakes, cfg)


def self_report_check(spark: SparkSession, root: str) -> DataFrame:
    """Patients by the referral source they report and by what their leads say."""
    t = Tables(spark, root)
    return leads.self_report_check(t.ad_leads, t.patient_intakes)


def resolve_people(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every lead and patient."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, root)
    return people.resolve_people(t.ad_leads, t.patient_intakes)


def share_patient_credit(spark: SparkSession, root: str) -> DataFrame:
    """New patients shared among all ad campaigns that brought them leads."""
    t = Tables(spark, root)
    return people.share_patient_credit(t.ad_leads, t.patient_intakes, resolve_people(spark, root))


def lead_conversion_curve(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Share of each month's leads that became patients within so many days, up to the run date."""
    t = Tables(spark, root)
    return people.lead_conversion_curve(t.ad_leads, t.patient_intakes, resolve_people(spark, root), cfg.as_of)


def explain_cpnp_change(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each market's weekly change in cost per new patient, split into its causes."""
    run = AttributionRun.from_sums(spark, root, cfg, reporting_window(cfg.as_of, cfg.cadence, cfg.periods))
    return insights.explain_cpnp_change(run.attributed, run.staged_ads, cfg, run.window)


def metric_outliers(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Days that break from the usual level of their weekday, over all staged dates."""
    run = AttributionRun.from_sums(spark, root, cfg)
    web = facts.aggregate_web_days(run.web_days, run.properties, cfg, None, bucket="day").checkpoint()
    ads = facts.aggregate_ads(run.staged_ads, cfg, None, bucket="day").checkpoint()
    return insights.metric_outliers(web, ads)
