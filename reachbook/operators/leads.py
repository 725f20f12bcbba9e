"""Leads against what became of them: matching to patients, and reconciling the counts of three sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachbook.config import AD_CHANNEL, UNCLASSIFIED, RunConfig
from reachbook.functions.expressions import classify_market, month_label, normalize_name, strip_all, utc_day
from reachbook.operators import facts

#: Identifiers that leads and patients can share, the most telling first.
IDENTIFIERS = ("click_id", "email", "phone")


def identifiers() -> Column:
    """The usable identifiers of a row as (rank, value): unfit values are left out."""
    click = strip_all("click_id")
    email = normalize_name("email")
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phone = F.regexp_replace(digits, "^1(?=[0-9]{10}$)", "")
    usable = (
        F.when(click != "", click),
        F.when(email.contains("@"), email),
        F.when(phone.rlike("^[0-9]{10}$") & ~phone.rlike(r"^([0-9])\1{9}$"), phone),
    )
    ranked = [F.when(v.isNotNull(), F.struct(F.lit(i).alias("rank"), v.alias("value"))) for i, v in enumerate(usable)]
    return F.array_compact(F.array(*ranked))


def with_best_lead(leads: DataFrame, patients: DataFrame) -> DataFrame:
    """``patients`` with ``best`` (rank, lead): by identifier, then the latest, then the greatest id; null without one.

    A lead fits when it shares an identifier and was not created after the
    intake day (UTC). Leads are reduced to the best of each identifier and day
    before they meet patients, and the latest one up to each intake day is
    carried along the days. So an identifier that very many rows share costs
    a row for each day, not one for each pair.
    """
    lead = F.struct("created_at", "lead_id", "customer_id", "campaign_id", "click_id")
    offered = (
        leads.select(utc_day("created_at").alias("day"), lead.alias("lead"), F.inline(identifiers()))
        .groupBy("rank", "value", "day").agg(F.max("lead").alias("lead"))
    )
    asked = patients.select("patient_id", F.col("intake_date").alias("day"), F.inline(identifiers()))
    days = offered.unionByName(asked.select("rank", "value", "day").distinct(), allowMissingColumns=True)
    up_to_day = Window.partitionBy("rank", "value").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    known = (
        days.groupBy("rank", "value", "day").agg(F.max("lead").alias("lead"))
        .withColumn("lead", F.max("lead").over(up_to_day)).where(F.col("lead").isNotNull())
    )
    best = (
        asked.join(known, ["rank", "value", "day"])
        .groupBy(F.col("patient_id").alias("_patient")).agg(F.min_by(F.struct("rank", "lead"), "rank").alias("best"))
    )
    return patients.join(best, F.col("patient_id") == F.col("_patient"), "left").drop("_patient")


def match_leads_to_patients(leads: DataFrame, patients: DataFrame) -> DataFrame:
    """Every patient with the lead that brought them, as :func:`with_best_lead` finds it."""
    names = F.array(*[F.lit(n) for n in IDENTIFIERS])
    return with_best_lead(leads, patients).select(
        "patient_id",
        "intake_date",
        normalize_name("market").alias("market"),
        F.col("best.lead.lead_id").alias("lead_id"),
        F.col("best.lead.customer_id").alias("customer_id"),
        F.col("best.lead.campaign_id").alias("campaign_id"),
        F.get(names, F.col("best.rank")).alias("matched_by"),
        F.datediff("intake_date", utc_day("best.lead.created_at")).alias("days_to_intake"),
    )


def lead_reconciliation(
    staged_web: DataFrame, staged_ads: DataFrame, reports: DataFrame, properties: DataFrame, cfg: RunConfig
) -> DataFrame:
    """Leads per month, market and lead type as web analytics, the ad platform and the monthly reports count them.

    ``reports`` are the landed reports, whose missing numbers stay null. Every
    source is summed to month and market first; only those few rows are joined.
    """
    keys = ["month", "market"]
    month = F.date_format("date", "yyyy-MM").alias("month")
    types = {"total": "total_leads", "paid_search": "paid_conversions", "organic": "organic_conversions"}

    def of_channel(channel: str) -> Column:
        return F.col("conversions") if channel == "total" else F.when(F.col("channel") == channel, F.col("conversions")).otherwise(0.0)

    web = (
        facts.web_with_market(staged_web, properties, cfg).where(F.col("market") != UNCLASSIFIED)
        .groupBy(month, "market").agg(*[F.sum(of_channel(t)).alias(f"web_{t}") for t in types])
    )
    ads = (
        facts.ads_with_market(staged_ads, cfg).where(F.col("market") != UNCLASSIFIED)
        .groupBy(month, "market").agg(F.sum("conversions").alias("ads"))
    )
    reported = reports.groupBy(month_label("year", "month").alias("month"), normalize_name("market").alias("market")).agg(
        F.max_by(F.struct(*types.values()), "row_seq").alias("reported")
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("lead_type"),
                F.col(f"web_{name}").alias("web_leads"),
                (F.col("ads") if name == AD_CHANNEL else F.lit(None).cast("double")).alias("ad_leads"),
                F.col(f"reported.{column}").cast("double").alias("reported_leads"),
            )
            for name, column in types.items()
        ]
    )
    counted = web.join(ads, keys, "full").join(reported, keys, "full").select(*keys, F.inline(rows))
    return counted.withColumns(
        {
            "web_gap": F.col("web_leads") - F.col("reported_leads"),
            "ad_gap": F.col("ad_leads") - F.col("reported_leads"),
        }
    )


def self_report_check(leads: DataFrame, patients: DataFrame) -> DataFrame:
    """Patients per month, market and self-reported source, by what their leads say.

    ``evidence`` is ``ad`` or ``other_lead`` for patients with a lead, ``untracked`` for those without any usable
    identifier, else ``none``; shares are of the patients that are not untracked.
    """
    lead = F.col("best.lead")
    evidence = (
        F.when(lead["campaign_id"].isNotNull(), "ad").when(lead.isNotNull(), "other_lead")
        .when(F.size(identifiers()) == 0, "untracked").otherwise("none")
    )
    reported = normalize_name("referral_source")
    group = ["month", "market", "referral_source"]
    counted = (
        with_best_lead(leads, patients)
        .select(
            F.date_format("intake_date", "yyyy-MM").alias("month"),
            normalize_name("market").alias("market"),
            F.when(reported != "", reported).otherwise("unknown").alias("referral_source"),
            evidence.alias("evidence"),
        )
        .groupBy(*group, "evidence").agg(F.count(F.lit(1)).alias("patients"))
    )
    # At most four rows for each group.
    tracked = F.when(F.col("evidence") != "untracked", F.col("patients"))
    return counted.withColumn("share", tracked / F.sum(tracked).over(Window.partitionBy(*group)))


def campaign_market_audit(staged_ads: DataFrame, leads: DataFrame, patients: DataFrame, cfg: RunConfig) -> DataFrame:
    """Each campaign's market by name beside the market that most of its matched patients came in."""
    campaign = ["customer_id", "campaign_id"]
    campaigns = staged_ads.groupBy(*campaign).agg(
        F.max_by("campaign_name", "date").alias("campaign_name"), F.sum("cost").alias("spend"), F.sum("conversions").alias("leads")
    )
    by_market = match_leads_to_patients(leads, patients).groupBy(*campaign, "market").agg(F.count(F.lit(1)).alias("n"))
    most = F.min_by(F.struct("market", "n"), F.struct(-F.col("n"), "market"))
    came = by_market.groupBy(*campaign).agg(F.sum("n").alias("patients"), most.alias("most"))
    named = classify_market("campaign_name", cfg.markets, cfg.whole_word_markets)
    verdict = (
        F.when(F.col("most").isNull(), "unknown").when(F.col("most.market") == named, "agrees")
        .when(named == UNCLASSIFIED, "unnamed").otherwise("differs")
    )
    return campaigns.join(came, campaign, "left").select(
        *campaign,
        "campaign_name",
        named.alias("named_market"),
        F.col("most.market").alias("patient_market"),
        F.coalesce("patients", F.lit(0)).alias("patients"),
        (F.col("most.n") / F.col("patients")).alias("patient_market_share"),
        "spend",
        "leads",
        verdict.alias("verdict"),
    )
