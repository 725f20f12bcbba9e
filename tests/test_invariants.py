"""Laws the attribution must keep on the given tables."""

import pytest
from pyspark.sql import functions as F

from reachbook import jobs
from reachbook.config import RunConfig
from reachbook.plans.run import AttributionRun


@pytest.fixture(scope="module")
def run(spark, medium):
    return AttributionRun(spark, medium, RunConfig())


@pytest.fixture(scope="module")
def attributed(run):
    return run.attributed.cache()


def test_fee_sums_to_its_pool_per_period_and_channel(attributed, run):
    cfg = run.cfg
    pools = {r.channel: cfg.fee_per_period * r.share for r in cfg.fee_rules}
    sums = attributed.filter(F.col("channel").isin(*pools)).groupBy("period", "channel").agg(F.sum("agency_fee").alias("fee"))
    for row in sums.collect():
        assert row.fee == pytest.approx(pools[row.channel])
    others = attributed.filter(~F.col("channel").isin(*pools)).agg(F.sum("agency_fee")).first()[0]
    assert not others


def test_all_in_is_media_plus_fee(attributed):
    bad = attributed.filter(F.abs(F.col("all_in_cost") - F.col("media_spend") - F.col("agency_fee")) > 1e-9)
    assert bad.count() == 0


def test_attributed_sums_to_reported_where_online_leads_exist(attributed, run):
    lookup = {
        (r.month, r.market): r.np
        for r in run.outcomes.groupBy("month_label", "market")
        .agg(F.max_by("new_patients_online", "row_seq").alias("np"))
        .withColumnRenamed("month_label", "month")
        .collect()
    }
    online = F.when(F.col("channel") != "other", F.col("leads")).otherwise(0.0)
    sums = attributed.groupBy("month", "market").agg(F.sum("online_nps_attributed").alias("a"), F.sum(online).alias("ol"))
    checked = 0
    for row in sums.collect():
        if row.ol > 0 and (row.month, row.market) in lookup:
            assert row.a == pytest.approx(lookup[row.month, row.market])
            checked += 1
        else:
            assert row.a == 0
    assert checked > 0


def test_shares_sum_to_one_where_online_leads_exist(spark, medium):
    shares = jobs.online_lead_share(spark, medium)
    online = F.when(F.col("channel") != "other", F.col("leads")).otherwise(0.0)
    per = shares.groupBy("period", "market").agg(F.sum("online_lead_share").alias("s"), F.sum(online).alias("ol"))
    for row in per.collect():
        assert row.s == pytest.approx(1.0 if row.ol > 0 else 0.0)


def test_fact_measures_equal_their_aggregates(spark, medium):
    run = AttributionRun(spark, medium, RunConfig())
    fact = run.fact.agg(*[F.sum(c).alias(c) for c in ("sessions", "leads", "spend", "clicks")]).first()
    web = run.web_agg.agg(F.sum("sessions"), F.sum("leads")).first()
    ads = run.ads_agg.agg(F.sum("spend"), F.sum("clicks")).first()
    assert fact.sessions == web[0] and fact.leads == pytest.approx(web[1])
    assert fact.spend == pytest.approx(ads[0]) and fact.clicks == ads[1]
    assert run.fact.groupBy("period", "market", "channel").count().filter("count > 1").count() == 0


def test_results_do_not_depend_on_partitioning(spark, small):
    base = sorted(jobs.kpi_by_market(spark, small).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = sorted(jobs.kpi_by_market(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == again


def test_monthly_cadence_uses_month_periods_and_whole_fee(spark, small):
    cfg = RunConfig(cadence="monthly")
    run = AttributionRun(spark, small, cfg)
    rows = run.attributed.collect()
    assert rows and all(r.period == r.month and r.period_start.day == 1 for r in rows)
    fees = run.attributed.filter("channel = 'paid_search'").groupBy("period").agg(F.sum("agency_fee").alias("f")).collect()
    assert all(r.f == pytest.approx(22850 * 0.6) for r in fees)
    assert run.window[0].isoformat() == "2025-03-01" and run.window[1].isoformat() == "2026-05-31"


def test_unknown_cadence_is_an_error():
    with pytest.raises(ValueError):
        RunConfig(cadence="daily")
