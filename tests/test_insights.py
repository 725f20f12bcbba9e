"""Insight tables against plain-Python recomputations from the same inputs."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reachbook import jobs
from reachbook.config import RunConfig
from reachbook.plans.run import AttributionRun


@pytest.fixture(scope="module")
def run(spark, medium):
    r = AttributionRun(spark, medium, RunConfig())
    r.__dict__["attributed"] = r.attributed.cache()
    return r


@pytest.fixture(scope="module")
def rows(run):
    return run.attributed.collect()


def test_period_deltas(spark, medium, rows):
    per = defaultdict(lambda: [0.0, 0.0])
    starts = {}
    for r in rows:
        per[r.market, r.period][0] += r.online_nps_attributed
        per[r.market, r.period][1] += r.all_in_cost
        starts[r.market, r.period] = r.period_start
    by_start = {(m, starts[m, p]): v for (m, p), v in per.items()}
    got = {(r.market, r.period): r for r in jobs.period_deltas(spark, medium).collect()}
    assert set(got) == set(per)
    for (m, p), (np_, cost) in per.items():
        row = got[m, p]
        assert row.new_patients == pytest.approx(np_) and row.all_in_cost == pytest.approx(cost)
        cpnp = cost / np_ if np_ > 0 else None
        prev = by_start.get((m, starts[m, p] - dt.timedelta(days=7)))
        if prev is None or prev[0] <= 0:
            assert row.np_change is None
        else:
            assert row.np_change == pytest.approx((np_ - prev[0]) / prev[0])
        prev_cpnp = prev[1] / prev[0] if prev and prev[0] > 0 else None
        if prev_cpnp is None or cpnp is None or prev_cpnp <= 0:
            assert row.cpnp_change is None
        else:
            assert row.cpnp_change == pytest.approx((cpnp - prev_cpnp) / prev_cpnp)


def test_channel_mix_shares_sum_to_one(spark, medium):
    mix = jobs.channel_mix(spark, medium).collect()
    total = defaultdict(float)
    for r in mix:
        total[r.market] += r.lead_share or 0.0
    assert all(v == pytest.approx(1.0) for v in total.values())


def test_funnel_steps_and_rates(spark, medium, run):
    reporting = run.reporting.collect()
    sums = defaultdict(lambda: defaultdict(float))
    for r in reporting:
        s = sums[r.market, r.channel]
        for c in ("spend", "clicks", "leads", "sessions"):
            s[c] += getattr(r, c)
        s["new_patients"] += r.online_nps_attributed
    got = defaultdict(list)
    for r in jobs.funnel(spark, medium).collect():
        got[r.market, r.channel].append(r)
    assert set(got) == set(sums)
    for key, steps in got.items():
        steps.sort(key=lambda r: r.step_no)
        names = ["spend", "clicks", "leads", "new_patients"] if key[1] == "paid_search" else ["sessions", "leads", "new_patients"]
        assert [s.step for s in steps] == names
        prev = None
        for s in steps:
            assert s.value == pytest.approx(sums[key][s.step])
            if prev is None or prev <= 0:
                assert s.rate is None
            else:
                assert s.rate == pytest.approx(s.value / prev)
            prev = s.value


def test_kpi_grid_has_every_view(spark, medium):
    grid = jobs.kpi_grid(spark, medium).collect()
    assert len(grid) == 42
    assert {r.status for r in grid if r.market == "minnesota"} == {"tbd"}
    overview = [r for r in grid if r.scope == "overview"][0]
    assert overview.status == "ok" and overview.online_new_patients is not None
    for r in grid:
        if r.status != "ok":
            assert r.online_new_patients is None and r.total_leads is None


def test_cpl_vs_benchmark(spark, medium):
    for r in jobs.cpl_vs_benchmark(spark, medium).collect():
        if r.blended_cpl is None:
            assert r.difference is None and r.above is None
        else:
            assert r.difference == pytest.approx(round(r.blended_cpl - 66.02, 2))
            assert r.above == (r.blended_cpl > 66.02)


def test_referral_composition(spark, medium):
    raw = {tuple(r) for r in spark.read.parquet(f"{medium}/referral_counts.parquet").collect()}
    sums = defaultdict(float)
    selfs = ("online", "wom_friends_family", "direct_phone", "other_self_ref")
    for month, market, category, np_ in raw:
        market, category = market.strip().lower(), category.strip().lower()
        if category in selfs or category == "physician_referrals":
            sums[month, market, category] += np_ or 0.0
    got = {(r.month, r.market, r.category): r for r in jobs.referral_composition(spark, medium).collect()}
    assert set(got) == set(sums)
    for (month, market, category), value in sums.items():
        self_sum = sum(sums.get((month, market, c), 0.0) for c in selfs)
        phys = sums.get((month, market, "physician_referrals"), 0.0)
        row = got[month, market, category]
        assert row.new_patients == pytest.approx(value)
        if category in selfs and self_sum > 0:
            assert row.share_of_self_referrals == pytest.approx(value / self_sum)
        else:
            assert row.share_of_self_referrals is None
        if self_sum + phys > 0:
            assert row.self_referrals_pct_of_total == pytest.approx(self_sum / (self_sum + phys))
    checks = jobs.referral_share_check(spark, medium).collect()
    assert checks and all(r.passed for r in checks)


def test_attribute_direct_switches_whole_market_months(spark, medium, rows):
    direct = jobs.attribute_direct(spark, medium).collect()
    assert len(direct) == len(rows)
    methods = defaultdict(set)
    for r in direct:
        methods[r.month, r.market].add(r.attribution_method)
    assert all(len(m) == 1 for m in methods.values())
    assert any("direct_from_key_events" in m for m in methods.values())


def test_drilldown_series_adds_up_to_the_fact(spark, medium, run):
    daily = jobs.drilldown_series(spark, medium)
    weekly = daily.withColumn("ps", F.trunc("date", "week")).groupBy("ps", "market", "channel").agg(
        F.sum("sessions").alias("sessions"), F.sum("spend").alias("spend"), F.sum("leads").alias("leads")
    )
    fact = {(r.period_start, r.market, r.channel): r for r in run.fact.collect()}
    got = weekly.collect()
    assert len(got) == len(fact)
    for r in got:
        f = fact[r.ps, r.market, r.channel]
        assert r.sessions == f.sessions and r.spend == pytest.approx(f.spend) and r.leads == pytest.approx(f.leads)


def test_campaign_drilldown_totals(spark, medium, run):
    drill = jobs.campaign_drilldown(spark, medium)
    in_window = run.staged_ads.filter(F.col("date").between(*[F.lit(d) for d in run.window]))
    assert drill.count() == in_window.select("customer_id", "campaign_id").distinct().count()
    assert drill.agg(F.sum("spend")).first()[0] == pytest.approx(in_window.agg(F.sum("cost")).first()[0])
    assert drill.filter("new_patients is not null or cpnp is not null").count() == 0


def test_exceptions_kinds(spark, medium):
    rows = jobs.exceptions(spark, medium).collect()
    for r in rows:
        assert r.kind in {"cpnp_above_ceiling", "cpc_move", "np_drop"}
        if r.kind == "np_drop":
            assert r.value < -0.2 and r.period == "2026-W26"
        if r.kind == "cpc_move":
            assert abs(r.value) > 0.15


def test_campaign_np_attribution_sums_to_paid_share(spark, medium, run):
    got = jobs.campaign_np_attribution(spark, medium)
    per = got.groupBy("month", "market").agg(F.sum("estimated_new_patients").alias("np"))
    reports = {
        (r.month_label, r.market): r
        for r in run.outcomes.groupBy("month_label", "market")
        .agg(F.max_by(F.struct("new_patients_online", "paid_conversions", "total_leads"), "row_seq").alias("r"))
        .select("month_label", "market", "r.*")
        .collect()
    }
    checked = 0
    for r in per.collect():
        rep = reports.get((r.month, r.market))
        if r.np is not None and rep is not None and rep.total_leads > 0:
            assert r.np == pytest.approx(rep.new_patients_online * rep.paid_conversions / rep.total_leads)
            checked += 1
    assert checked > 0


def test_window_counts_match_staged_rows(spark, medium, run):
    row = jobs.filter_reporting_window(spark, medium).first()
    assert (row.window_start, row.window_end) == run.window
    web = run.staged_web.filter(F.col("date").between(F.lit(row.window_start), F.lit(row.window_end))).count()
    assert row.web_rows == web
    look = jobs.filter_lookback(spark, medium).first()
    assert look.window_start == dt.date(2026, 3, 21) and look.window_end == dt.date(2026, 6, 29)
