"""Lead matching and reconciliation, market coverage, weekly KPI series and the KPI bundle, on worked examples."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reachbook import jobs
from reachbook.config import RunConfig
from reachbook.operators import leads, quality
from reachbook.plans.attribution_run import export_kpi_bundle
from reachbook.sources.tables import AD_LEADS, PATIENT_INTAKES

DAY = dt.date(2026, 3, 10)


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def test_best_lead_of_each_patient(spark):
    # Names, addresses and numbers are made up for the test.
    offered = [
        (1, at(1), "form", 7, 70, "abc", "A@x.org ", None),
        (2, at(9), "form", 7, 71, None, "a@X.org", "(212) 555-0100"),
        (3, at(9), "call", 7, None, None, None, "+1 212 555 0100"),
        (4, at(11), "form", 7, 72, "abc", "a@x.org", None),
        (5, at(2), "form", 7, 73, "", "none", "000-000-0000"),
    ]
    intakes = [
        (1, DAY, " Ohio ", None, " abc", "a@x.org", None),
        (2, DAY, "ohio", None, None, "a@x.org", None),
        (3, DAY, "ohio", None, "ABC", None, "2125550100"),
        (4, DAY, "ohio", None, "", "none", "0000000000"),
        (5, dt.date(2026, 3, 1), "ohio", None, None, None, "2125550100"),
    ]
    found = leads.match_leads_to_patients(
        spark.createDataFrame(offered, AD_LEADS).union(spark.createDataFrame(offered[:2], AD_LEADS)),
        spark.createDataFrame(intakes, PATIENT_INTAKES),
    )
    got = {r.patient_id: (r.market, r.lead_id, r.campaign_id, r.matched_by, r.days_to_intake) for r in found.collect()}
    nothing = ("ohio", None, None, None, None)
    assert got == {
        1: ("ohio", 1, 70, "click_id", 9), 2: ("ohio", 2, 71, "email", 1), 3: ("ohio", 3, None, "phone", 1), 4: nothing, 5: nothing,
    }


def test_reconciliation_adds_up_to_the_staged_rows(spark, small):
    rows = jobs.lead_reconciliation(spark, small).collect()
    keys = {(r.month, r.market) for r in rows}
    assert len(rows) == 3 * len(keys) and {r.lead_type for r in rows} == {"total", "paid_search", "organic"}
    total = sum(r.web_leads or 0 for r in rows if r.lead_type == "total")
    web = jobs.leads.facts.web_with_market(jobs._run(spark, small).staged_web, jobs._run(spark, small).properties, RunConfig())
    assert total == pytest.approx(web.where("market <> 'unclassified'").agg(F.sum("conversions")).first()[0])
    assert all(r.ad_leads is None for r in rows if r.lead_type != "paid_search")
    for r in rows:
        known = r.web_leads is not None and r.reported_leads is not None
        assert r.web_gap == (r.web_leads - r.reported_leads if known else None)


def test_whole_words_move_rows_between_markets(spark):
    web = spark.createDataFrame(
        [("Minneapolis", 3, 1.0), ("Austin", 2, 0.0), (None, 1, 0.0)], "city string, sessions long, conversions double"
    )
    ads = spark.createDataFrame([("TX - Conversions", 2.0, 9.0)], "campaign_name string, conversions double, cost double")
    found = {tuple(r)[:4] + (r.sessions, r.cost) for r in quality.whole_word_market_impact(web, ads, RunConfig()).collect()}
    assert found == {
        ("web", "indiana", "unclassified", 1, 3, None), ("web", "texas", "texas", 1, 2, None),
        ("web", "unclassified", "unclassified", 1, 1, None), ("ads", "colorado", "texas", 1, None, 9.0),
    }


def test_unclassified_trend_compares_adjacent_weeks_only(spark):
    days = [(dt.date(2026, 3, 2), "Austin"), (dt.date(2026, 3, 9), None), (dt.date(2026, 3, 10), "Austin"), (dt.date(2026, 3, 23), "x")]
    web = spark.createDataFrame(days, "date date, city string")
    ads = spark.createDataFrame([], "date date, campaign_name string")
    found = quality.unclassified_trend(web, ads, RunConfig()).orderBy("period").collect()
    assert [(r.period, r.rows, r.unclassified_rows, r.rate, r.rate_change) for r in found] == [
        ("2026-W10", 1, 0, 0.0, None), ("2026-W11", 2, 1, 0.5, 0.5), ("2026-W13", 1, 1, 1.0, None),
    ]


def test_weekly_series_add_up_over_channels(spark, small):
    rows = jobs.kpi_trend_by_market(spark, small).collect()
    for total in (r for r in rows if r.channel is None):
        parts = [r for r in rows if r.channel and (r.period, r.market) == (total.period, total.market)]
        assert parts and sum(r.all_in_cost for r in parts) == pytest.approx(total.all_in_cost, abs=0.05)


def test_bundle_document_holds_the_listed_values(spark, small, tmp_path):
    for _ in range(2):
        values = export_kpi_bundle(spark, small, str(tmp_path / "bundle")).collect()
    (text,) = [r.value for r in spark.read.text(f"{tmp_path}/bundle").collect()]
    document = json.loads(text)
    assert set(document) == {
        "meta", "overview", "by_market", "by_channel", "by_market_channel", "self_referral_composition", "trends",
    }
    assert len({(r.section, r.item, r.field) for r in values}) == len(values)
    for r in values:
        part = document[r.section]
        if r.field in ("months", "weeks"):
            assert r.text in part[r.field]
        elif r.section == "trends":
            assert part[r.field][r.item] == r.number
        else:
            assert (part[r.item] if r.item else part)[r.field] == (r.text if r.text is not None else r.number)
    assert document["overview"]["self_referrals_pct_of_total"] is None
