"""The hand-worked example: attributed fact and KPIs at every grain."""

import pytest

from reachbook.operators import allocate, facts, kpis
from tests import golden


@pytest.fixture(scope="module")
def attributed(spark):
    web, ads, outcomes, properties = golden.frames(spark)
    fact = facts.build_fact(
        facts.aggregate_web(web, properties, golden.CFG, golden.WINDOW),
        facts.aggregate_ads(ads, golden.CFG, golden.WINDOW),
    )
    costed = allocate.allocate_fee(fact, golden.CFG)
    return allocate.attribute_outcomes(costed, outcomes, golden.CFG), outcomes


def test_attributed_fact(attributed):
    df, _ = attributed
    rows = sorted(df.collect(), key=lambda r: (r.period, r.market, r.channel))
    assert len(rows) == len(golden.ATTRIBUTED)
    for row, want in zip(rows, golden.ATTRIBUTED):
        period, market, channel, sessions, leads, media, fee, share, nps = want
        assert (row.period, row.market, row.channel) == (period, market, channel)
        assert row.month == "2026-03"
        assert row.sessions == sessions and row.leads == pytest.approx(leads)
        assert row.media_spend == pytest.approx(media)
        assert row.agency_fee == pytest.approx(fee)
        assert row.all_in_cost == pytest.approx(media + fee)
        assert row.online_lead_share == pytest.approx(share)
        assert row.online_nps_attributed == pytest.approx(nps)
        assert row.attribution_method == "proportional_from_online_leads"


def _check(row, want):
    nps, leads, all_in, media, roi, cpnp, profit, cpl = want
    assert row.online_new_patients == pytest.approx(nps)
    assert row.total_leads == leads
    assert row.all_in_cost == pytest.approx(all_in)
    assert row.media_spend == pytest.approx(media)
    assert row.marketing_profitability == pytest.approx(profit)
    for got, expected in ((row.roi, roi), (row.cost_per_online_new_patient, cpnp), (row.blended_cpl, cpl)):
        assert (got is None) == (expected is None)
        if expected is not None:
            assert got == pytest.approx(expected)


def test_kpis_at_every_grain(attributed):
    df, outcomes = attributed
    cfg = golden.CFG
    month = kpis.reporting_month(df, cfg.min_periods).collect()
    assert [(r.reporting_month, r.distinct_periods) for r in month] == [("2026-03", 2)]
    overview = kpis.kpi_overview(df, outcomes, cfg).collect()
    assert len(overview) == 1
    _check(overview[0], golden.KPIS["overview"])
    by_market = {r.market: r for r in kpis.kpi_by_market(df, outcomes, cfg).collect()}
    assert set(by_market) == {"colorado", "ohio", "texas"}
    for market, row in by_market.items():
        _check(row, golden.KPIS[market])
    by_channel = {r.channel: r for r in kpis.kpi_by_channel(df, cfg).collect()}
    assert set(by_channel) == {"direct", "organic", "other", "paid_search"}
    for channel, row in by_channel.items():
        _check(row, golden.KPIS[channel])


def test_dallas_is_dropped_with_its_leads(attributed):
    df, _ = attributed
    assert df.filter("market = 'unclassified'").count() == 0
    # 6 + 3 + 5 + 2 + 1 + 3 leads are kept; the 9 of the unmatched city are not.
    assert sum(r.leads for r in df.collect()) == pytest.approx(20.0)
