"""Staging rules on small made-up pulls, including odd rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reachbook.sources import staging
from reachbook.sources.tables import AD_PERFORMANCE, WEB_EXPORTS, WEB_PAYLOADS, WEB_TRAFFIC

# All rows below are invented for the tests.
MON = dt.datetime(2026, 6, 1, 13, 0)
LATER = dt.datetime(2026, 6, 8, 13, 0)


def web_row(date, city="Columbus", sessions=1, conv=1.0, pulled=MON, pid=1, group="Direct"):
    return (pid, date, group, city, "src", "med", sessions, 1, conv, None, pulled)


def test_latest_pull_replaces_earlier_rows_even_when_smaller(spark):
    rows = [
        web_row("2026-05-30", sessions=5),
        web_row("2026-05-30", sessions=6, city="Denver"),
        web_row("2026-05-30", sessions=7, pulled=LATER),  # restated: one row replaces two
        web_row("2026-05-31", sessions=3),  # not restated: kept
    ]
    staged = staging.stage_web_traffic(spark.createDataFrame(rows, WEB_TRAFFIC)).rows
    got = sorted((r.date.isoformat(), r.sessions) for r in staged.collect())
    assert got == [("2026-05-30", 7), ("2026-05-31", 3)]


def test_exact_repeats_once_and_same_dimension_rows_kept(spark):
    rows = [web_row("2026-05-30"), web_row("2026-05-30"), web_row("2026-05-30", sessions=2)]
    staged = staging.stage_web_traffic(spark.createDataFrame(rows, WEB_TRAFFIC)).rows
    assert sorted(r.sessions for r in staged.collect()) == [1, 2]


def test_bad_dates_are_quarantined(spark):
    bad = ["2025-02-30", "20250214", "2025/03/04", "", "  ", None, "2026-13-01"]
    rows = [web_row(d) for d in bad] + [web_row(" 2026-05-30 ")]
    result = staging.stage_web_traffic(spark.createDataFrame(rows, WEB_TRAFFIC))
    assert [r.date for r in result.rows.collect()] == [dt.date(2026, 5, 30)]
    assert result.quarantine.count() == len(bad)


def test_null_metrics_become_zero_and_text_is_kept(spark):
    rows = [(1, "2026-05-30", None, None, None, None, None, None, None, None, MON)]
    row = staging.stage_web_traffic(spark.createDataFrame(rows, WEB_TRAFFIC)).rows.first()
    assert (row.sessions, row.users, row.conversions, row.event_count) == (0, 0, 0.0, 0)
    assert row.city is None and row.channel_group is None


def test_pulled_by_replays_an_earlier_state(spark):
    rows = [web_row("2026-05-30", sessions=5), web_row("2026-05-30", sessions=7, pulled=LATER)]
    df = spark.createDataFrame(rows, WEB_TRAFFIC)
    staged = staging.stage_web_traffic(df, pulled_by=dt.date(2026, 6, 1)).rows
    assert [r.sessions for r in staged.collect()] == [5]


def ad_row(date, name="OH - Brand", status="ENABLED", clicks=1, cost=1_000_000, pulled=MON, campaign=10, metrics=True):
    m = (clicks, 10, cost, 0.5) if metrics else None
    return ((date,), (campaign, name, status), (7, "Agency One"), m, pulled)


def test_ads_latest_pull_sums_and_names_from_latest(spark):
    rows = [
        ad_row("2026-05-30", clicks=3, cost=3_000_000),
        ad_row("2026-05-30", clicks=1, cost=500_000, pulled=LATER, name="OH - Brand v1"),
        ad_row("2026-05-30", clicks=2, cost=500_000, pulled=LATER + dt.timedelta(minutes=5), name="OH - Brand v2"),
        ad_row("2026-05-30", clicks=2, cost=500_000, pulled=LATER + dt.timedelta(minutes=5), name="OH - Brand v2"),
    ]
    staged = staging.stage_ad_performance(spark.createDataFrame(rows, AD_PERFORMANCE)).rows.collect()
    assert len(staged) == 1
    row = staged[0]
    assert (row.clicks, row.cost, row.campaign_name) == (3, 1.0, "OH - Brand v2")


def test_ads_removed_dropped_null_metrics_zero_and_range(spark):
    rows = [
        ad_row("2026-05-29", status="REMOVED"),
        ad_row("2026-05-30", metrics=False, campaign=11),
        ad_row("2026-06-30", campaign=12),
        ad_row(None, campaign=13),
    ]
    result = staging.stage_ad_performance(
        spark.createDataFrame(rows, AD_PERFORMANCE), start=dt.date(2026, 5, 1), end=dt.date(2026, 6, 1)
    )
    got = [(r.campaign_id, r.clicks, r.cost, r.conversions) for r in result.rows.collect()]
    assert got == [(11, 0, 0.0, 0.0)]
    assert result.quarantine.count() == 1


def test_union_ad_accounts_pattern(spark):
    rows = [ad_row("2026-05-30")]
    staged = staging.stage_ad_performance(spark.createDataFrame(rows, AD_PERFORMANCE)).rows
    assert staging.union_ad_accounts(staged, "").count() == 1
    assert staging.union_ad_accounts(staged, "^Agency").count() == 1
    assert staging.union_ad_accounts(staged, "^One").count() == 0


def payload(rows):
    return json.dumps({"dimensionHeaders": [], "rows": rows, "rowCount": len(rows)})


def test_flatten_web_report_by_position(spark):
    good = payload(
        [
            {"dimensionValues": [{"value": "20250106"}, {"value": "Direct"}, {"value": "Denver"}],
             "metricValues": [{"value": "2.5"}, {"value": ""}, {"value": "2.5"}]},
            {"dimensionValues": [{"value": "2025-01-06"}, {"value": "Direct"}, {"value": "Denver"},
                                 {"value": "s"}, {"value": "m"}],
             "metricValues": [{"value": "n/a"}, {"value": "3"}, {"value": "1"}, {"value": "4"}]},
        ]
    )
    bodies = [(1, MON, good), (1, MON, good), (2, MON, good[: len(good) // 2]), (3, MON, payload([]))]
    result = staging.flatten_web_report(spark.createDataFrame(bodies, WEB_PAYLOADS))
    rows = sorted(result.rows.collect(), key=lambda r: r.sessions)
    assert len(rows) == 2
    assert rows[0].date is None and rows[0].sessions == 0 and rows[0].event_count == 4
    assert rows[1].date == dt.date(2025, 1, 6) and rows[1].sessions == 2 and rows[1].conversions == 2.5
    assert (rows[1].source, rows[1].medium, rows[1].users, rows[1].event_count) == ("", "", 0, 0)
    assert [r.property_id for r in result.quarantine.collect()] == [2]


def test_conform_web_export(spark):
    rows = [
        (1, "20250106", "Direct", "Denver", "s", "m", "12.0", None, "4", "1.5", None),
        (1, "2025-03-04", "Direct", "Denver", "s", "m", "n/a", "2", None, None, " 7 "),
        (1, "20250230", "Direct", "Denver", "s", "m", "", None, None, "x", "3"),
    ]
    got = staging.conform_web_export(spark.createDataFrame(rows, WEB_EXPORTS)).collect()
    assert [(r.date, r.sessions, r.users, r.conversions, r.event_count) for r in got] == [
        (dt.date(2025, 1, 6), 12, 4, 1.5, 0),
        (None, 0, 2, 0.0, 7),
        (None, 0, 0, 0.0, 3),
    ]


def test_load_outcome_reports_normalizes_and_checks_columns(spark):
    rows = [(2026, 3, " Ohio\t\n", None, 1.0, None, 2.0, 5)]
    df = spark.createDataFrame(
        rows,
        "year int, month int, market string, new_patients_online double, total_leads double, "
        "paid_conversions double, organic_conversions double, row_seq bigint",
    )
    row = staging.load_outcome_reports(df).first()
    assert (row.month_label, row.market, row.new_patients_online, row.paid_conversions) == ("2026-03", "ohio", 0.0, 0.0)
    with pytest.raises(ValueError):
        staging.load_outcome_reports(df.drop("total_leads"))


def test_union_web_sources_counts_add_up(spark, small):
    from reachbook import jobs

    union = jobs.union_web_sources(spark, small)
    parts = [jobs.stage_web_traffic(spark, small), jobs.flatten_web_report(spark, small), jobs.conform_web_export(spark, small)]
    assert union.count() == sum(p.count() for p in parts)
    total = union.agg(F.sum("sessions")).first()[0]
    assert total == sum(p.agg(F.sum("sessions")).first()[0] for p in parts)


def test_load_staged_table_by_name(spark, tmp_path):
    # A staged sheet export, made up for the test, with columns out of order.
    path = tmp_path / "staged.csv"
    path.write_text("sessions,date,market,extra\n12,  2026-05-30 ,\t Ohio ,x\nn/a,2026-05-31,DENVER,y\n")
    df = staging.load_staged_table(spark, str(path), ("date", "market", "sessions"), ("sessions",), fmt="csv")
    rows = sorted(df.collect(), key=lambda r: r.date)
    assert [(r.date, r.market, r.sessions, r.extra) for r in rows] == [
        ("2026-05-30", "ohio", 12.0, "x"),
        ("2026-05-31", "denver", 0.0, "y"),
    ]
    with pytest.raises(ValueError):
        staging.load_staged_table(spark, str(path), ("date", "city"), fmt="csv")


def test_outcome_csv_keeps_bad_numbers_null(spark, tmp_path):
    path = tmp_path / "outcomes.csv"
    path.write_text(
        "market,year,month,new_patients_online,total_leads,paid_conversions,organic_conversions\n"
        " Ohio ,2026,3,4,n/a,1,2\n"
    )
    row = staging.read_outcome_reports_csv(spark, str(path)).first()
    assert (row.market, row.year, row.month, row.new_patients_online, row.total_leads) == ("ohio", 2026, 3, 4.0, None)


def test_hot_key_and_piled_copies_stage_exactly(spark):
    # One property-day holds a third of the rows, and many rows are exact copies; made up for the test.
    hot = [web_row("2026-05-30", sessions=i % 7, city="Columbus", pulled=MON) for i in range(3000)]
    hot += [web_row("2026-05-30", sessions=i % 5, city="Denver", pulled=LATER) for i in range(3000)]
    cold = [web_row(f"2026-05-{d:02d}", sessions=d, pid=2 + i % 50, pulled=MON) for i in range(6000) for d in [1 + i % 28]]
    df = spark.createDataFrame(hot + cold, WEB_TRAFFIC).repartition(13)
    staged = staging.stage_web_traffic(df).rows
    expect_hot = {(1, "Denver", s) for s in range(5)}
    got_hot = {(r.property_id, r.city, r.sessions) for r in staged.filter("property_id = 1").collect()}
    assert got_hot == expect_hot
    expect_cold = {(2 + i % 50, 1 + i % 28) for i in range(6000)}
    got_cold = {(r.property_id, r.date.day) for r in staged.filter("property_id > 1").collect()}
    assert got_cold == expect_cold
    assert staged.filter("property_id > 1").count() == len(expect_cold)


def test_full_rows_are_shuffled_once(spark):
    """Exact repeats are found where the rows already lie, not by another shuffle by all their columns."""
    rows = staging.stage_web_traffic(spark.createDataFrame([web_row("2026-05-30")], WEB_TRAFFIC)).rows
    plan = rows._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("event_count" in line for line in shuffles)


def test_rows_that_differ_only_in_columns_left_out_are_kept(spark):
    rows = [web_row("2026-05-30"), web_row("2026-05-30"), web_row("2026-05-30", sessions=2)]
    # The same value in one column or the next, with a null in the other.
    rows += [(1, "2026-05-30", "Direct", "Columbus", *names, 1, 1, 1.0, None, MON) for names in (("x", None), (None, "x"))]
    staged = staging.stage_web_traffic(spark.createDataFrame(rows, WEB_TRAFFIC), columns=("city",)).rows
    assert [tuple(r) for r in staged.collect()] == [("Columbus",)] * 4
