"""Window arithmetic and period labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reachbook.functions.expressions import classify_market, map_channel, period_label, period_start
from reachbook.config import DEFAULT_CHANNELS, DEFAULT_MARKETS
from reachbook.operators.windows import lookback_window, reporting_window


@pytest.mark.parametrize(
    "as_of, cadence, expected",
    [
        ("2026-06-08", "weekly", ("2026-03-09", "2026-06-07")),
        ("2026-06-07", "weekly", ("2026-03-02", "2026-05-31")),
        ("2026-06-29", "weekly", ("2026-03-30", "2026-06-28")),
        ("2026-06-08", "monthly", ("2025-03-01", "2026-05-31")),
        ("2026-06-29", "monthly", ("2025-03-01", "2026-05-31")),
    ],
)
def test_reporting_window(as_of, cadence, expected):
    start, end = reporting_window(dt.date.fromisoformat(as_of), cadence, 13)
    assert (start.isoformat(), end.isoformat()) == expected


def test_lookback_window():
    assert lookback_window(dt.date(2026, 6, 29), 100) == (dt.date(2026, 3, 21), dt.date(2026, 6, 29))


def test_iso_week_labels_match_python_over_years(spark):
    days = spark.range(0, 4000).select(F.date_add(F.lit(dt.date(2018, 1, 1)), F.col("id").cast("int")).alias("d"))
    rows = days.select("d", period_start("d", "weekly").alias("s"), period_label(period_start("d", "weekly"), "weekly").alias("p")).collect()
    for r in rows:
        year, week, _ = r.d.isocalendar()
        assert r.p == f"{year}-W{week:02d}"
        assert r.s == r.d - dt.timedelta(days=r.d.weekday())


def test_market_tokens_are_ordered_and_case_blind(spark):
    values = ["Minneapolis", "Spine Care", "San Francisco", "COLUMBUS", "columbus", "Louisville Ohio", None, "Nowhere", "TX - Conversions"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = dict(df.select("v", classify_market("v", DEFAULT_MARKETS).alias("m")).collect())
    assert got["Minneapolis"] == "indiana" and got["Spine Care"] == "indiana"
    assert got["San Francisco"] == "colorado" and got["TX - Conversions"] == "colorado"
    assert got["COLUMBUS"] == got["columbus"] == "ohio"
    assert got["Louisville Ohio"] == "kentucky"
    assert got[None] == "unclassified" and got["Nowhere"] == "unclassified"


def test_channel_groups_match_exactly(spark):
    groups = ["Paid Search", "Cross-network", "Organic Search", "Direct", "Referral", "organic search", "Paid search", " Direct", None, "Email"]
    df = spark.createDataFrame([(g,) for g in groups], "g string")
    got = dict(df.select("g", map_channel("g", DEFAULT_CHANNELS).alias("c")).collect())
    assert got == {
        "Paid Search": "paid_search", "Cross-network": "paid_search", "Organic Search": "organic",
        "Direct": "direct", "Referral": "direct", "organic search": "other", "Paid search": "other",
        " Direct": "other", None: "other", "Email": "other",
    }


def test_whole_word_market_tokens(spark):
    values = ["Minneapolis", "San Francisco", "OH - Brand", "Columbus", "TX - Conversions", "in-network Indianapolis"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = dict(df.select("v", classify_market("v", DEFAULT_MARKETS, whole_words=True).alias("m")).collect())
    assert got == {
        "Minneapolis": "unclassified", "San Francisco": "unclassified", "OH - Brand": "ohio",
        "Columbus": "ohio", "TX - Conversions": "texas", "in-network Indianapolis": "indiana",
    }
