"""A hand-worked example small enough to check every number by hand.

All rows are made up for the tests. The monthly fee is 4330, which is 1000 a
week: 600 for paid search and 400 for organic.
"""

import datetime as dt

from reachbook.config import RunConfig

CFG = RunConfig(as_of=dt.date(2026, 4, 6), monthly_fee=4330.0)
WINDOW = (dt.date(2026, 3, 1), dt.date(2026, 4, 30))

WEB_SCHEMA = (
    "property_id bigint, date date, channel_group string, city string, source string, medium string, "
    "sessions bigint, users bigint, conversions double, event_count bigint, pulled_at timestamp"
)
PULLED = dt.datetime(2026, 4, 6, 12, 0)

# date, channel group, city, sessions, conversions
WEB = [
    ("2026-03-02", "Paid Search", "Columbus", 100, 6.0),
    ("2026-03-03", "Organic Search", "Columbus", 80, 3.0),
    ("2026-03-04", "Organic Social", "Columbus", 60, 5.0),
    ("2026-03-02", "Cross-network", "Denver", 50, 2.0),
    ("2026-03-08", "Organic Search", "Denver", 70, 1.0),
    ("2026-03-05", "Direct", "Dallas", 40, 9.0),
    ("2026-04-01", "Direct", "Columbus", 30, 3.0),
]

ADS_SCHEMA = (
    "date date, customer_id bigint, account_name string, campaign_id bigint, campaign_name string, "
    "status string, clicks bigint, impressions bigint, cost double, conversions double"
)
# date, campaign name, cost
ADS = [
    ("2026-03-02", "OH - Paid Search - Brand", 300.0),
    ("2026-03-03", "CO - Paid Search - Non-Brand", 100.0),
    ("2026-04-02", "TX - Paid Search - Brand", 0.0),
]

OUTCOMES_SCHEMA = (
    "year int, month int, month_label string, market string, new_patients_online double, total_leads double, "
    "paid_conversions double, organic_conversions double, row_seq bigint"
)
OUTCOMES = [
    (2026, 3, "2026-03", "ohio", 4.0, 20.0, 0.0, 0.0, 1),
    (2026, 3, "2026-03", "colorado", 3.0, 10.0, 0.0, 0.0, 2),
]

# period, market, channel, sessions, leads, media, fee, share, attributed new patients
ATTRIBUTED = [
    ("2026-W10", "colorado", "organic", 70, 1.0, 0.0, 100.0, 1 / 3, 1.0),
    ("2026-W10", "colorado", "paid_search", 50, 2.0, 100.0, 150.0, 2 / 3, 2.0),
    ("2026-W10", "ohio", "organic", 80, 3.0, 0.0, 300.0, 1 / 3, 1.0),
    ("2026-W10", "ohio", "other", 60, 5.0, 0.0, 0.0, 0.0, 0.0),
    ("2026-W10", "ohio", "paid_search", 100, 6.0, 300.0, 450.0, 2 / 3, 2.0),
    ("2026-W14", "ohio", "direct", 30, 3.0, 0.0, 0.0, 1.0, 1.0),
    ("2026-W14", "texas", "paid_search", 0, 0.0, 0.0, 600.0, 0.0, 0.0),
]

# scope key, NPs, leads, all-in, media, ROI, CPNP, profit, CPL
KPIS = {
    "overview": (7.0, 30, 2000.0, 400.0, 11.25, 285.71, 22500.0, 13.33),
    "colorado": (3.0, 10, 350.0, 100.0, 29.0, 116.67, 10150.0, 10.0),
    "ohio": (4.0, 20, 1050.0, 300.0, 12.3333, 262.5, 12950.0, 15.0),
    "texas": (0.0, 0, 600.0, 0.0, -1.0, None, -600.0, None),
    "direct": (1.0, 3, 0.0, 0.0, None, 0.0, 3500.0, 0.0),
    "organic": (2.0, 4, 400.0, 0.0, 16.5, 200.0, 6600.0, 0.0),
    "other": (0.0, 5, 0.0, 0.0, None, None, 0.0, 0.0),
    "paid_search": (4.0, 8, 1600.0, 400.0, 7.75, 400.0, 12400.0, 50.0),
}


def frames(spark):
    web = spark.createDataFrame(
        [(1, dt.date.fromisoformat(d), g, c, "", "", s, s, v, 0, PULLED) for d, g, c, s, v in WEB], WEB_SCHEMA
    )
    ads = spark.createDataFrame(
        [(dt.date.fromisoformat(d), 7, "Agency", i, n, "ENABLED", 1, 10, cost, 0.0) for i, (d, n, cost) in enumerate(ADS)],
        ADS_SCHEMA,
    )
    outcomes = spark.createDataFrame(OUTCOMES, OUTCOMES_SCHEMA)
    properties = spark.createDataFrame([(1, "site", "staged", None)], "property_id bigint, property_name string, landing string, market_override string")
    return web, ads, outcomes, properties
