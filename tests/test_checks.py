"""Every check is seen to pass and to fail on small made-up inputs."""

import datetime as dt

from reachbook.config import RunConfig
from reachbook.operators import quality

CFG = RunConfig()
WEB = "property_id bigint, date date, channel_group string, city string, sessions bigint, conversions double"
ADS = "date date, campaign_name string, clicks bigint, impressions bigint, cost double, conversions double"
OUT = (
    "year int, month int, market string, new_patients_online double, total_leads double, "
    "paid_conversions double, organic_conversions double"
)
D = dt.date(2026, 5, 4)


def results(df):
    return {r.name: r for r in df.collect()}


def web(spark, days):
    return spark.createDataFrame([(1, D + dt.timedelta(days=d), "Direct", "Denver", 1, 1.0) for d in days], WEB)


def pinned(df, flag):
    from pyspark.sql import functions as F

    return df.withColumn("pinned", F.lit(flag))


def test_input_checks_pass_on_clean_sources(spark):
    w = pinned(web(spark, range(120)), False).unionByName(pinned(web(spark, range(30)), True))
    ads = spark.createDataFrame([(D, "OH - Brand", 1, 2, 1.0, 0.0)], ADS)
    out = spark.createDataFrame([(2026, 5, "ohio", 1.0, 2.0, 0.0, 0.0)], OUT)
    suite = quality.input_check_suite(w, ads, out, CFG).collect()
    assert all(r.passed for r in suite)
    assert not any(r.first_failure for r in suite)
    assert [r.name for r in suite if r.source == "web_main"] == [
        "columns_present", "row_count_min", "date_continuity", "no_null_dates"
    ]


def test_input_checks_fail_and_mark_first_failure(spark):
    gappy = pinned(web(spark, [0, 1, 5]), False).unionByName(pinned(web(spark, [0, 1, 5]), True))
    ads = spark.createDataFrame([(D, "No market here", 1, 2, -1.0, -2.0)], ADS)
    out = spark.createDataFrame([(2026, 5, "florida", -1.0, 2.0, 0.0, 0.0)], OUT)
    suite = quality.input_check_suite(gappy.drop("city"), ads, out, CFG).collect()
    by = {(r.source, r.name): r for r in suite}
    assert not by["web_main", "columns_present"].passed and by["web_main", "columns_present"].observed == 1
    assert by["web_main", "columns_present"].first_failure
    assert not by["web_main", "row_count_min"].passed and not by["web_main", "row_count_min"].first_failure
    assert by["web_main", "row_count_min"].observed == 3 and by["web_secondary", "row_count_min"].observed == 3
    assert by["web_secondary", "date_continuity"].observed == 3 and not by["web_secondary", "date_continuity"].passed
    assert not by["ads", "cost_non_negative"].passed and by["ads", "cost_non_negative"].first_failure
    assert not by["ads", "conversions_non_negative"].passed
    assert not by["ads", "market_extractable"].passed and by["ads", "market_extractable"].observed == 0.0
    assert not by["outcomes", "new_patients_non_negative"].passed
    assert not by["outcomes", "market_in_allowlist"].passed and by["outcomes", "market_in_allowlist"].severity == "warning"


def test_market_match_fails_on_empty_table(spark):
    empty = spark.createDataFrame([], ADS)
    row = quality.market_match_rate(empty, CFG).first()
    assert row.rows == 0 and row.match_rate is None and row.passed is False


def test_date_gaps_lists_missing_days(spark):
    w = web(spark, [0, 1, 4]).unionByName(
        spark.createDataFrame([(2, D, "Direct", "Denver", 1, 1.0)], WEB)
    )
    gaps = sorted((r.property_id, r.missing_date) for r in quality.date_gaps(w).collect())
    assert gaps == [(1, D + dt.timedelta(days=2)), (1, D + dt.timedelta(days=3))]


def test_row_guards(spark):
    a = spark.range(10)
    b = spark.range(16)
    assert quality.no_row_multiplication(spark, a, b, 1.5).first().passed is False
    assert quality.no_row_multiplication(spark, a, a, 1.5).first().passed is True
    assert quality.no_row_multiplication(spark, spark.range(0), b, 1.5).first().passed is True
    dropped = quality.no_rows_dropped(spark, [spark.range(100)], [spark.range(97)], 0.02).first()
    assert dropped.drop_rate == 0.03 and dropped.passed is False
    assert quality.no_rows_dropped(spark, [spark.range(0)], [spark.range(0)], 0.02).first().drop_rate == 0.0


def test_shares_sum_to_one(spark):
    schema = "period string, market string, online_lead_share double"
    ok = spark.createDataFrame([("W1", "ohio", 0.25), ("W1", "ohio", 0.75)], schema)
    bad = spark.createDataFrame([("W1", "ohio", 0.0), ("W1", "texas", 0.5), ("W1", "texas", 0.5)], schema)
    assert quality.shares_sum_to_one(ok, 0.01).first().passed
    row = quality.shares_sum_to_one(bad, 0.01).first()
    assert (row.groups, row.failing_groups, row.passed) == (2, 1, False)


def test_output_checks(spark):
    schema = "cost_per_online_new_patient double, online_new_patients double, total_leads bigint"
    good = results(quality.output_checks(spark.createDataFrame([(10.0, 5.0, 9)], schema)))
    assert all(r.passed for r in good.values())
    bad = results(quality.output_checks(spark.createDataFrame([(0.0, 10.0, 9)], schema)))
    assert not bad["cost_per_outcome_positive"].passed and not bad["outcomes_lte_leads"].passed
    assert bad["outcomes_lte_leads"].observed == 1.0
    none = results(quality.output_checks(spark.createDataFrame([], schema)))
    assert all(r.passed and r.observed is None for r in none.values())


def test_unclassified_rate_and_values(spark):
    w = spark.createDataFrame(
        [(1, D, "Direct", c, 1, 1.0) for c in ["Denver", "Dallas", "Dallas", None]], WEB
    )
    ads = spark.createDataFrame([(D, "OH - Brand", 1, 1, 2.0, 0.0)], ADS)
    rate = {r.source: r for r in quality.unclassified_rate(w, ads, CFG).collect()}
    assert rate["web"].unclassified_rows == 3 and not rate["web"].passed
    assert rate["ads"].rate == 0.0 and rate["ads"].passed
    values = quality.unclassified_values(w, ads, CFG).collect()
    assert [(r.rank, r.value, r.rows) for r in values] == [(1, "Dallas", 2), (2, None, 1)]


def test_top_k_matches_a_full_sort(spark):
    rows = [("a", f"v{i:03d}", i % 7, float(i % 5)) for i in range(300)] + [("b", "x", 1, 1.0)]
    df = spark.createDataFrame(rows, "source string, value string, rows bigint, measure double")
    from pyspark.sql import functions as F

    order = [F.col("rows").desc(), F.col("measure").desc(), F.col("value").asc_nulls_last()]
    got = [(r.source, r.rank, r.value) for r in quality.top_k(df, ["source"], order, 20, buckets=8).orderBy("source", "rank").collect()]
    expect = []
    for source in ("a", "b"):
        sub = sorted((r for r in rows if r[0] == source), key=lambda r: (-r[2], -r[3], r[1]))[:20]
        expect += [(source, i + 1, r[1]) for i, r in enumerate(sub)]
    assert got == expect


def test_anomaly_flags(spark):
    fact = spark.createDataFrame(
        [("W1", "ohio", "paid_search", 60, 0.0, 5.0), ("W1", "ohio", "organic", 10, 0.0, 0.0)],
        "period string, market string, channel string, sessions bigint, leads double, spend double",
    )
    flags = sorted((r.channel, r.rule) for r in quality.flag_anomalies(fact).collect())
    assert flags == [("paid_search", "paid_spend_no_leads"), ("paid_search", "sessions_no_leads")]


def test_quality_summary_status(spark):
    schema = "passed boolean, severity string"
    summary = quality.quality_summary(spark.createDataFrame([(True, "error"), (False, "warning")], schema)).first()
    assert (summary.checks, summary.errors, summary.warnings, summary.status) == (2, 0, 1, "warning")
    failed = quality.quality_summary(spark.createDataFrame([(False, "error"), (False, "warning")], schema)).first()
    assert failed.status == "error"
    assert quality.quality_summary(spark.createDataFrame([(True, "error")], schema)).first().status == "ok"


def test_source_freshness_rules(spark):
    as_of = dt.datetime(2026, 6, 29, 18, 0, tzinfo=dt.timezone.utc)
    # Run records below are made up for the test.
    runs = [
        ("a", 1, "2026-06-20T00:00:00Z", "error"),
        ("a", 2, "2026-06-29T06:00:00Z", " success"),
        ("b", 3, "2026-06-28T06:00:00Z", "success"),
        ("c", 4, "n/a", "success"),
        ("d", 5, "2026-06-29T09:00:00-05:00", "Success "),
        ("e", 6, "2026-06-28 06:00:00", "success"),
        ("f", 7, "", "success"),
        ("g", 8, "2026-06-29T00:00:00Z", None),
    ]
    df = spark.createDataFrame(runs, "source string, seq bigint, run_at string, status string")
    got = {r.source: r for r in quality.source_freshness(df, as_of, 36.0).collect()}
    assert got["a"].reason == "ok" and got["a"].age_hours == 12.0
    assert got["b"].reason == "ok" and got["b"].age_hours == 36.0
    assert got["c"].reason == "unparseable"
    assert got["d"].reason == "status"
    assert got["e"].reason == "ok" and got["e"].age_hours == 36.0
    assert got["f"].reason == "unparseable"
    assert got["g"].reason == "status"
    stale = quality.source_freshness(
        spark.createDataFrame([("x", 1, "2026-06-28T05:59:59Z", "success")], "source string, seq bigint, run_at string, status string"),
        as_of,
        36.0,
    ).first()
    assert stale.reason == "stale" and not stale.passed


def test_named_checks_in_order_and_unknown_names_fail(spark):
    import pytest

    w = web(spark, range(3))
    checks = quality.named_checks(["columns_present", {"row_count_min": 5}, "date_continuity"], w, "web", CFG)
    got = [(r.name, r.passed) for r in quality.run_checks(w, "ingestion", "web_main", checks).collect()]
    assert got == [("columns_present", True), ("row_count_min", False), ("date_continuity", True)]
    with pytest.raises(ValueError):
        quality.named_checks(["no_such_check"], w, "web", CFG)


def test_classification_drop_counts_rows_with_and_without_market(spark):
    df = spark.createDataFrame([("ohio",), ("texas",), (None,)], "market string")
    row = quality.classification_drop(spark, [df, spark.createDataFrame([("ohio",)], "market string")], 0.02).first()
    assert (row.before_rows, row.after_rows, row.passed) == (4, 3, False)
    assert row.drop_rate == 0.25
