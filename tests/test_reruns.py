"""Reruns that yield no rows, missing columns, exact numbers, and a run log that stops a run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachbook import jobs
from reachbook.functions.expressions import lenient_long, strict_date
from reachbook.operators import quality
from reachbook.plans import snapshots
from reachbook.plans.storage import replace_dated
from reachbook.sources import staging
from reachbook.sources.tables import WEB_TRAFFIC, Tables, read_table

DAY = dt.date(2026, 6, 29)


def test_rerun_without_rows_leaves_none(spark, tmp_path):
    rows = spark.range(3)
    replace_dated(rows, str(tmp_path), DAY)
    replace_dated(rows, str(tmp_path), DAY + dt.timedelta(7))
    replace_dated(rows.limit(0), str(tmp_path), DAY)
    left = spark.read.parquet(str(tmp_path))
    assert {r.run_date for r in left.collect()} == {DAY + dt.timedelta(7)} and left.count() == 3


def test_first_snapshot_comparison_has_all_columns(spark, tmp_path):
    previous = snapshots.load_previous_snapshot(spark, str(tmp_path), DAY)
    assert snapshots.snapshot_drift(previous.drop("run_date"), previous).count() == 0


def test_missing_report_column_is_an_error(spark, small, tmp_path):
    read_table(spark, small, "outcome_reports").drop("total_leads").write.parquet(f"{tmp_path}/outcome_reports.parquet")
    with pytest.raises(ValueError, match="total_leads"):
        jobs.load_outcome_reports(spark, str(tmp_path))


def test_numbers_keep_their_digits_and_edges_are_stripped(spark):
    rows = spark.createDataFrame([("9007199254740993",), (" 12.9\t",), ("9" * 30,), ("x",), (None,)], "n string")
    assert [r[0] for r in rows.select(lenient_long("n")).collect()] == [9007199254740993, 12, 0, 0, 0]
    assert spark.range(1).select(strict_date(F.lit("2025-02-03\n"))).first()[0] == dt.date(2025, 2, 3)


def test_stale_source_stops_the_run(spark):
    rows = [("web:1", 1, "2026-06-29T12:00:00Z", "success\n"), ("ads:2", 1, "2026-06-20T12:00:00Z", "success")]
    runs = spark.createDataFrame(rows, "source string, seq long, run_at string, status string")
    now = dt.datetime(2026, 6, 29, 18, tzinfo=dt.timezone.utc)
    quality.require_fresh(runs.where("source = 'web:1'"), now)
    with pytest.raises(RuntimeError, match="ads:2"):
        quality.require_fresh(runs, now)


def test_date_filter_reaches_the_web_scan(spark, small):
    staged = staging.stage_web_traffic(Tables(spark, small).web_traffic).rows.filter(F.col("date") >= F.lit(DAY))
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Aggregate", 1)
    assert "2026-06-29" not in above and "2026-06-29" in below


def test_staging_jobs_write_tables_and_quarantine(spark, tmp_path):
    pulled = dt.datetime(2026, 6, 1, 12)
    web = [(1, day, "Direct", "x", "s", "m", 1, 1, 0.0, 1, pulled) for day in ("2026-05-01", "2026-02-30", None)]
    columns = "property_id date channel_group city source medium sessions users conversions event_count pulled_at".split()
    schema = T.StructType([WEB_TRAFFIC[c] for c in columns])
    spark.createDataFrame(web, schema).write.parquet(f"{tmp_path}/web_traffic.parquet")
    bodies = [(1, pulled, body) for body in ("[1]", "{}", "{broken", None)]
    spark.createDataFrame(bodies, "property_id long, pulled_at timestamp, body string").write.parquet(
        f"{tmp_path}/web_payloads.parquet"
    )
    root = str(tmp_path)
    for _ in range(2):
        assert jobs.stage_web_traffic(spark, root).count() == 1
        path = jobs.staged_path(spark, root, "web_traffic")
        assert spark.read.parquet(f"{path}/rows").count() == 1
        assert {r.date for r in spark.read.parquet(f"{path}/quarantine").collect()} == {"2026-02-30", None}
    assert jobs.flatten_web_report(spark, root).count() == 0
    left = spark.read.parquet(f"{jobs.staged_path(spark, root, 'web_payloads')}_quarantine")
    assert {r.body for r in left.collect()} == {"{broken", None}


def test_missing_input_columns_are_reported(spark, small, tmp_path):
    for name in ("web_properties", "outcome_reports"):
        read_table(spark, small, name).write.parquet(f"{tmp_path}/{name}.parquet")
    read_table(spark, small, "web_traffic").drop("city", "sessions").write.parquet(f"{tmp_path}/web_traffic.parquet")
    ads = read_table(spark, small, "ad_performance")
    ads.withColumn("metrics", F.col("metrics").dropFields("clicks")).write.parquet(f"{tmp_path}/ad_performance.parquet")
    checks = jobs.input_check_suite(spark, str(tmp_path)).where("name = 'columns_present'")
    assert {r.source: (r.observed, r.passed) for r in checks.collect()} == {
        "web_main": (2, False), "web_secondary": (2, False), "ads": (1, False), "outcomes": (0, True)
    }
