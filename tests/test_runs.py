"""Scheduled runs, snapshots and replays write where they should and can be rerun."""

import datetime as dt
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reachbook.config import RunConfig
from reachbook.plans import snapshots
from reachbook.plans.attribution_run import attribution_run
from reachbook.plans.run import AttributionRun


@pytest.fixture()
def out():
    folder = tempfile.mkdtemp(prefix="reachbook-run-")
    yield folder
    shutil.rmtree(folder, ignore_errors=True)


def test_weekly_run_writes_outputs_and_reruns_replace(spark, small, out):
    fact = attribution_run(spark, small, out, RunConfig())
    expected = AttributionRun(spark, small, RunConfig()).attributed
    assert sorted(fact.collect()) == sorted(expected.collect())
    for part in ("kpis/overview", "kpis/by_market", "trends/trend_weekly", "bundle", "quality/checks", "snapshots/raw/web_traffic"):
        assert (Path(out) / part).exists(), part
    first = spark.read.parquet(f"{out}/kpis/by_market").count()
    attribution_run(spark, small, out, RunConfig())
    assert spark.read.parquet(f"{out}/kpis/by_market").count() == first
    summary = spark.read.parquet(f"{out}/quality/summary").collect()
    assert len(summary) == 1 and summary[0].status in ("ok", "warning")
    bundle = spark.read.text(f"{out}/bundle").first()[0]
    assert all(k in bundle for k in ('"meta"', '"overview"', '"by_market"', '"by_channel"', '"by_market_channel"', '"trends"'))


def test_run_halts_after_quality_report_on_error(spark, small, out):
    # A negative tolerance makes the row-drop guard, an error check, fail.
    fact = attribution_run(spark, small, out, RunConfig(drop_tolerance=-1.0))
    assert fact.count() == 0
    assert (Path(out) / "quality" / "summary").exists()
    assert not (Path(out) / "kpis").exists() and not (Path(out) / "bundle").exists()


def test_snapshots_replace_only_their_run_date(spark, small, out):
    run = AttributionRun(spark, small, RunConfig())
    for day in (dt.date(2026, 6, 15), dt.date(2026, 6, 22)):
        snapshots.write_stage_snapshot(out, day, transformed=run.attributed)
    snapshots.write_stage_snapshot(out, dt.date(2026, 6, 22), transformed=run.attributed.limit(3))
    fact = spark.read.parquet(f"{out}/transformed/attributed")
    counts = {r.run_date: r["count"] for r in fact.groupBy("run_date").count().collect()}
    assert counts[dt.date(2026, 6, 22)] == 3 and counts[dt.date(2026, 6, 15)] == run.attributed.count()
    previous = snapshots.load_previous_snapshot(spark, out, dt.date(2026, 6, 29))
    assert {r.run_date for r in previous.collect()} == {dt.date(2026, 6, 22)}
    assert snapshots.load_previous_snapshot(spark, out, dt.date(2026, 6, 15)).count() == 0


def test_snapshot_drift_full_outer(spark):
    schema = "period string, market string, channel string, online_nps_attributed double, all_in_cost double"
    prev = spark.createDataFrame([("W1", "ohio", "organic", 1.0, 10.0), ("W1", "ohio", "direct", 2.0, 0.0)], schema)
    cur = spark.createDataFrame([("W1", "ohio", "organic", 1.5, 10.0), ("W2", "ohio", "organic", 1.0, 5.0)], schema)
    got = {(r.period, r.channel): r for r in snapshots.snapshot_drift(cur, prev).collect()}
    assert got["W1", "organic"].nps_delta == 0.5 and got["W1", "organic"].cost_delta == 0.0
    assert got["W1", "direct"].nps_current is None and got["W1", "direct"].nps_delta is None
    assert got["W2", "organic"].nps_previous is None
