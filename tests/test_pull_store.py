"""Runs that stage only new pulls equal runs over everything, and report what is wrong with their input."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from reachbook import jobs
from reachbook.config import RunConfig
from reachbook.operators import quality
from reachbook.operators.windows import reporting_window
from reachbook.plans import pull_store, snapshots
from reachbook.plans.attribution_run import attribution_run, quality_report
from reachbook.plans.run import AttributionRun
from reachbook.sources import tables
from reachbook.sources.staging import stage_ad_performance, stage_web_traffic
from reachbook.sources.tables import Tables, read_table

CFG = RunConfig()
CUT = "2026-06-22 00:00:00"
COPIED = ("web_properties", "outcome_reports")


def land(spark, small, folder, until=None, **changed):
    """The landed tables with only the rows pulled before ``until``."""
    for name in ("web_traffic", "ad_performance", *COPIED):
        rows = changed.get(name, read_table(spark, small, name))
        rows = rows.where(F.col("pulled_at") < until) if until and "pulled_at" in rows.columns else rows
        rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rounded(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_a_run_after_new_pulls_equals_a_full_one(spark, small, tmp_path):
    out = str(tmp_path / "out")
    before = attribution_run(spark, land(spark, small, tmp_path / "a", CUT), out, CFG.with_(as_of=dt.date(2026, 6, 22)))
    kept = rounded(before)
    after = attribution_run(spark, small, out, CFG)
    assert rounded(after) == rounded(AttributionRun(spark, small, CFG).attributed)
    assert rounded(before) == kept
    store = pull_store.web_store(spark, f"{out}/staged", CFG)
    assert store.batches() == [0, 1]
    assert store.read("rows", [1]).where(F.col("pulled_at") < CUT).isEmpty()
    for day, name, stage in ((dt.date(2026, 6, 22), "web_traffic", stage_web_traffic), (CFG.as_of, "ad_performance", stage_ad_performance)):
        landed = getattr(Tables(spark, small), name)
        expected = stage(landed.where(F.col("pulled_at") < CUT) if day < CFG.as_of else landed).rows
        found = snapshots.load_raw_snapshot(spark, f"{out}/snapshots", name, day).select(*expected.columns)
        assert found.exceptAll(expected).isEmpty() and found.count() == expected.count()


def test_refresh_without_changes_adds_nothing_and_lost_rows_start_anew(spark, small, tmp_path):
    landed = read_table(spark, small, "ad_performance")
    store = pull_store.ad_store(spark, str(tmp_path))
    assert store.refresh(landed) == store.refresh(landed) == [0]
    fewer = landed.where(F.col("pulled_at") < CUT)
    assert store.refresh(fewer) == [1]
    assert pull_store.staged_ads(store.read("rows", [1])).count() == stage_ad_performance(fewer).rows.count()
    # What a stopped refresh wrote isn't read: its log is missing.
    fewer.limit(1).write.parquet(f"{tmp_path}/ad_performance/rows/batch=2")
    assert store.refresh(fewer) == [1] and store.refresh(landed) == [1, 2]


def test_a_missing_column_is_reported_and_stops_the_run(spark, small, tmp_path):
    root = land(spark, small, tmp_path / "in", web_traffic=read_table(spark, small, "web_traffic").drop("sessions"))
    out = tmp_path / "out"
    assert attribution_run(spark, root, str(out), CFG).count() == 0
    failed = spark.read.parquet(f"{out}/quality/checks").where("name = 'columns_present' and not passed").collect()
    assert {(r.source, r.observed) for r in failed} == {("web_main", 1.0), ("web_secondary", 1.0)}
    assert {p.name for p in out.iterdir()} == {"quality"}
    assert quality_report(spark, root, str(tmp_path / "report")).first().status == "error"


def scans(df, table="web_traffic.parquet"):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation"), table in df._jdf.queryExecution().toString()


def test_checks_read_each_source_once(spark, small):
    rows = pull_store.split_web_pulls(read_table(spark, small, "web_traffic")).rows
    assert scans(pull_store.web_day_totals(rows, CFG))[0] == 1
    for job in (jobs.no_row_multiplication, jobs.input_check_suite):
        assert not scans(job(spark, small))[1]


@pytest.mark.parametrize("name", ["web_traffic", "ad_performance"])
def test_empty_landed_tables(spark, small, tmp_path, name):
    store = (pull_store.web_store(spark, str(tmp_path), CFG) if name == "web_traffic" else pull_store.ad_store(spark, str(tmp_path)))
    assert store.read("rows", store.refresh(read_table(spark, small, name).limit(0))).count() == 0


def test_full_rows_of_pulls_are_shuffled_once(spark, small):
    web, ads = read_table(spark, small, "web_traffic"), read_table(spark, small, "ad_performance")
    for rows in (pull_store.split_web_pulls(web).rows, pull_store.split_ad_pulls(ads).rows):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert not any("event_count" in line or "impressions" in line for line in plan.splitlines() if "Exchange hash" in line)


def test_tasks_do_not_grow_with_the_table(spark, small):
    web = read_table(spark, small, "web_traffic")
    plan = pull_store.split_web_pulls(web, 100_000_000).rows._jdf.queryExecution().executedPlan().toString()
    assert ", 201)" in next(line for line in plan.splitlines() if "Exchange hash" in line)


def test_sums_are_the_same_from_few_columns(spark, small):
    web = read_table(spark, small, "web_traffic")
    slim, whole = (pull_store.web_day_totals(pull_store.split_web_pulls(web, slim=s).rows, CFG) for s in (True, False))
    assert slim.exceptAll(whole).isEmpty() and slim.count() == whole.count()


def test_large_days_are_summed_in_parts(spark, small):
    web = read_table(spark, small, "web_traffic")
    repeated = web.unionByName(web)
    assert pull_store.day_sizes(repeated)[0] == 2 * web.count()
    parts = pull_store.split_web_pulls(repeated, 200_000, slim=True, day_parts=7).rows
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert any("_part" in line for line in plan.splitlines() if "Exchange hash" in line)
    sums = [pull_store.web_day_totals(rows, CFG).drop("leads") for rows in (parts, pull_store.split_web_pulls(web).rows)]
    assert sums[0].exceptAll(sums[1]).isEmpty() and sums[0].count() == sums[1].count()


def test_ad_tasks_hold_fewer_rows(spark, small):
    ads = read_table(spark, small, "ad_performance")
    plan = pull_store.split_ad_pulls(ads, 100_000_000).rows._jdf.queryExecution().executedPlan().toString()
    assert ", 1001)" in next(line for line in plan.splitlines() if "Exchange hash" in line)


def test_runs_on_sums_keep_only_the_pulls_that_count(spark, small):
    run = AttributionRun.from_sums(spark, small, CFG)
    assert run.web_days.groupBy("property_id", "date").agg(F.countDistinct("pull_day").alias("n")).where("n > 1").isEmpty()
    for table in (run.web_days, run.staged_ads):
        assert "Join" not in table._jdf.queryExecution().optimizedPlan().toString()


def test_runs_of_several_dates_share_their_sums(spark, small):
    run = AttributionRun.from_sums(spark, small, CFG)
    earlier = run.as_of(dt.date(2026, 6, 15))
    assert earlier.web_days is run.web_days and earlier.staged_ads is run.staged_ads
    alone = AttributionRun(spark, small, CFG.with_(as_of=dt.date(2026, 6, 15))).fact
    columns = ["period", "market", "channel", "sessions", "clicks"]
    assert earlier.fact.select(columns).exceptAll(alone.select(columns)).isEmpty() and earlier.fact.count() == alone.count()


@pytest.mark.parametrize("name", ["unclassified_rate", "unclassified_trend"])
def test_unclassified_shares_read_sums(spark, small, name):
    found = getattr(jobs, name)(spark, small)
    assert not scans(found)[1]
    run = AttributionRun(spark, small, CFG)
    main, _ = quality.split_web_by_pinning(run.staged_web, run.properties)
    assert found.exceptAll(getattr(quality, name)(main, run.staged_ads, CFG)).isEmpty() and not found.isEmpty()


def test_dealt_rows_are_read_in_small_tasks(spark, small, monkeypatch):
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 10_000)
    whole, dealt = (read(spark, small, "web_traffic") for read in (read_table, tables.read_in_small_tasks))
    assert dealt.rdd.getNumPartitions() > whole.rdd.getNumPartitions()
    assert dealt.exceptAll(whole).isEmpty() and dealt.count() == whole.count()
    assert dealt.sparkSession is spark and spark.conf.get("spark.sql.files.maxPartitionBytes") == setting
    assert "Union" not in dealt._jdf.queryExecution().optimizedPlan().toString()


def test_runs_on_sums_can_leave_out_other_dates(spark, small):
    window = reporting_window(CFG.as_of, CFG.cadence, CFG.periods)
    run, whole = AttributionRun.from_sums(spark, small, CFG, window), AttributionRun.from_sums(spark, small, CFG)
    for part, all_days in ((run.web_days, whole.web_days), (run.staged_ads, whole.staged_ads)):
        assert 0 < part.count() == all_days.where(F.col("date").between(*window)).count() < all_days.count()
