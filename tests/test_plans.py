"""Physical plans stay on the JVM and read only what they need."""

import re

import pytest

from reachbook import jobs
from reachbook.sources import staging
from reachbook.sources.tables import Tables

REPORTS_ON_FEW_COLUMNS = [
    "whole_word_market_impact",
    "lead_reconciliation",
    "bucket_period",
    "unclassified_trend",
    "unclassified_rate",
    "no_rows_dropped",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_core_jobs(spark, small):
    for name in ("attribute_outcomes", "kpi_overview", "kpi_by_market", "input_check_suite", "flatten_web_report", "cpc_heatmap"):
        text = plan(getattr(jobs, name)(spark, small))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in text, (name, node)


def test_scans_read_only_needed_columns(spark, small):
    text = plan(jobs.market_match_rate(spark, small))
    ad_scan = [line for line in text.splitlines() if "ad_performance" in line and "ReadSchema" in line]
    assert ad_scan
    assert "impressions" not in ad_scan[0] or "cost_micros" in ad_scan[0]
    text = plan(jobs.map_channel(spark, small))
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "ReadSchema: struct<channel_group:string>" in scan


def test_staging_and_fact_aggregate_before_shuffling(spark, small):
    staged = plan(staging.stage_web_traffic(Tables(spark, small).web_traffic).rows)
    assert "partial_max" in staged
    fact = plan(jobs.build_fact(spark, small))
    assert "partial_sum" in fact
    # The latest-pull keys are joined back with a semi join, never by shuffling a window over raw rows.
    assert "LeftSemi" in staged and "Window" not in staged


def test_reports_read_the_checkpointed_fact(spark, small):
    text = plan(jobs.kpi_by_market(spark, small))
    assert "web_traffic.parquet" not in text and "ad_performance.parquet" not in text


@pytest.mark.parametrize("name", REPORTS_ON_FEW_COLUMNS)
def test_only_columns_in_use_are_shuffled(spark, small, name):
    query = getattr(jobs, name)(spark, small)._jdf.queryExecution()
    steps = spark._jvm.PythonSQLUtils.explainString(query, "formatted").split("\n\n")
    shuffled = [step for step in steps if re.match(r"\s*\(\d+\) Exchange", step)]
    assert shuffled and not any("medium#" in step or "event_count#" in step for step in shuffled)
