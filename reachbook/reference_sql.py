"""Reference SQL (DuckDB) for the jobs, used to test them.

Each reference query is a ``.sql`` file beside the code it checks
(``sources/sql``, ``operators/sql``). Queries over the staged tables, the
flattened or conformed web rows, or the attributed fact begin with the shared
common table expressions of ``staged_sources.sql``, ``landed_web.sql`` and
``attributed_fact.sql``; they run over the landed tables registered as views
under their own names, with the default run parameters (as of 2026-06-29,
weekly, 13 periods).
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
SOURCES = HERE / "sources" / "sql"
OPERATORS = HERE / "operators" / "sql"

# Query name -> (folder of its final select, shared expressions it needs).
REFERENCE = {
    "stage_web_traffic": (SOURCES, ("staged",)),
    "stage_ad_performance": (SOURCES, ("staged",)),
    "load_outcome_reports": (SOURCES, ("staged",)),
    "conform_web_export": (SOURCES, ("landed",)),
    "union_web_sources": (SOURCES, ("staged", "landed")),
    "flag_branded": (SOURCES, ()),
    "map_channel": (SOURCES, ()),
    "classify_market": (SOURCES, ()),
    "aggregate_web": (OPERATORS, ("staged", "fact")),
    "aggregate_ads": (OPERATORS, ("staged", "fact")),
    "build_fact": (OPERATORS, ("staged", "fact")),
    "allocate_fee": (OPERATORS, ("staged", "fact")),
    "online_lead_share": (OPERATORS, ("staged", "fact")),
    "attribute_outcomes": (OPERATORS, ("staged", "fact")),
    "select_reporting_month": (OPERATORS, ("staged", "fact")),
    "kpi_overview": (OPERATORS, ("staged", "fact")),
    "kpi_by_market": (OPERATORS, ("staged", "fact")),
    "kpi_by_channel": (OPERATORS, ("staged", "fact")),
    "trend_monthly": (OPERATORS, ("staged", "fact")),
    "trend_weekly": (OPERATORS, ("staged", "fact")),
    "trend_channel_month": (OPERATORS, ("staged", "fact")),
    "trend_market_month": (OPERATORS, ("staged",)),
    "channel_mix": (OPERATORS, ("staged", "fact")),
    "fact_profile": (OPERATORS, ("staged", "fact")),
    "flag_anomalies": (OPERATORS, ("staged", "fact")),
    "kpi_by_market_channel": (OPERATORS, ("staged", "fact")),
    "attach_outcomes": (OPERATORS, ("staged", "fact")),
    "prefer_reported_totals": (OPERATORS, ("staged", "fact")),
    "cpl_vs_benchmark": (OPERATORS, ("staged", "fact")),
    "period_deltas": (OPERATORS, ("staged", "fact")),
    "funnel": (OPERATORS, ("staged", "fact")),
    "kpi_grid": (OPERATORS, ("staged", "fact")),
    "drilldown_series": (OPERATORS, ("staged", "fact")),
    "campaign_drilldown": (OPERATORS, ("staged",)),
    "cpc_heatmap": (OPERATORS, ("staged", "fact")),
    "referral_composition": (SOURCES, ()),
    "market_allowlist": (SOURCES, ("staged",)),
    "date_gaps": (SOURCES, ("staged",)),
    "source_freshness_gate": (SOURCES, ()),
    "flatten_web_report": (SOURCES, ("landed",)),
    "bucket_period": (SOURCES, ("staged",)),
    "filter_reporting_window": (SOURCES, ("staged",)),
    "filter_lookback": (SOURCES, ("staged",)),
    "union_ad_accounts": (SOURCES, ("staged",)),
    "market_match_rate": (SOURCES, ("staged",)),
    "unclassified_rate": (SOURCES, ("staged",)),
    "unclassified_values": (SOURCES, ("staged",)),
    "referral_share_check": (SOURCES, ()),
    "input_check_suite": (SOURCES, ("staged",)),
    "shares_sum_to_one": (OPERATORS, ("staged", "fact")),
    "no_row_multiplication": (OPERATORS, ("staged", "fact")),
    "output_checks": (OPERATORS, ("staged", "fact")),
    "roi_swing_check": (OPERATORS, ("staged", "fact")),
    "attribute_direct": (OPERATORS, ("staged", "fact")),
    "no_rows_dropped": (OPERATORS, ("staged",)),
    "exceptions": (OPERATORS, ("staged", "fact")),
    "late_data_restatement": (OPERATORS, ("staged",)),
    "weekly_attribution_run": (OPERATORS, ("staged", "fact")),
    "write_stage_snapshot": (OPERATORS, ("staged", "fact")),
    "suggest_markets": (OPERATORS, ("staged",)),
    "explain_cpnp_change": (OPERATORS, ("staged", "fact")),
    "metric_outliers": (OPERATORS, ("staged",)),
    "match_leads_to_patients": (OPERATORS, ()),
}

SHARED = {
    "staged": SOURCES / "staged_sources.sql",
    "landed": SOURCES / "landed_web.sql",
    "fact": OPERATORS / "attributed_fact.sql",
}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_query(name: str) -> str:
    folder, shared = REFERENCE[name]
    final = _strip_comments((folder / f"{name}.sql").read_text())
    if not shared:
        return final
    ctes = ",\n".join(_strip_comments(SHARED[s].read_text()) for s in shared)
    if final[:5].upper() == "WITH ":
        # The final query's own expressions continue the shared list.
        return f"WITH {ctes},\n{final[5:]}"
    return f"WITH {ctes}\n{final}"


def reference_queries() -> dict[str, str]:
    return {name: reference_query(name) for name in REFERENCE}
