"""The scheduled attribution run, weekly or monthly.

Stages the landed sources, checks them, builds the costed and attributed
fact and writes every output of the run under one folder:

    <out>/staged/{web_traffic,ad_performance}/...             staged tables, see ``pull_store``
    <out>/snapshots/...                                       see ``snapshots``
    <out>/fact/run_date=.../                                  attributed fact
    <out>/kpis/<grain>/run_date=.../                          four KPI grains
    <out>/trends/<name>/run_date=.../                         four trend tables
    <out>/bundle/run_date=.../                                KPI bundle (JSON)
    <out>/quality/{checks,summary}/run_date=.../              quality report

A run stages only the pulls that landed since the last one, and builds everything from
their sums for each day. Every dated output replaces only its run date. Check results are tiny and
are collected at each gate; an error stops the run after the quality report,
before any later output is written.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachbook.config import RunConfig
from reachbook.operators import allocate, facts, quality
from reachbook.plans import snapshots
from reachbook.plans.bundle import bundle_values, kpi_bundle
from reachbook.plans.pull_store import WEB_DAY, ad_store, latest_pulls, staged_ads, staged_web, web_store
from reachbook.plans.run import AttributionRun
from reachbook.plans.storage import folder_for, replace_dated, shared_root
from reachbook.sources.tables import read_in_small_tasks, read_table, with_declared_columns


def _write_dated(df: DataFrame, path: str, cfg: RunConfig) -> None:
    replace_dated(df, path, cfg.as_of)


def _write_quality(spark: SparkSession, out: str, results: DataFrame, cfg: RunConfig) -> dict:
    records = results.select(
        "stage",
        "source",
        "name",
        "passed",
        "severity",
        "observed",
        F.coalesce(F.col("detail"), F.to_json(F.struct(F.col("observed")))).alias("detail"),
    )
    _write_dated(records, f"{out}/quality/checks", cfg)
    # The checks are computed once; everything else is read from what was saved.
    saved = spark.read.parquet(f"{out}/quality/checks/run_date={cfg.as_of.isoformat()}")
    replace_dated(saved, f"{out}/quality/records_json", cfg.as_of, fmt="json")
    summary = quality.quality_summary(saved)
    _write_dated(summary, f"{out}/quality/summary", cfg)
    return summary.first().asDict()


def _with_detail(df: DataFrame) -> DataFrame:
    return df.withColumn("detail", F.lit(None).cast("string")) if "detail" not in df.columns else df


def ingestion_checks(run: AttributionRun) -> DataFrame:
    """The declared input checks of every source, as check records."""
    web = quality.tag_pinned(run.web_days, run.properties)
    return quality.input_check_suite(web, run.staged_ads, run.outcomes, run.cfg, run.landed)


def transform_checks(spark: SparkSession, run: AttributionRun, attributed: DataFrame) -> DataFrame:
    """Row guards around classification and costing, and the lead-share check."""
    cfg = run.cfg
    dropped = quality.classification_drop(
        spark,
        [facts.days_with_market(run.web_days, run.properties), facts.ads_with_market(run.staged_ads, cfg), run.outcomes],
        cfg.drop_tolerance,
    )
    multiplied = quality.no_row_multiplication(spark, run.fact, run.costed, cfg.multiplication_factor)
    shares = quality.shares_sum_to_one(allocate.with_online_lead_share(attributed, cfg), cfg.share_tolerance)
    return (
        quality.as_results(dropped, "transform", "all", "no_rows_dropped", ["before_rows", "after_rows", "drop_rate"], "drop_rate")
        .unionByName(
            quality.as_results(multiplied, "transform", "fact", "no_row_multiplication", ["before_rows", "after_rows"], "after_rows")
        )
        .unionByName(
            quality.as_results(shares, "transform", "attributed", "shares_sum_to_one", ["groups", "failing_groups"], "failing_groups")
        )
    )


def output_checks(run: AttributionRun) -> DataFrame:
    """Headline KPI checks on the overview row, as check records."""
    return _with_detail(quality.output_checks(run.overview)).select(
        F.lit("output").alias("stage"), F.lit("kpis").alias("source"), "name", "passed", "severity", "observed", "detail"
    )


def check_records(spark: SparkSession, run: AttributionRun) -> DataFrame:
    """Every check of a run: ingestion, transform and output, with stage, source, name and detail."""
    ingestion = _with_detail(ingestion_checks(run).drop("seq", "first_failure"))
    return ingestion.unionByName(transform_checks(spark, run, run.attributed)).unionByName(output_checks(run))


def quality_report(spark: SparkSession, root: str, out: str, cfg: RunConfig | None = None) -> DataFrame:
    """Write every check record of a run and its summary under ``out``; return the summary.

    The summary counts checks, failed errors and failed warnings; its status
    is ``error``, ``warning`` or ``ok``. A run must stop when it is ``error``.
    """
    cfg = cfg or RunConfig()
    run = AttributionRun.from_sums(spark, root, cfg)
    _write_quality(spark, out.rstrip("/"), check_records(spark, run), cfg)
    return spark.read.parquet(f"{out.rstrip('/')}/quality/summary").filter(
        F.col("run_date") == F.lit(cfg.as_of)
    ).select("checks", "errors", "warnings", "status")


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The quality report of the default weekly run, written under the session's shared folder."""
    return quality_report(spark, root, f"{shared_root(spark)}/quality/{folder_for(root)}")


def staged_run(spark: SparkSession, root: str, folder: str, cfg: RunConfig) -> tuple[AttributionRun, dict[str, DataFrame]]:
    """Bring the staged tables in ``folder`` up to date with what landed; a run on them, and the batches it is made of."""
    stores = {"web_traffic": web_store(spark, folder, cfg), "ad_performance": ad_store(spark, folder)}
    batches: dict[str, list[int]] = {}

    def refresh(name: str) -> None:
        batches[name] = stores[name].refresh(with_declared_columns(read_in_small_tasks(spark, root, name), name))

    run_concurrently([lambda name=name: refresh(name) for name in stores])
    run = AttributionRun(
        spark,
        root,
        cfg,
        staged_web=staged_web(stores["web_traffic"].read("rows", batches["web_traffic"]), len(batches["web_traffic"])),
        staged_ads=staged_ads(stores["ad_performance"].read("rows", batches["ad_performance"])),
        web_days=latest_pulls(stores["web_traffic"].read("totals", batches["web_traffic"]), WEB_DAY),
        materialize=False,
    )
    listed = {
        name: spark.createDataFrame([(f"{store.path}/rows/batch={b}",) for b in batches[name]], "path string")
        for name, store in stores.items()
    }
    return run, listed


def attribution_run(
    spark: SparkSession,
    root: str,
    out: str,
    cfg: RunConfig | None = None,
    fresh_at: dt.datetime | None = None,
) -> DataFrame:
    """Run one attribution pass over the landed tables in ``root``; write outputs under ``out``.

    Returns the attributed fact of the run, or no rows when a check of
    severity error failed. With ``fresh_at`` the extraction log is checked first,
    and a stale or failed source stops the run before anything is written.
    """
    cfg = cfg or RunConfig()
    if fresh_at is not None:
        quality.require_fresh(read_table(spark, root, "extract_runs"), fresh_at)
    out = out.rstrip("/")
    landed = AttributionRun(spark, root, cfg).landed
    if any(quality.missing_columns(role, fields) for role, fields in landed.items()):
        incomplete = ingestion_checks(AttributionRun.from_sums(spark, root, cfg))
        _write_quality(spark, out, _with_detail(incomplete.drop("seq", "first_failure")), cfg)
        return _empty_attributed(spark)

    run, batches = staged_run(spark, root, f"{out}/staged", cfg)
    ingestion = ingestion_checks(run)
    checks = _with_detail(ingestion.drop("seq", "first_failure"))
    if not ingestion.filter(~F.col("passed") & (F.col("severity") == quality.ERROR)).isEmpty():
        _write_quality(spark, out, checks, cfg)
        return _empty_attributed(spark)

    fact_path = f"{out}/fact"
    run_concurrently(
        [
            lambda: snapshots.write_stage_snapshot(
                f"{out}/snapshots",
                cfg.as_of,
                raw={**batches, "outcome_reports": run.outcomes},
            ),
            lambda: _write_dated(run.attributed, fact_path, cfg),
        ]
    )
    attributed = spark.read.parquet(f"{fact_path}/run_date={cfg.as_of.isoformat()}")
    run.__dict__["attributed"] = attributed

    checks = checks.unionByName(transform_checks(spark, run, attributed)).unionByName(output_checks(run))
    summary = _write_quality(spark, out, checks, cfg)
    if summary["status"] == "error":
        return _empty_attributed(spark)

    kpi_tables = run.kpi_tables()
    trend_tables = run.trend_tables()
    writes = [lambda: snapshots.write_stage_snapshot(f"{out}/snapshots", cfg.as_of, transformed=attributed)]
    writes += [lambda n=n, df=df: _write_dated(df, f"{out}/kpis/{n}", cfg) for n, df in kpi_tables.items()]
    writes += [lambda n=n, df=df: _write_dated(df, f"{out}/trends/{n}", cfg) for n, df in trend_tables.items()]
    writes.append(lambda: replace_dated(kpi_bundle(spark, run), f"{out}/bundle", cfg.as_of, fmt="text"))
    run_concurrently(writes)
    return attributed


def export_kpi_bundle(spark: SparkSession, root: str, out: str | None = None, cfg: RunConfig | None = None) -> DataFrame:
    """Write the run's KPI document under ``out`` (by default the session's shared folder) and list its values."""
    cfg = cfg or RunConfig()
    run = AttributionRun(spark, root, cfg)
    replace_dated(kpi_bundle(spark, run), out or f"{shared_root(spark)}/bundle/{folder_for(root)}", cfg.as_of, fmt="text")
    return bundle_values(run)


def run_concurrently(actions: list, workers: int = 4) -> None:
    """Submit independent Spark writes from a few threads so small jobs overlap.

    Each output is small and read from the same written fact, so running
    them side by side keeps the executors busy instead of paying each job's
    scheduling latency in turn. The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(action) for action in actions]:
            future.result()


def _empty_attributed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], allocate.attributed_schema())


def weekly_attribution_run(spark: SparkSession, root: str) -> DataFrame:
    """The weekly run as of 2026-06-29 over 13 weeks, written under the session's shared folder."""
    cfg = RunConfig()
    return attribution_run(spark, root, f"{shared_root(spark)}/attribution/{folder_for(root)}/weekly", cfg)


def monthly_attribution_run(spark: SparkSession, root: str) -> DataFrame:
    """The monthly run as of 2026-06-29 over 13 months, written under the session's shared folder."""
    cfg = RunConfig(cadence="monthly")
    return attribution_run(spark, root, f"{shared_root(spark)}/attribution/{folder_for(root)}/monthly", cfg)


def write_stage_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the staged sources and attributed fact of the default run; read the fact back."""
    cfg = RunConfig()
    store = f"{shared_root(spark)}/snapshots/{folder_for(root)}"
    run, batches = staged_run(spark, root, f"{store}/staged", cfg)
    snapshots.write_stage_snapshot(
        store, cfg.as_of, raw={**batches, "outcome_reports": run.outcomes}, transformed=run.attributed
    )
    return snapshots.load_snapshot(spark, store, cfg.as_of)
