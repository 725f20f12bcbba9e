"""Data-quality checks as DataFrames of results.

A check result is a row ``(stage, source, name, passed, severity, observed)``.
Checks of one source share a single aggregate pass over it: each check is an
aggregate expression plus a rule on its value, so adding a check adds a
column to one scan rather than another scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachbook.config import UNCLASSIFIED, RunConfig
from reachbook.functions.expressions import classify_market, strip_all, with_period_columns

ERROR = "error"
WARNING = "warning"

# Columns each source role must carry before any other check can run.
REQUIRED_COLUMNS = {
    "web": ("date", "channel_group", "city", "sessions", "conversions"),
    "ads": ("date", "campaign_name", "clicks", "impressions", "cost", "conversions"),
    "outcomes": (
        "year",
        "month",
        "market",
        "new_patients_online",
        "total_leads",
        "paid_conversions",
        "organic_conversions",
    ),
}


@dataclass(frozen=True)
class Check:
    """An aggregate ``observed`` value and the rule it must meet."""

    name: str
    severity: str
    observed: Column
    rule: object  # Column -> Column

    def result_fields(self, alias: str) -> list[Column]:
        value = F.col(alias)
        return [
            F.lit(self.name).alias("name"),
            F.coalesce(self.rule(value), F.lit(True)).alias("passed"),
            F.lit(self.severity).alias("severity"),
            value.cast("double").alias("observed"),
        ]


def _rows(where: Column | None) -> Column:
    return F.lit(True) if where is None else F.coalesce(where, F.lit(False))


#: Where the landed ad table holds the required columns.
LANDED_AS = {
    "ads": {
        "date": "segments.date",
        "campaign_name": "campaign.name",
        "clicks": "metrics.clicks",
        "impressions": "metrics.impressions",
        "cost": "metrics.cost_micros",
        "conversions": "metrics.conversions",
    }
}


def missing_columns(role: str, landed: set[str]) -> list[str]:
    """Required columns that the ``landed`` files of a source lack."""
    names = LANDED_AS.get(role, {})
    return [c for c in REQUIRED_COLUMNS.get(role, ()) if names.get(c, c) not in landed]


def columns_present(df: DataFrame, role: str, landed: set[str] | None = None) -> Check:
    """Required columns that ``df`` lacks, or that the ``landed`` files lacked before staging filled them."""
    if landed is None:
        missing = [c for c in REQUIRED_COLUMNS.get(role, ()) if c not in df.columns]
    else:
        missing = missing_columns(role, landed)
    return Check("columns_present", ERROR, F.lit(len(missing)), lambda v: v == 0)


#: Sums for each day say in this column how many rows they stand for.
ROW_COUNT = "row_count"


def counted(df: DataFrame, where: Column | None = None) -> Column:
    """How many rows ``df`` has or stands for (those meeting ``where``, when given)."""
    if ROW_COUNT not in df.columns:
        return F.count_if(_rows(where))
    return F.coalesce(F.sum(F.when(_rows(where), F.col(ROW_COUNT))), F.lit(0))


def row_count_min(minimum: int, rows: Column) -> Check:
    """At least ``minimum`` rows, counted by ``rows``."""
    return Check("row_count_min", ERROR, rows, lambda v: v >= minimum)


def date_continuity(date_col: str = "date", where: Column | None = None) -> Check:
    """Days with no rows between the first and last date; fewer than two dates pass."""
    d = F.when(_rows(where), F.col(date_col))
    gaps = F.when(
        F.countDistinct(d) >= 2,
        F.datediff(F.max(d), F.min(d)) + 1 - F.countDistinct(d),
    ).otherwise(F.lit(0))
    return Check("date_continuity", WARNING, gaps, lambda v: v == 0)


def no_null_dates(date_col: str = "date", where: Column | None = None) -> Check:
    return Check("no_null_dates", ERROR, F.count_if(_rows(where) & F.col(date_col).isNull()), lambda v: v == 0)


def non_negative(name: str, col: str) -> Check:
    return Check(name, ERROR, F.count_if(F.col(col) < 0), lambda v: v == 0)


def market_match(cfg: RunConfig, name_col: str = "campaign_name") -> Check:
    matched = classify_market(name_col, cfg.markets, cfg.whole_word_markets) != F.lit(UNCLASSIFIED)
    rate = F.avg(F.when(matched, 1.0).otherwise(0.0))
    return Check("market_extractable", WARNING, rate, lambda v: F.coalesce(v > 0, F.lit(False)))


def market_allowed(cfg: RunConfig) -> Check:
    outside = F.when(F.col("market").isNotNull() & ~F.col("market").isin(*cfg.market_ids), F.col("market"))
    return Check("market_in_allowlist", WARNING, F.count_distinct(outside), lambda v: v == 0)


def named_checks(specs: list, df: DataFrame, role: str, cfg: RunConfig) -> list[Check]:
    """Checks from declared names, each a name or a ``{name: argument}`` pair, in order.

    An unknown name is an error, so a misspelt check never passes silently.
    """
    factories = {
        "columns_present": lambda arg: columns_present(df, role),
        "row_count_min": lambda arg: row_count_min(int(arg), counted(df)),
        "date_continuity": lambda arg: date_continuity(),
        "no_null_dates": lambda arg: no_null_dates(),
        "cost_non_negative": lambda arg: non_negative("cost_non_negative", "cost"),
        "conversions_non_negative": lambda arg: non_negative("conversions_non_negative", "conversions"),
        "market_extractable": lambda arg: market_match(cfg),
        "new_patients_non_negative": lambda arg: non_negative("new_patients_non_negative", "new_patients_online"),
        "market_in_allowlist": lambda arg: market_allowed(cfg),
    }
    checks = []
    for spec in specs:
        name, arg = next(iter(spec.items())) if isinstance(spec, dict) else (spec, None)
        if name not in factories:
            raise ValueError(f"unknown check {name!r}; known checks: {sorted(factories)}")
        checks.append(factories[name](arg))
    return checks


def run_check_suites(
    df: DataFrame, stage: str, suites: list[tuple[str, list[Check]]], by: tuple[str, ...] = ()
) -> DataFrame:
    """Evaluate several sources' checks over ``df`` in one aggregate; one row per check, in order.

    Sources that are slices of one table (rows meeting a condition) pass
    checks built with that condition, so the table is read once for all.
    ``by`` names key columns, such as a run date, whose values are checked apart.
    """
    aggs, results = [], []
    for source, checks in suites:
        for i, check in enumerate(checks):
            alias = f"_obs_{source}_{check.name}"
            aggs.append(check.observed.alias(alias))
            results.append(
                F.struct(F.lit(source).alias("source"), F.lit(i + 1).alias("seq"), *check.result_fields(alias))
            )
    return df.groupBy(*by).agg(*aggs).select(*by, F.inline(F.array(*results))).select(
        *by, F.lit(stage).alias("stage"), "source", "seq", "name", "passed", "severity", "observed"
    )


def run_checks(df: DataFrame, stage: str, source: str, checks: list[Check], by: tuple[str, ...] = ()) -> DataFrame:
    """Evaluate one source's ``checks`` over ``df`` in one aggregate; one result row per check, in order."""
    return run_check_suites(df, stage, [(source, checks)], by)


def with_first_failure(results: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Marks each source's first failing check in declared order."""
    first = F.min(F.when(~F.col("passed"), F.col("seq"))).over(Window.partitionBy(*by, "stage", "source"))
    return results.withColumn("first_failure", F.coalesce(F.col("seq") == first, F.lit(False)))


def input_check_suite(
    web: DataFrame,
    ads: DataFrame,
    outcomes: DataFrame,
    cfg: RunConfig,
    landed: dict[str, set[str]] | None = None,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """The declared input checks per source, every result plus the first failure.

    ``landed`` names the columns of the files behind web, ads and outcomes, when
    missing ones have been filled with nulls.

    ``web`` carries a boolean ``pinned`` column (see :func:`tag_pinned`):
    unpinned rows are source ``web_main``, pinned rows ``web_secondary``; both
    are checked in one aggregate over ``web``, which may hold staged rows or sums for each day.
    """
    landed = landed or {}
    main = ~F.col("pinned")
    secondary = F.col("pinned")
    suites = [
        run_check_suites(
            web,
            "ingestion",
            [
                (
                    "web_main",
                    [
                        columns_present(web, "web", landed.get("web")),
                        row_count_min(100, counted(web, main)),
                        date_continuity(where=main),
                        no_null_dates(where=main),
                    ],
                ),
                (
                    "web_secondary",
                    [
                        columns_present(web, "web", landed.get("web")),
                        row_count_min(20, counted(web, secondary)),
                        date_continuity(where=secondary),
                    ],
                ),
            ],
            by,
        ),
        run_checks(
            ads,
            "ingestion",
            "ads",
            [
                columns_present(ads, "ads", landed.get("ads")),
                non_negative("cost_non_negative", "cost"),
                non_negative("conversions_non_negative", "conversions"),
                market_match(cfg),
            ],
            by,
        ),
        run_checks(
            outcomes,
            "ingestion",
            "outcomes",
            [
                columns_present(outcomes, "outcomes", landed.get("outcomes")),
                non_negative("new_patients_non_negative", "new_patients_online"),
                market_allowed(cfg),
            ],
            by,
        ),
    ]
    out = suites[0]
    for s in suites[1:]:
        out = out.unionByName(s)
    return with_first_failure(out, by).withColumn("seq", F.col("seq").cast("int"))


def tag_pinned(staged_web: DataFrame, properties: DataFrame) -> DataFrame:
    """Staged web rows with ``pinned``: whether their property is pinned to a market."""
    pins = properties.select("property_id", F.col("market_override").isNotNull().alias("pinned"))
    return staged_web.join(pins, "property_id", "left").withColumn("pinned", F.coalesce("pinned", F.lit(False)))


def split_web_by_pinning(staged_web: DataFrame, properties: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged web rows of unpinned properties and of properties pinned to a market."""
    pins = properties.select("property_id", "market_override")
    joined = staged_web.join(pins, "property_id", "left")
    main = joined.filter(F.col("market_override").isNull()).drop("market_override")
    secondary = joined.filter(F.col("market_override").isNotNull()).drop("market_override")
    return main, secondary


def date_gaps(staged_web: DataFrame) -> DataFrame:
    """Days strictly between each property's first and last date that have no rows."""
    days = staged_web.select("property_id", "date").distinct()
    spans = days.groupBy("property_id").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    candidates = spans.filter(F.datediff("_last", "_first") >= 2).select(
        "property_id",
        F.explode(
            F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1), F.expr("INTERVAL 1 DAY"))
        ).alias("missing_date"),
    )
    return candidates.join(
        days.withColumnRenamed("date", "missing_date"), ["property_id", "missing_date"], "left_anti"
    )


def market_match_rate(staged_ads: DataFrame, cfg: RunConfig) -> DataFrame:
    matched = classify_market("campaign_name", cfg.markets, cfg.whole_word_markets) != F.lit(UNCLASSIFIED)
    agg = staged_ads.agg(F.count(F.lit(1)).alias("rows"), F.count_if(matched).alias("matched_rows"))
    return agg.select(
        "rows",
        "matched_rows",
        F.when(F.col("rows") > 0, F.col("matched_rows") / F.col("rows")).alias("match_rate"),
        (F.col("matched_rows") > 0).alias("passed"),
        F.lit(WARNING).alias("severity"),
    )


def market_allowlist(outcomes: DataFrame, cfg: RunConfig) -> DataFrame:
    return (
        outcomes.filter(F.col("market").isNotNull() & ~F.col("market").isin(*cfg.market_ids))
        .groupBy("market")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def no_rows_dropped(spark: SparkSession, before: list[DataFrame], after: list[DataFrame], tolerance: float) -> DataFrame:
    """Share of rows lost between two sets of frames, against a tolerance (error)."""
    before_rows = _total_rows(before)
    after_rows = _total_rows(after)
    rate = F.when(before_rows > 0, (before_rows - after_rows) / before_rows).otherwise(F.lit(0.0))
    return spark.range(1).select(
        before_rows.alias("before_rows"),
        after_rows.alias("after_rows"),
        rate.alias("drop_rate"),
        (rate <= tolerance).alias("passed"),
        F.lit(ERROR).alias("severity"),
    )


def classification_drop(spark: SparkSession, classified: list[DataFrame], tolerance: float) -> DataFrame:
    """:func:`no_rows_dropped` around market classification, reading each source once.

    Each frame carries the ``market`` its rows were given: its rows before
    classification are all its rows, those after are the rows that came out
    with a market, and both are counted by one aggregate over the frame.
    """
    before_rows = F.lit(0).cast("long")
    after_rows = F.lit(0).cast("long")
    for df in classified:
        counts = df.select(F.struct(counted(df).alias("b"), counted(df, F.col("market").isNotNull()).alias("a"))).scalar()
        before_rows = before_rows + counts["b"]
        after_rows = after_rows + counts["a"]
    return spark.range(1).select(*drop_verdict(before_rows, after_rows, tolerance))


def drop_verdict(before: Column, after: Column, tolerance: float) -> list[Column]:
    """Columns of a row-drop check from the rows before and after."""
    rate = F.when(before > 0, (before - after) / before).otherwise(F.lit(0.0))
    verdict = (rate <= tolerance).alias("passed")
    return [before.alias("before_rows"), after.alias("after_rows"), rate.alias("drop_rate"), verdict, F.lit(ERROR).alias("severity")]


def multiplication_verdict(before: Column, after: Column, factor: float) -> list[Column]:
    """Columns of a row-multiplication check from the rows before and after."""
    passed = ~((before > 0) & (after > 0) & (after > F.lit(factor) * before))
    return [before.alias("before_rows"), after.alias("after_rows"), passed.alias("passed"), F.lit(ERROR).alias("severity")]


def _total_rows(frames: list[DataFrame]) -> Column:
    total = F.lit(0).cast("long")
    for df in frames:
        total = total + df.select(F.count(F.lit(1))).scalar()
    return total


def no_row_multiplication(spark: SparkSession, before: DataFrame, after: DataFrame, factor: float) -> DataFrame:
    b = before.select(F.count(F.lit(1))).scalar()
    a = after.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(*multiplication_verdict(b, a, factor))


def shares_sum_to_one(shares: DataFrame, tolerance: float, by: tuple[str, ...] = ()) -> DataFrame:
    groups = shares.groupBy(*by, "period", "market").agg(F.sum("online_lead_share").alias("_s"))
    failing = F.abs(F.col("_s") - 1.0) > tolerance
    counts = groups.groupBy(*by).agg(F.count(F.lit(1)).alias("groups"), F.count_if(failing).alias("failing_groups"))
    return counts.select(
        *by,
        "groups",
        "failing_groups",
        (F.col("failing_groups") == 0).alias("passed"),
        F.lit(WARNING).alias("severity"),
    )


def output_checks(overview: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Headline checks on the rounded overview row; both pass when there is no row."""
    one = overview.groupBy(*by).agg(
        F.max("cost_per_online_new_patient").alias("_cpnp"),
        F.max(F.col("online_new_patients") - F.col("total_leads")).alias("_excess"),
    )
    return one.select(
        *by,
        F.inline(
            F.array(
                F.struct(
                    F.lit("cost_per_outcome_positive").alias("name"),
                    F.coalesce(F.col("_cpnp") > 0, F.lit(True)).alias("passed"),
                    F.lit(ERROR).alias("severity"),
                    F.col("_cpnp").alias("observed"),
                ),
                F.struct(
                    F.lit("outcomes_lte_leads").alias("name"),
                    F.coalesce(F.col("_excess") <= 0, F.lit(True)).alias("passed"),
                    F.lit(ERROR).alias("severity"),
                    F.col("_excess").cast("double").alias("observed"),
                ),
            )
        )
    )


def _unclassified(df: DataFrame, value: str, cfg: RunConfig) -> Column:
    """Whether ``value`` gives no market; sums for each day hold the market of their cities already."""
    market = F.col("city_market") if value not in df.columns else classify_market(value, cfg.markets, cfg.whole_word_markets)
    return market == F.lit(UNCLASSIFIED)


def unclassified_rate(web_main: DataFrame, staged_ads: DataFrame, cfg: RunConfig) -> DataFrame:
    """Share of rows per source whose market is unclassified, warning above the tolerance.

    ``web_main`` holds staged rows or sums for each day.
    """

    def rate(df: DataFrame, source: str, value: str) -> DataFrame:
        miss = _unclassified(df, value, cfg)
        return df.agg(counted(df).alias("rows"), counted(df, miss).alias("unclassified_rows")).select(
            F.lit(source).alias("source"), "rows", "unclassified_rows"
        )

    both = rate(web_main, "web", "city").unionByName(rate(staged_ads, "ads", "campaign_name"))
    r = F.when(F.col("rows") > 0, F.col("unclassified_rows") / F.col("rows"))
    return both.select(
        "source",
        "rows",
        "unclassified_rows",
        r.alias("rate"),
        ((F.col("rows") == 0) | (r <= cfg.unclassified_tolerance)).alias("passed"),
        F.lit(WARNING).alias("severity"),
    )


def unclassified_trend(web_main: DataFrame, staged_ads: DataFrame, cfg: RunConfig) -> DataFrame:
    """Weekly share of rows per source whose market is unclassified, with its change from the week before.

    ``web_main`` holds staged rows or sums for each day.
    """

    def days(df: DataFrame, source: str, value: str) -> DataFrame:
        miss = _unclassified(df, value, cfg)
        return df.groupBy(F.lit(source).alias("source"), "date").agg(
            counted(df).alias("rows"), counted(df, miss).alias("unclassified_rows")
        )

    both = days(web_main, "web", "city").unionByName(days(staged_ads, "ads", "campaign_name"))
    per_week = (
        with_period_columns(both, "weekly").groupBy("source", "period", "period_start")
        .agg(F.sum("rows").alias("rows"), F.sum("unclassified_rows").alias("unclassified_rows"))
        .withColumn("rate", F.col("unclassified_rows") / F.col("rows"))
    )
    # One row for each week of a source, so the ordered window stays small.
    before = F.lag(F.struct("period_start", "rate")).over(Window.partitionBy("source").orderBy("period_start"))
    adjacent = F.date_add(F.col("_before.period_start"), 7) == F.col("period_start")
    return per_week.withColumn("_before", before).select(
        *per_week.columns, F.when(adjacent, F.col("rate") - F.col("_before.rate")).alias("rate_change")
    )


def whole_word_market_impact(web_main: DataFrame, staged_ads: DataFrame, cfg: RunConfig) -> DataFrame:
    """Rows, traffic, leads and spend by the market they have now and the one whole-word tokens would give."""
    nothing = F.lit(None)
    values = web_main.select(
        F.lit("web").alias("source"), F.col("city").alias("value"), "sessions", "conversions", nothing.cast("double").alias("cost")
    ).unionByName(
        staged_ads.select(
            F.lit("ads").alias("source"), F.col("campaign_name").alias("value"), nothing.cast("long").alias("sessions"), "conversions", "cost"
        )
    )
    now, proposed = (classify_market("value", cfg.markets, whole_words) for whole_words in (False, True))
    return values.groupBy("source", now.alias("market_now"), proposed.alias("market_proposed")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("sessions").alias("sessions"),
        F.sum("conversions").alias("leads"),
        F.sum("cost").alias("cost"),
    )


def flag_anomalies(fact: DataFrame) -> DataFrame:
    """Paid search spending without leads, and any channel with many sessions and no leads."""
    rules = F.array_compact(
        F.array(
            F.when(
                (F.col("channel") == "paid_search") & (F.col("spend") > 0) & (F.col("leads") == 0),
                F.lit("paid_spend_no_leads"),
            ),
            F.when((F.col("sessions") > 50) & (F.col("leads") == 0), F.lit("sessions_no_leads")),
        )
    )
    return fact.select(
        "period", "market", "channel", F.explode(rules).alias("rule"), "sessions", "leads", "spend"
    )


def unclassified_values(web_main: DataFrame, staged_ads: DataFrame, cfg: RunConfig, top: int = 20) -> DataFrame:
    """The most frequent unmatched values per source, to maintain market tokens."""
    web = web_main.select(
        F.lit("web").alias("source"), F.col("city").alias("value"), F.col("sessions").cast("double").alias("m")
    )
    ads = staged_ads.select(F.lit("ads").alias("source"), F.col("campaign_name").alias("value"), F.col("cost").alias("m"))
    rows = web.unionByName(ads).filter(classify_market("value", cfg.markets, cfg.whole_word_markets) == F.lit(UNCLASSIFIED))
    per_value = rows.groupBy("source", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("m"), F.lit(0.0)).alias("measure")
    )
    order = [F.col("rows").desc(), F.col("measure").desc(), F.col("value").asc_nulls_last()]
    return top_k(per_value, ["source"], order, top).select("source", "rank", "value", "rows", "measure")


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows per group by ``order``, numbered from 1 as ``rank``.

    Two passes keep any group's window small: rows are first ranked inside
    hash buckets of the group and only each bucket's first ``k`` survive, so
    the final per-group window sees at most ``k x buckets`` rows.
    """
    bucket = F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % buckets
    pre = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
        .filter(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    return pre.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(
        F.col("rank") <= k
    )


def quality_summary(results: DataFrame) -> DataFrame:
    """Counts of checks, failed errors and failed warnings, and the run status."""
    agg = results.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(~F.col("passed") & (F.col("severity") == ERROR)).alias("errors"),
        F.count_if(~F.col("passed") & (F.col("severity") == WARNING)).alias("warnings"),
    )
    status = (
        F.when(F.col("errors") > 0, F.lit("error")).when(F.col("warnings") > 0, F.lit("warning")).otherwise(F.lit("ok"))
    )
    return agg.select("checks", "errors", "warnings", status.alias("status"))


def as_results(
    df: DataFrame, stage: str, source: str, name: str, detail_cols: list[str], observed: str | None = None, by: tuple[str, ...] = ()
) -> DataFrame:
    """A single-check table as result rows with a JSON ``detail`` of its other columns."""
    obs = F.col(observed).cast("double") if observed else F.lit(None).cast("double")
    return df.select(
        *by,
        F.lit(stage).alias("stage"),
        F.lit(source).alias("source"),
        F.lit(name).alias("name"),
        "passed",
        "severity",
        obs.alias("observed"),
        F.to_json(F.struct(*detail_cols)).alias("detail"),
    )


def source_freshness(runs: DataFrame, as_of: dt.datetime, limit_hours: float) -> DataFrame:
    """Verdict per source from its latest logged run (greatest ``seq``).

    The status, trimmed, must be ``success``; ``run_at`` must be an ISO date
    and time with ``Z``, a numeric offset or no zone (UTC); it must be at most
    ``limit_hours`` old at ``as_of``.
    """
    latest = runs.groupBy("source").agg(F.max_by(F.struct("seq", "run_at", "status"), "seq").alias("r"))
    return freshness_verdict(latest.select("source", "r.seq", "r.run_at", "r.status"), as_of, limit_hours)


def freshness_at(runs: DataFrame, moments: list[dt.datetime], limit_hours: float) -> DataFrame:
    """As :func:`source_freshness` at each of ``moments`` (column ``moment``), from the runs that were logged by then.

    A run is logged at its ``run_at``. If that can't be read, it counts from when the source's run before it was
    logged, and without one from the beginning.
    """
    so_far = Window.partitionBy("source").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    logged = F.last(parse_run_at(F.col("run_at")), ignorenulls=True).over(so_far)
    known = F.filter(F.array(*[F.lit(m) for m in moments]), lambda m: F.col("_logged").isNull() | (m >= F.col("_logged")))
    latest = (
        runs.withColumn("_logged", logged).withColumn("moment", F.explode(known))
        .groupBy("moment", "source").agg(F.max_by(F.struct("seq", "run_at", "status"), "seq").alias("r"))
    )
    return freshness_verdict(latest.select("moment", "source", "r.*"), F.col("moment"), limit_hours, ("moment",))


def require_fresh(runs: DataFrame, as_of: dt.datetime, limit_hours: float = 36.0) -> None:
    """Raise with the names of the sources whose latest run failed or is too old."""
    failed = source_freshness(runs, as_of, limit_hours).filter(~F.col("passed")).select("source", "reason")
    found = [f"{r['source']} ({r['reason']})" for r in failed.orderBy("source").limit(20).collect()]
    if found:
        raise RuntimeError(f"sources are not fresh, among them: {', '.join(found)}")


ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"


def parse_run_at(c: Column) -> Column:
    text = strip_all(c)
    zoned = F.when(text.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_PATTERN), zoned.try_cast("timestamp"))


def freshness_verdict(latest: DataFrame, as_of: dt.datetime | Column, limit_hours: float, by: tuple[str, ...] = ()) -> DataFrame:
    """The verdict for each source's ``latest`` run at ``as_of``; ``by`` names key columns to keep beside the source."""
    if isinstance(as_of, dt.datetime) and as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    ts = parse_run_at(F.col("run_at"))
    with_ts = latest.withColumn("_ts", ts)
    age = (F.unix_micros(F.lit(as_of)) - F.unix_micros(F.col("_ts"))) / F.lit(3_600_000_000.0)
    status_ok = F.coalesce(strip_all("status") == F.lit("success"), F.lit(False))
    reason = (
        F.when(~status_ok, F.lit("status"))
        .when(F.col("_ts").isNull(), F.lit("unparseable"))
        .when(F.col("age_hours") > limit_hours, F.lit("stale"))
        .otherwise(F.lit("ok"))
    )
    return (
        with_ts.withColumn("age_hours", age)
        .withColumn("reason", reason)
        .select(
            *by,
            "source",
            "seq",
            "status",
            F.col("_ts").alias("run_at"),
            "age_hours",
            (F.col("reason") == "ok").alias("passed"),
            "reason",
        )
    )
