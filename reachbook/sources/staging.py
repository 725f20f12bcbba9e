"""Staging of landed web and ad pulls.

Extractors land every pull whole, so the same property-day or campaign-day
arrives again when a later pull restates it. Staging keeps, per key, only the
rows of the latest pull, drops exact repeats and moves rows with unusable
dates to a quarantine table.

Plan shape at scale: the latest pull per key is a grouped ``max`` with
map-side partial aggregation over a scan of three columns only (property,
date, pull time), so its shuffle carries one row per key and pull rather
than the raw rows. It is joined back with a left-semi join; the keyed side is
small, so adaptive execution turns the join into a broadcast at run time
when its measured size allows. Exact repeats are removed after that filter.
They share the keys of the join, so they already lie in one partition, and full
rows are shuffled once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachbook.functions.expressions import (
    lenient_double,
    lenient_long,
    normalize_name,
    month_label,
    row_digest,
    strict_date,
    strip_all,
    utc_day,
    zero_if_null,
)

WEB_COLUMNS = (
    "property_id",
    "date",
    "channel_group",
    "city",
    "source",
    "medium",
    "sessions",
    "users",
    "conversions",
    "event_count",
)

OUTCOME_REPORT_COLUMNS = (
    "year",
    "month",
    "market",
    "new_patients_online",
    "total_leads",
    "paid_conversions",
    "organic_conversions",
)


@dataclass
class Staged:
    """A staged table and the rows it set aside."""

    rows: DataFrame
    quarantine: DataFrame


def stage_web_traffic(
    raw: DataFrame,
    pulled_by: dt.date | None = None,
    by: tuple[str, ...] = (),
    pick=F.max,
    columns: tuple[str, ...] | None = None,
) -> Staged:
    """Latest pull per property and date, exact repeats once, null metrics as 0.

    ``pulled_by`` limits the input to rows pulled on or before that UTC day,
    which replays staging as it stood on that day. ``by`` names extra key
    columns of ``raw`` (such as a replay date) that stage independently.
    ``pick=F.min`` keeps the earliest pull instead. With ``columns`` the rows
    have only these; a digest stands for the others in the shuffle.
    """
    if pulled_by is not None:
        raw = raw.filter(utc_day("pulled_at") <= F.lit(pulled_by))
    parsed = raw.withColumns({"_date": strict_date("date"), "_pull_day": utc_day("pulled_at")})
    quarantine = parsed.filter(F.col("_date").isNull()).drop("_date", "_pull_day").dropDuplicates()
    valid = parsed.filter(F.col("_date").isNotNull())
    key = [*by, "property_id", "_date"]
    chosen = valid.groupBy(*key).agg(pick("_pull_day").alias("_pull_day"))
    # Repeats share the keys of the join, so naming these saves a second shuffle and lets a filter on dates pass to the scan.
    told_apart_by = [*raw.columns, "_date", "_pull_day"]
    if columns is not None:
        wanted = [c for c in raw.columns if c in columns and c not in ("property_id", "date", *by)]
        valid = valid.select(*key, "_pull_day", *wanted, *row_digest(raw.columns))
        told_apart_by = valid.columns
    kept = valid.join(chosen, key + ["_pull_day"], "left_semi").dropDuplicates(told_apart_by)
    staged = {
        "property_id": F.col("property_id"),
        "date": F.col("_date"),
        **{c: F.col(c) for c in ("channel_group", "city", "source", "medium")},
        "sessions": zero_if_null("sessions", "long"),
        "users": zero_if_null("users", "long"),
        "conversions": zero_if_null("conversions", "double"),
        "event_count": zero_if_null("event_count", "long"),
        "pulled_at": F.col("pulled_at"),
    }
    rows = kept.select(*by, *[value.alias(c) for c, value in staged.items() if columns is None or c in columns])
    return Staged(rows, quarantine)


def earliest_web_pulls(raw: DataFrame) -> DataFrame:
    """As :func:`stage_web_traffic`, keeping the earliest pull of each property and date."""
    return stage_web_traffic(raw, pick=F.min).rows


def flatten_ads(raw: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        *by,
        F.col("segments.date").alias("date_text"),
        F.col("customer.id").alias("customer_id"),
        F.col("customer.descriptive_name").alias("account_name"),
        F.col("campaign.id").alias("campaign_id"),
        F.col("campaign.name").alias("campaign_name"),
        F.col("campaign.status").alias("status"),
        F.col("metrics").isNull().alias("_no_metrics"),
        F.col("metrics.clicks").alias("clicks"),
        F.col("metrics.impressions").alias("impressions"),
        F.col("metrics.cost_micros").alias("cost_micros"),
        F.col("metrics.conversions").alias("conversions"),
        "pulled_at",
    )


def _stage_ads(raw: DataFrame, start, end, pulled_by, pick, by: tuple[str, ...] = ()) -> Staged:
    flat = flatten_ads(raw, by)
    if pulled_by is not None:
        flat = flat.filter(utc_day("pulled_at") <= F.lit(pulled_by))
    # Exact repeats count once; the flattened columns carry every landed value.
    flat = flat.dropDuplicates()
    parsed = flat.withColumns({"date": strict_date("date_text"), "_pull_day": utc_day("pulled_at")})
    quarantine = parsed.filter(F.col("date").isNull()).drop("date", "_pull_day")
    valid = parsed.filter(F.col("date").isNotNull())
    if start is not None:
        valid = valid.filter(F.col("date") >= F.lit(start))
    if end is not None:
        valid = valid.filter(F.col("date") <= F.lit(end))
    key = [*by, "customer_id", "campaign_id", "date"]
    chosen = valid.groupBy(*key).agg(pick(F.col("_pull_day")).alias("_pull_day"))
    kept = valid.join(chosen, key + ["_pull_day"], "left_semi")
    latest_names = F.max_by(
        F.struct("account_name", "campaign_name", "status"),
        F.struct("pulled_at", "account_name", "campaign_name", "status"),
    )
    rows = (
        kept.groupBy(*key)
        .agg(
            latest_names.alias("_names"),
            F.sum(zero_if_null("clicks", "long")).alias("clicks"),
            F.sum(zero_if_null("impressions", "long")).alias("impressions"),
            F.sum(zero_if_null("cost_micros", "long")).alias("_cost_micros"),
            F.sum(zero_if_null("conversions", "double")).alias("conversions"),
        )
        .filter(F.coalesce(F.col("_names.status") != F.lit("REMOVED"), F.lit(True)))
        .select(
            *by,
            "date",
            "customer_id",
            F.col("_names.account_name").alias("account_name"),
            "campaign_id",
            F.col("_names.campaign_name").alias("campaign_name"),
            F.col("_names.status").alias("status"),
            "clicks",
            "impressions",
            (F.col("_cost_micros") / F.lit(1_000_000.0)).alias("cost"),
            "conversions",
        )
    )
    return Staged(rows, quarantine)


def stage_ad_performance(
    raw: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    pulled_by: dt.date | None = None,
    by: tuple[str, ...] = (),
) -> Staged:
    """One row per (customer, campaign, date) from the latest pull, cost in dollars.

    Several differing rows of that pull are summed and take their names and
    status from the latest-pulled one; campaigns whose status is REMOVED are
    dropped. ``start`` and ``end`` bound the date, both inclusive; ``by`` as
    in :func:`stage_web_traffic`.
    """
    return _stage_ads(raw, start, end, pulled_by, F.max, by)


def earliest_ad_pulls(raw: DataFrame) -> DataFrame:
    """As :func:`stage_ad_performance`, keeping the earliest pull of each campaign-day."""
    return _stage_ads(raw, None, None, None, F.min).rows


def union_ad_accounts(staged_ads: DataFrame, pattern: str = "") -> DataFrame:
    """Keep rows of accounts whose name matches ``pattern`` anywhere; empty keeps all."""
    if not pattern:
        return staged_ads
    return staged_ads.filter(F.coalesce(F.col("account_name").rlike(pattern), F.lit(False)))


PAYLOAD_SCHEMA = (
    "struct<rows: array<struct<dimensionValues: array<struct<value: string>>, "
    "metricValues: array<struct<value: string>>>>, _corrupt: string>"
)


def flatten_web_report(payloads: DataFrame) -> Staged:
    """One row per report row of each landed payload, read by position.

    Bodies that are not JSON go to quarantine; JSON without report rows gives none. Dimensions are
    date, channel group, city, source and medium; metrics are sessions,
    users, key events (conversions) and event count.
    """
    payloads = payloads.dropDuplicates()
    parsed = payloads.withColumn(
        "_report",
        F.from_json("body", PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}),
    )
    report = F.json_object_keys("body").isNotNull() & F.col("_report._corrupt").isNull()
    ok = report | F.try_parse_json("body").isNotNull()
    quarantine = parsed.filter(~F.coalesce(ok, F.lit(False))).select("property_id", "pulled_at", "body")
    rows = (
        parsed.filter(F.coalesce(ok, F.lit(False)))
        .select("property_id", "pulled_at", F.explode("_report.rows").alias("r"))
    )

    def dim(i: int):
        return F.coalesce(F.try_element_at(F.col("r.dimensionValues"), F.lit(i + 1))["value"], F.lit(""))

    def metric(i: int):
        return F.try_element_at(F.col("r.metricValues"), F.lit(i + 1))["value"]

    flat = rows.select(
        "property_id",
        "pulled_at",
        F.try_to_date(F.try_element_at(F.col("r.dimensionValues"), F.lit(1))["value"], "yyyyMMdd").alias(
            "date"
        ),
        dim(1).alias("channel_group"),
        dim(2).alias("city"),
        dim(3).alias("source"),
        dim(4).alias("medium"),
        lenient_long(metric(0)).alias("sessions"),
        lenient_long(metric(1)).alias("users"),
        lenient_double(metric(2)).alias("conversions"),
        lenient_long(metric(3)).alias("event_count"),
    )
    return Staged(flat, quarantine)


def conform_web_export(exports: DataFrame) -> DataFrame:
    """Rename export fields to the staged web schema and read metrics leniently."""
    return exports.select(
        "property_id",
        F.try_to_date(F.col("date"), "yyyyMMdd").alias("date"),
        F.col("sessionDefaultChannelGroup").alias("channel_group"),
        "city",
        F.col("sessionSource").alias("source"),
        F.col("sessionMedium").alias("medium"),
        lenient_long("sessions").alias("sessions"),
        lenient_long(F.coalesce(F.col("totalUsers"), F.col("activeUsers"))).alias("users"),
        lenient_double("keyEvents").alias("conversions"),
        lenient_long("eventCount").alias("event_count"),
    )


def union_web_sources(staged: DataFrame, reported: DataFrame, exported: DataFrame) -> DataFrame:
    """Stack the three landed web paths as a bag, tagged by landing path."""
    cols = list(WEB_COLUMNS)
    return (
        staged.select(F.lit("staged").alias("landing"), *cols)
        .unionByName(reported.select(F.lit("report_api").alias("landing"), *cols))
        .unionByName(exported.select(F.lit("export").alias("landing"), *cols))
    )


def load_outcome_reports(reports: DataFrame) -> DataFrame:
    """Normalized markets and numbers; every row kept, corrections included.

    Fails when a required report column is missing.
    """
    missing = [c for c in OUTCOME_REPORT_COLUMNS if c not in reports.columns]
    if missing:
        raise ValueError(f"outcome reports lack required columns: {missing}")
    if "row_seq" not in reports.columns:
        reports = reports.withColumn("row_seq", F.monotonically_increasing_id())
    return reports.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        month_label("year", "month").alias("month_label"),
        normalize_name("market").alias("market"),
        *[
            F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
            for c in ("new_patients_online", "total_leads", "paid_conversions", "organic_conversions")
        ],
        F.col("row_seq").cast("long").alias("row_seq"),
    )


def load_staged_table(
    spark,
    path: str,
    expected_columns: tuple[str, ...],
    numeric_columns: tuple[str, ...] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Load a staged table written by any tool, as text columns checked by name.

    Every column is read as text (CSV binds columns by position, so names are
    checked after the read) and selected by name: a missing expected column
    raises, an empty input gives an empty table with the expected columns,
    malformed numbers become 0, ``market`` is stripped and lower-cased and
    ``date`` is stripped. Extra columns pass through.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    raw = reader.load(path)
    missing = [c for c in expected_columns if c not in raw.columns]
    if missing:
        raise ValueError(f"staged table at {path} lacks required columns: {missing}")
    out = []
    for c in raw.columns:
        if c in numeric_columns:
            out.append(lenient_double(c).alias(c))
        elif c == "market":
            out.append(normalize_name(F.col(c).cast("string")).alias(c))
        elif c == "date":
            out.append(strip_all(F.col(c).cast("string")).alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out)


def read_outcome_reports_csv(spark, path: str) -> DataFrame:
    """Monthly outcome reports from a CSV file with a header.

    The seven report columns are required; malformed numbers stay null
    (unlike staged tables, where they become 0) and ``market`` is stripped
    and lower-cased. Columns are bound by name, never by position.
    """
    raw = spark.read.option("header", True).csv(path)
    missing = [c for c in OUTCOME_REPORT_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"outcome report file {path} lacks required columns: {missing}")
    cols = [
        lenient_double("year", default=None).cast("int").alias("year"),
        lenient_double("month", default=None).cast("int").alias("month"),
        normalize_name("market").alias("market"),
        *[
            lenient_double(c, default=None).alias(c)
            for c in ("new_patients_online", "total_leads", "paid_conversions", "organic_conversions")
        ],
    ]
    if "row_seq" in raw.columns:
        cols.append(lenient_double("row_seq", default=None).cast("long").alias("row_seq"))
    return raw.select(*cols)


def refresh_staged_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a staged table whole (no append, no merge).

    The old table is gone while the new one is written; after a stop, run it again.
    """
    df.write.mode("overwrite").format(fmt).save(path)
