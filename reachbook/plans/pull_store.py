"""Staged web and ad rows kept in batches of new pulls, so that a run reads only what landed since the last one.

A landed table only grows by later pulls. Each refresh takes the rows pulled after
the last one it knows and adds them as one batch, which is never changed again:

    <store>/<table>/rows/batch=N        its rows, exact repeats once
    <store>/<table>/quarantine/batch=N  rows with unusable dates
    <store>/<table>/totals/batch=N      sums for each day, which reports are built from
    <store>/<table>/log/batch=N         written last: until then nobody reads the batch

Which pull of a day counts within a batch is marked when it is written, and between batches
when they are read. So a
snapshot of the table is no more than a list of batches, and readers of an earlier one are not
disturbed by a refresh.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachbook.config import RunConfig
from reachbook.functions.expressions import classify_market, map_channel, row_digest, strict_date, utc_day, zero_if_null
from reachbook.plans.storage import folder_values
from reachbook.sources import staging

WEB_DAY = ["property_id", "date"]
CAMPAIGN_DAY = ["customer_id", "campaign_id", "date"]

#: Rows that one task sorts and writes, so that tasks stay small however large a table is.
ROWS_PER_TASK = 500_000

#: The same for ad rows, which are wider and are held twice while repeats are dropped and pulls are summed.
AD_ROWS_PER_TASK = 100_000

#: Rows of one property and date that are summed in one place; larger days are summed in several.
ROWS_PER_DAY_PART = 50_000


def dealt(
    rows: DataFrame, key: list[str], count: int | None, in_order: bool = False, per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """``rows`` with equal ``key`` together, in as many partitions as ``count`` rows need; None leaves that to the session.

    With ``in_order`` each partition holds a stretch of keys.
    """
    deal = rows.repartitionByRange if in_order else rows.repartition
    if count is None:
        return deal(*key)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return deal(1 + max(count // per_task, min(cores, count // 50_000)), *key)


def day_sizes(raw: DataFrame) -> tuple[int, int]:
    """How many rows landed web table ``raw`` has, and how many its largest property and date has."""
    sizes = raw.groupBy("property_id", "date").count()
    rows, largest = sizes.agg(F.sum("count"), F.max("count")).first()
    return rows or 0, largest or 0


def split_web_pulls(
    raw: DataFrame, count: int | None = None, slim: bool = False, in_order: bool = False, day_parts: int = 1
) -> staging.Staged:
    """Every pull's web rows in staged form, exact repeats once, and those without a usable date.

    ``count`` is how many rows ``raw`` has, if that is known. ``slim`` is for callers that use few columns: only
    these are shuffled, beside a digest of the row; ``day_parts`` then spreads the rows of each property and date over so many tasks.
    With ``in_order`` tasks hold stretches of dates. Rows have their ``pull_day`` and whether it is the ``latest`` of their property and date.
    """
    parsed = raw.withColumns({"_date": strict_date("date"), "pull_day": utc_day("pulled_at")})
    valid = parsed.where("_date is not null")
    digest = row_digest(raw.columns)
    # All that follows is done within a property and date, so rows are shuffled once.
    key = ["_date", "property_id"]
    if slim:
        if day_parts > 1:  # repeats have the same digest, so they still meet
            digest.append(F.pmod(digest[0], F.lit(day_parts)).alias("_part"))
            key.append("_part")
        together = dealt(valid.select("*", *digest), key, count, in_order)
        # Sorting by a hash first rarely has to compare a second column.
        same = ["_digest_a", "_digest_b", *key]
    else:
        together = dealt(valid, key, count, in_order).select("*", *digest)
        same = ["property_id", "_date", "_digest_a", "_digest_b"]
    repeats = Window.partitionBy(*same).orderBy("pull_day")
    distinct = together.withColumn("_copy", F.row_number().over(repeats)).where("_copy = 1")
    rows = distinct.select(
        "property_id",
        F.col("_date").alias("date"),
        *("channel_group", "city", "source", "medium"),
        *[zero_if_null(c, "long").alias(c) for c in ("sessions", "users")],
        zero_if_null("conversions", "double").alias("conversions"),
        zero_if_null("event_count", "long").alias("event_count"),
        "pulled_at",
        "pull_day",
        (F.col("pull_day") == F.max("pull_day").over(Window.partitionBy("property_id", "_date"))).alias("latest"),
    )
    return staging.Staged(rows, parsed.where("_date is null").drop("_date", "pull_day").dropDuplicates())


def web_day_totals(rows: DataFrame, cfg: RunConfig) -> DataFrame:
    """Rows, sessions and leads of each pull of a property and date, by the city's market and channel."""
    return (
        rows.groupBy(
            *WEB_DAY,
            "pull_day",
            classify_market("city", cfg.markets, cfg.whole_word_markets).alias("city_market"),
            map_channel("channel_group", cfg.channels).alias("channel"),
        )
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("sessions").alias("sessions"), F.sum("conversions").alias("leads"))
    )


def split_ad_pulls(raw: DataFrame, count: int | None = None) -> staging.Staged:
    """Sums of every pull of a campaign and date, and the rows without a usable date; ``count`` as for web pulls."""
    flat = staging.flatten_ads(raw).withColumns({"date": strict_date("date_text"), "pull_day": utc_day("pulled_at")})
    names = F.struct("pulled_at", "account_name", "campaign_name", "status")
    distinct = dealt(flat.where("date is not null"), CAMPAIGN_DAY, count, per_task=AD_ROWS_PER_TASK).dropDuplicates()
    rows = distinct.groupBy(*CAMPAIGN_DAY, "pull_day").agg(
        F.max(names).alias("names"),
        *[F.sum(zero_if_null(c, "long")).alias(c) for c in ("clicks", "impressions", "cost_micros")],
        F.sum(zero_if_null("conversions", "double")).alias("conversions"),
    )
    return staging.Staged(rows, flat.where("date is null").drop("date", "pull_day").dropDuplicates())


def latest_pulls(pulls: DataFrame, key: list[str], first: bool = False, together: bool = False) -> DataFrame:
    """``pulls`` less those that a later pull of the same ``key`` replaces; or only the ``first`` ones.

    ``together`` is for ``pulls`` that are still being computed with equal keys in one task: these are computed once and not shuffled.
    """
    pick = F.min if first else F.max
    if together:
        chosen = pick("pull_day").over(Window.partitionBy(*key))
        return pulls.withColumn("_chosen", chosen).where("pull_day = _chosen").drop("_chosen")
    chosen = pulls.groupBy(*key).agg(pick("pull_day").alias("pull_day"))
    return pulls.join(chosen, [*key, "pull_day"], "left_semi")


def first_and_latest_pulls(pulls: DataFrame, key: list[str]) -> DataFrame:
    """The first pulls of each ``key``, marked ``first``, and the latest ones; where these are the same, they come twice.

    ``pulls`` are still being computed with equal keys in one task, as for :func:`latest_pulls`.
    """
    days = Window.partitionBy(*key)
    ends = pulls.withColumns({"_first": F.min("pull_day").over(days), "_latest": F.max("pull_day").over(days)})
    sides = F.array_compact(F.array(F.when(F.col("pull_day") == F.col("_first"), True), F.when(F.col("pull_day") == F.col("_latest"), False)))
    return ends.withColumn("first", F.explode(sides)).drop("_first", "_latest")


def staged_ads(pulls: DataFrame, first: bool = False, by: tuple[str, ...] = (), together: bool = False) -> DataFrame:
    """The staged ad table from the sums of :func:`split_ad_pulls`: latest pull, removed campaigns dropped, cost in dollars.

    ``by`` names key columns, such as a run date, whose values are staged apart; ``together`` as in :func:`latest_pulls`.
    """
    key = [*by, *CAMPAIGN_DAY]
    # A pull day may have landed in two batches.
    days = latest_pulls(pulls, key, first, together).groupBy(*key).agg(
        F.max("names").alias("names"), *[F.sum(c).alias(c) for c in ("clicks", "impressions", "cost_micros", "conversions")]
    )
    return days.where(F.coalesce(F.col("names.status") != "REMOVED", F.lit(True))).select(
        *by,
        *("date", "customer_id", "names.account_name", "campaign_id", "names.campaign_name", "names.status"),
        *("clicks", "impressions", (F.col("cost_micros") / 1_000_000.0).alias("cost"), "conversions"),
    )


class PullStore:
    """The batches of one landed table under ``path``.

    ``split`` turns landed rows, given with their number, into staged ones, and ``total`` sums these for each day. ``rules`` names what
    the sums depend on beside the rows, such as market tokens; when it changes, all rows are staged anew.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split: Callable[[DataFrame, int], staging.Staged],
        total: Callable[[DataFrame], DataFrame] | None = None,
        rules: str = "",
    ):
        self.spark, self.path, self.split, self.total, self.rules = spark, path.rstrip("/"), split, total, rules

    def batches(self) -> list[int]:
        return sorted(int(b) for b in folder_values(self.spark, f"{self.path}/log", "batch"))

    def refresh(self, landed: DataFrame) -> list[int]:
        """Add the rows of ``landed`` that were pulled after those of the last batch; returns the batches that hold all rows.

        If rows of earlier pulls came or went since then, all are staged anew, in a batch of their own.
        """
        known = self.batches()
        log = self.spark.read.parquet(*[f"{self.path}/log/batch={b}" for b in known]) if known else None
        last = log.orderBy(F.desc("number")).first() if log else None
        if last and last["rules"] == self.rules and landed.where(F.col("pulled_at") <= F.lit(last["pulled_until"])).count() == last["landed_rows"]:
            current, new = list(last["batches"]), landed.where(F.col("pulled_at") > F.lit(last["pulled_until"]))
        else:
            current, new = [], landed
        until, count = new.agg(F.max("pulled_at"), F.count(F.lit(1))).first()
        if not count and current:
            return current
        number = known[-1] + 1 if known else 0
        staged = self.split(new, count)
        self._write("rows", number, staged.rows)
        self._write("quarantine", number, staged.quarantine)
        if self.total:
            self._write("totals", number, self.total(self.spark.read.parquet(f"{self.path}/rows/batch={number}")))
        before = last["landed_rows"] if current else 0
        current.append(number)
        schema = "number int, batches array<int>, pulled_until timestamp, landed_rows long, rules string"
        self._write("log", number, self.spark.createDataFrame([(number, current, until, before + count, self.rules)], schema))
        return current

    def _write(self, part: str, number: int, rows: DataFrame) -> None:
        # What a stopped refresh left behind has the same number.
        rows.write.mode("overwrite").parquet(f"{self.path}/{part}/batch={number}")

    def read(self, part: str, batches: Iterable[int]) -> DataFrame:
        """``rows``, ``quarantine`` or ``totals`` of some batches."""
        return self.spark.read.parquet(*[f"{self.path}/{part}/batch={b}" for b in batches])


def web_store(spark: SparkSession, folder: str, cfg: RunConfig) -> PullStore:
    # Batches written before rows were marked as the latest ones must not be read.
    rules = hashlib.sha1(repr(("latest", cfg.markets, cfg.channels, cfg.whole_word_markets)).encode()).hexdigest()
    return PullStore(spark, f"{folder}/web_traffic", split_web_pulls, lambda rows: web_day_totals(rows, cfg), rules)


def ad_store(spark: SparkSession, folder: str) -> PullStore:
    return PullStore(spark, f"{folder}/ad_performance", split_ad_pulls)


def staged_web(pulls: DataFrame, batches: int) -> DataFrame:
    """The staged web table from the rows of so many ``batches``: the latest pull of each property and date."""
    if "latest" in pulls.columns:  # snapshots may list batches from before rows were marked
        pulls = pulls.where("latest").drop("latest")
        if batches == 1:
            return pulls.drop("pull_day")
    return latest_pulls(pulls, WEB_DAY).drop("pull_day")
