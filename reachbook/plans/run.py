"""One attribution run: staged sources to the attributed fact, built lazily.

``AttributionRun`` wires the operators into one logical plan per output.
The only action it takes itself is the checkpoint of the attributed fact
(see the class docstring); callers decide what else to write or collect.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reachbook.config import RunConfig
from reachbook.operators import allocate, facts, kpis, trends
from reachbook.operators.windows import in_window, reporting_window
from reachbook.plans import pull_store
from reachbook.plans.storage import ensure_checkpoint_dir
from reachbook.sources import staging
from reachbook.sources.tables import Tables, landed_fields, read_in_small_tasks, with_declared_columns


def day_sums(spark: SparkSession, root: str, cfg: RunConfig) -> tuple[DataFrame, DataFrame]:
    """Sums of every web and ad pull for each day, still to be computed; those of one day are in one task."""
    ensure_checkpoint_dir(spark)
    web, ads = (with_declared_columns(read_in_small_tasks(spark, root, name), name) for name in ("web_traffic", "ad_performance"))
    count, largest = pull_store.day_sizes(web)
    web = pull_store.split_web_pulls(web, count, slim=True, day_parts=1 + largest // pull_store.ROWS_PER_DAY_PART).rows
    ads = pull_store.split_ad_pulls(ads, ads.count()).rows
    return pull_store.web_day_totals(web, cfg), ads


def pull_sums(spark: SparkSession, root: str, cfg: RunConfig) -> tuple[DataFrame, DataFrame]:
    """Sums of every web and ad pull for each day, computed in one pass over each landed table and kept."""
    web, ads = day_sums(spark, root, cfg)
    return web.checkpoint(), ads.checkpoint()


class AttributionRun:
    """Lazily built tables of one run over the landed tables in ``root``.

    ``pulled_by`` replays the run with only the rows pulled on or before that
    day. Any staged table can be supplied instead of being derived, and ``web_days``
    (sums for each property and day) in place of the staged web rows wherever sums will do.

    With ``materialize`` (the default) the attributed fact is checkpointed
    the first time it is used: it is small (periods x markets x channels),
    and every KPI, trend and check built on it then reads those rows instead
    of re-running staging once per reference in its plan.

    ``by`` names key columns of a supplied attributed fact, such as a run date, that holds
    several runs; the KPI and trend tables then have these columns too.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        cfg: RunConfig | None = None,
        pulled_by: dt.date | None = None,
        staged_web: DataFrame | None = None,
        staged_ads: DataFrame | None = None,
        materialize: bool = True,
        web_days: DataFrame | None = None,
        by: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.cfg = cfg or RunConfig()
        self.pulled_by = pulled_by
        self.materialize = materialize
        self.web_days = web_days
        self.by = by
        if staged_web is not None:
            self.__dict__["staged_web"] = staged_web
        if staged_ads is not None:
            self.__dict__["staged_ads"] = staged_ads

    @classmethod
    def from_sums(
        cls, spark: SparkSession, root: str, cfg: RunConfig, window: tuple[dt.date, dt.date] | None = None
    ) -> AttributionRun:
        """A run that has read each landed source once, down to sums for each day; absent columns count as nulls.

        With a ``window`` of dates, rows of others are left out as they are read.
        """
        web, ads = (in_window(sums, window) for sums in day_sums(spark, root, cfg))
        # Only the pulls that count are kept.
        days = pull_store.latest_pulls(web, pull_store.WEB_DAY, together=True).checkpoint()
        return cls(spark, root, cfg, web_days=days, staged_ads=pull_store.staged_ads(ads, together=True).checkpoint())

    def as_of(self, day: dt.date) -> AttributionRun:
        """The run of another date over the same staged rows or sums."""
        return AttributionRun(
            self.spark,
            self.tables.root,
            self.cfg.with_(as_of=day),
            pulled_by=self.pulled_by,
            staged_web=self.__dict__.get("staged_web"),
            staged_ads=self.__dict__.get("staged_ads"),
            materialize=self.materialize,
            web_days=self.web_days,
        )

    @cached_property
    def landed(self) -> dict[str, set[str]]:
        """The columns that the files of the web, ad and outcome tables hold."""
        names = {"web": "web_traffic", "ads": "ad_performance", "outcomes": "outcome_reports"}
        return {role: landed_fields(self.spark, self.tables.root, name) for role, name in names.items()}

    @cached_property
    def window(self) -> tuple[dt.date, dt.date]:
        return reporting_window(self.cfg.as_of, self.cfg.cadence, self.cfg.periods)

    @cached_property
    def web_stage(self) -> staging.Staged:
        return staging.stage_web_traffic(self.tables.web_traffic, pulled_by=self.pulled_by)

    @cached_property
    def ads_stage(self) -> staging.Staged:
        return staging.stage_ad_performance(self.tables.ad_performance, pulled_by=self.pulled_by)

    @cached_property
    def staged_web(self) -> DataFrame:
        return self.web_stage.rows

    def web_rows(self, *columns: str) -> DataFrame:
        """The staged web rows with only ``columns``, which shuffles less than taking these from ``staged_web``."""
        if "staged_web" in self.__dict__:
            return self.staged_web.select(*columns)
        return staging.stage_web_traffic(self.tables.web_traffic, pulled_by=self.pulled_by, columns=columns).rows

    @cached_property
    def staged_ads(self) -> DataFrame:
        return self.ads_stage.rows

    @cached_property
    def properties(self) -> DataFrame:
        return self.tables.web_properties

    @cached_property
    def outcomes(self) -> DataFrame:
        reports = self.tables.outcome_reports
        # A run on sums reports missing columns instead of failing on them.
        return staging.load_outcome_reports(reports if self.web_days is None else with_declared_columns(reports, "outcome_reports"))

    @cached_property
    def web_agg(self) -> DataFrame:
        if self.web_days is not None:
            return facts.aggregate_web_days(self.web_days, self.properties, self.cfg, self.window)
        rows = self.web_rows("property_id", "date", "channel_group", "city", "sessions", "conversions")
        return facts.aggregate_web(rows, self.properties, self.cfg, self.window)

    @cached_property
    def ads_agg(self) -> DataFrame:
        return facts.aggregate_ads(self.staged_ads, self.cfg, self.window)

    @cached_property
    def fact(self) -> DataFrame:
        return facts.build_fact(self.web_agg, self.ads_agg)

    @cached_property
    def costed(self) -> DataFrame:
        return allocate.allocate_fee(self.fact, self.cfg)

    @cached_property
    def attributed(self) -> DataFrame:
        fact = allocate.attribute_outcomes(self.costed, self.outcomes, self.cfg)
        if self.materialize:
            ensure_checkpoint_dir(self.spark)
            fact = fact.checkpoint(eager=True)
        return fact

    @cached_property
    def reporting(self) -> DataFrame:
        return kpis.reporting_rows(self.attributed, self.cfg.min_periods, self.by)

    @cached_property
    def overview(self) -> DataFrame:
        return kpis.kpi_overview(self.attributed, self.outcomes, self.cfg, self.by)

    @cached_property
    def by_market(self) -> DataFrame:
        return kpis.kpi_by_market(self.attributed, self.outcomes, self.cfg, self.by)

    @cached_property
    def by_channel(self) -> DataFrame:
        return kpis.kpi_by_channel(self.attributed, self.cfg, self.by)

    @cached_property
    def by_market_channel(self) -> DataFrame:
        return kpis.kpi_by_market_channel(self.attributed, self.cfg, self.by)

    @cached_property
    def trend_monthly(self) -> DataFrame:
        return trends.trend_monthly(self.attributed, self.outcomes, self.cfg, self.by)

    def kpi_tables(self) -> dict[str, DataFrame]:
        return {
            "overview": self.overview,
            "by_market": self.by_market,
            "by_channel": self.by_channel,
            "by_market_channel": self.by_market_channel,
        }

    def trend_tables(self) -> dict[str, DataFrame]:
        return {
            "trend_monthly": self.trend_monthly,
            "trend_market_month": trends.trend_market_month(self.outcomes),
            "trend_channel_month": trends.trend_channel_month(self.attributed, self.by),
            "trend_weekly": trends.trend_weekly(self.attributed, self.by),
        }
