"""Reporting and lookback windows.

Windows are computed from the run date as literals, so the date filters that
use them are plain range predicates Catalyst can push toward the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachbook.config import check_cadence


def reporting_window(as_of: dt.date, cadence: str = "weekly", periods: int = 13) -> tuple[dt.date, dt.date]:
    """The complete periods before ``as_of``.

    Weekly: ends on the last Sunday strictly before ``as_of`` and spans
    ``7 * periods`` days. Monthly: ends on the last day of the previous month
    and starts on the first of the month holding the first of the end month
    minus ``31 * periods`` days.
    """
    check_cadence(cadence)
    if cadence == "weekly":
        back = (as_of.weekday() + 1) % 7 or 7
        end = as_of - dt.timedelta(days=back)
        return end - dt.timedelta(days=7 * periods - 1), end
    end = as_of.replace(day=1) - dt.timedelta(days=1)
    anchor = end.replace(day=1) - dt.timedelta(days=31 * periods)
    return anchor.replace(day=1), end


def lookback_window(as_of: dt.date, days: int = 100) -> tuple[dt.date, dt.date]:
    return as_of - dt.timedelta(days=days), as_of


def in_window(df: DataFrame, window: tuple[dt.date, dt.date] | None, date_col: str = "date") -> DataFrame:
    if window is None:
        return df
    start, end = window
    return df.filter(F.col(date_col).between(F.lit(start), F.lit(end)))


def window_counts(
    spark: SparkSession,
    web: DataFrame,
    ads: DataFrame,
    window: tuple[dt.date, dt.date],
    **labels,
) -> DataFrame:
    """One row: ``labels``, the window and the web and ad rows dated inside it."""
    start, end = window
    web_rows = in_window(web, window).select(F.count("*").alias("web_rows"))
    ad_rows = in_window(ads, window).select(F.count("*").alias("ad_rows"))
    head = [F.lit(v).alias(k) for k, v in labels.items()]
    return spark.range(1).select(
        *head,
        F.lit(start).alias("window_start"),
        F.lit(end).alias("window_end"),
        web_rows.scalar().alias("web_rows"),
        ad_rows.scalar().alias("ad_rows"),
    )
