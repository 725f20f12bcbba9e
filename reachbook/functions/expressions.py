"""Column expressions shared by the jobs.

All of these are built from Spark built-ins, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachbook.config import (
    FALLBACK_CHANNEL,
    UNCLASSIFIED,
    Channel,
    Market,
    check_cadence,
)

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading and trailing white space, including tabs and line breaks.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_all(c) -> Column:
    """Strip spaces, tabs and line breaks at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col_(c), EDGE_SPACE_PATTERN, "")


def normalize_name(c) -> Column:
    """Stripped and lower-cased, as market and category names are compared."""
    return F.lower(strip_all(c))


def lenient_double(c, default: float | None = 0.0) -> Column:
    """Read text or a number as a double; empty, malformed or missing gives ``default``."""
    text = strip_all(col_(c).cast("string"))
    parsed = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(float(default)))


def lenient_long(c) -> Column:
    """Read text or a number as a whole number with all its digits, dropping any fraction toward zero.

    Empty and malformed values, and numbers that no long can hold, give 0.
    """
    text = strip_all(col_(c).cast("string"))
    exact = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,18)"))
    return F.coalesce(exact.try_cast("long"), F.lit(0).cast("long"))


def zero_if_null(c, dtype: str) -> Column:
    return F.coalesce(col_(c), F.lit(0).cast(dtype)).cast(dtype)


def strict_date(c, pattern: str = "yyyy-MM-dd") -> Column:
    """A real calendar date written in ``pattern`` after trimming, else null."""
    parsed = F.try_to_date(strip_all(c), pattern)
    if pattern != "yyyy-MM-dd":
        return parsed
    # Dates are mostly written plainly, and a cast reads those several times as fast as a pattern does.
    plain = col_(c).rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & ~col_(c).startswith("0000")
    return F.when(plain, col_(c).try_cast("date")).otherwise(parsed)


def row_digest(columns: list[str]) -> list[Column]:
    """Two hashes, 128 bits together, that tell rows apart by all of ``columns``."""
    # Hashes skip nulls, so where these stand is hashed too.
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(*values).alias("_digest_a"), F.xxhash64(F.lit(1), *values).alias("_digest_b")]


def utc_day(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / 86400).cast("int"))


def classify_market(value, markets: tuple[Market, ...], whole_words: bool = False) -> Column:
    """First market, in priority order, having a token inside ``value``, ignoring case.

    Planned markets are never matched; null or no match is ``unclassified``.
    Tokens match anywhere in the value, so short tokens also hit inside other
    words (``Minneapolis`` contains ``in``); with ``whole_words`` no letter or
    digit of any script may stand right before or after a token.
    """
    lowered = F.lower(col_(value))
    expr = None
    for market in markets:
        if market.planned:
            continue
        for token in market.tokens:
            if whole_words:
                cond = lowered.rlike(rf"(?<![\p{{L}}\p{{Nd}}]){re.escape(token.lower())}(?![\p{{L}}\p{{Nd}}])")
            else:
                cond = lowered.contains(token.lower())
            expr = F.when(cond, F.lit(market.id)) if expr is None else expr.when(cond, F.lit(market.id))
    if expr is None:
        return F.lit(UNCLASSIFIED)
    return expr.otherwise(F.lit(UNCLASSIFIED))


def map_channel(group, channels: tuple[Channel, ...], fallback: str = FALLBACK_CHANNEL) -> Column:
    """Exact, case-sensitive lookup of a web channel group; the first channel listing it wins."""
    pairs: dict[str, str] = {}
    for channel in channels:
        for g in channel.groups:
            pairs.setdefault(g, channel.id)
    if not pairs:
        return F.lit(fallback)
    mapping = F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, col_(group)), F.lit(fallback))


def period_start(date, cadence: str) -> Column:
    check_cadence(cadence)
    return F.trunc(col_(date), "week" if cadence == "weekly" else "month")


def period_label(start, cadence: str) -> Column:
    """``2026-W08`` (ISO week-numbering year and week) or ``2026-03``."""
    check_cadence(cadence)
    start = col_(start)
    if cadence == "weekly":
        return F.format_string(
            "%d-W%02d", F.extract(F.lit("YEAROFWEEK"), start), F.weekofyear(start)
        )
    return F.date_format(start, "yyyy-MM")


def with_period_columns(df, cadence: str, date_col: str = "date"):
    """Adds ``period_start``, ``period`` and ``month`` (the month of ``period_start``)."""
    start = period_start(date_col, cadence)
    return df.withColumns(
        {
            "period_start": start,
            "period": period_label(start, cadence),
            "month": F.date_format(start, "yyyy-MM"),
        }
    )


def month_label(year, month) -> Column:
    return F.format_string("%d-%02d", col_(year), col_(month))


def ratio(num, den) -> Column:
    """``num / den`` when ``den > 0``, else null; safe under ANSI mode."""
    den = col_(den)
    return F.when(den > 0, col_(num) / den)


def round_half_away(c, places: int) -> Column:
    """Round half away from zero at the decimal value shown for the double."""
    return F.round(col_(c), places)



def is_branded(name) -> Column:
    """True when the campaign name contains ``brand`` in any case; a null name is not branded.

    Negated names (``Non-Brand``, ``NonBrand``) contain the word too and are
    flagged; use a negation-aware campaign type where that matters.
    """
    return F.coalesce(F.lower(col_(name)).contains("brand"), F.lit(False))
