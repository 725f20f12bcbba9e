"""Fee allocation and outcome attribution over the fact.

All three spreads (agency fee, online lead share, new patients) are weighted
shares inside a whole-partition window. Their inputs are facts at the grain,
whose size is bounded by periods x markets x channels, so the window
partitions stay small however large the raw input is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachbook.config import RunConfig
from reachbook.functions.expressions import normalize_name

ATTRIBUTED_COLUMNS = (
    "period",
    "period_start",
    "month",
    "market",
    "channel",
    "sessions",
    "leads",
    "spend",
    "clicks",
    "impressions",
    "media_spend",
    "agency_fee",
    "all_in_cost",
    "online_lead_share",
    "online_nps_attributed",
    "attribution_method",
)


def attributed_schema() -> T.StructType:
    """Columns and types of the attributed fact."""
    types = dict.fromkeys(("sessions", "clicks", "impressions"), T.LongType()) | {"period_start": T.DateType()}
    types |= dict.fromkeys(("period", "month", "market", "channel", "attribution_method"), T.StringType())
    return T.StructType([T.StructField(c, types.get(c, T.DoubleType())) for c in ATTRIBUTED_COLUMNS])


PROPORTIONAL = "proportional_from_online_leads"
UNAVAILABLE = "unavailable"
DIRECT = "direct_from_key_events"


def allocate_fee(fact: DataFrame, cfg: RunConfig, by: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``media_spend``, ``agency_fee`` and ``all_in_cost``.

    Each fee rule's pool (fee per period x share) is spread over that
    channel's rows of a period by the rule's weight clipped at 0, or evenly
    when the weights sum to 0 or less. A channel with no rows in a period
    gets no fee there.
    """
    by_period_channel = Window.partitionBy(*by, "period", "channel")
    fee = cfg.fee_per_period
    agency_fee = F.lit(0.0)
    for rule in reversed(cfg.fee_rules):
        pool = fee * rule.share
        if pool <= 0:
            continue
        weight = F.greatest(F.lit(0.0), F.col(rule.weight).cast("double"))
        total = F.sum(weight).over(by_period_channel)
        rows = F.count(F.lit(1)).over(by_period_channel)
        share = F.when(total > 0, F.lit(pool) * weight / total).otherwise(F.lit(pool) / rows)
        agency_fee = F.when(F.col("channel") == F.lit(rule.channel), share).otherwise(agency_fee)
    return fact.withColumns(
        {"media_spend": F.coalesce(F.col("spend"), F.lit(0.0)), "agency_fee": agency_fee}
    ).withColumn("all_in_cost", F.col("media_spend") + F.col("agency_fee"))


def online_leads(cfg: RunConfig):
    """Leads of an online channel, else 0; not clipped at 0."""
    return F.when(F.col("channel").isin(*cfg.online_channels), F.col("leads")).otherwise(F.lit(0.0))


def with_online_lead_share(costed: DataFrame, cfg: RunConfig, by: tuple[str, ...] = ()) -> DataFrame:
    """Adds each row's share of online leads in its period and market (0 when none)."""
    total = F.sum(online_leads(cfg)).over(Window.partitionBy(*by, "period", "market"))
    return costed.withColumn("online_lead_share", F.when(total > 0, online_leads(cfg) / total).otherwise(F.lit(0.0)))


def outcome_lookup(outcomes: DataFrame) -> DataFrame:
    """New patients per (month, market): the report with the greatest ``row_seq`` wins."""
    return outcomes.groupBy(F.col("month_label").alias("month"), "market").agg(
        F.max_by("new_patients_online", "row_seq").alias("new_patients")
    )


def attach_outcomes(fact: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Reported new patients for each (month, market) of the fact; 0 and unmatched on a miss."""
    keys = fact.select("month", "market").distinct()
    lookup = outcome_lookup(outcomes).withColumn("matched", F.lit(True))
    return keys.join(lookup, ["month", "market"], "left").select(
        "month",
        "market",
        F.coalesce(F.col("new_patients"), F.lit(0.0)).alias("new_patients"),
        F.coalesce(F.col("matched"), F.lit(False)).alias("matched"),
    )


def attribute_outcomes(
    costed: DataFrame, outcomes: DataFrame, cfg: RunConfig, by: tuple[str, ...] = ()
) -> DataFrame:
    """Spreads each market's monthly new patients over its rows by online leads.

    Rows of a month and market with no online leads, or no report, get 0.
    Every row is labelled ``unavailable`` when there are no outcome reports.
    """
    shared = with_online_lead_share(costed, cfg, by)
    lookup = outcome_lookup(outcomes).withColumn("_matched", F.lit(True))
    joined = shared.join(lookup, ["month", "market"], "left")
    total = F.sum(online_leads(cfg)).over(Window.partitionBy(*by, "month", "market"))
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    nps = F.when(
        (total > 0) & matched,
        F.coalesce(F.col("new_patients"), F.lit(0.0)) * online_leads(cfg) / total,
    ).otherwise(F.lit(0.0))
    method = F.when(outcomes.exists(), F.lit(PROPORTIONAL)).otherwise(F.lit(UNAVAILABLE))
    return joined.withColumns({"online_nps_attributed": nps, "attribution_method": method}).select(
        *by, *ATTRIBUTED_COLUMNS
    )


def attribute_direct(attributed: DataFrame, direct: DataFrame) -> DataFrame:
    """Measured new patients replace the proportional ones per month and market.

    A month and market is measured when a measured row exists for one of its
    periods and that market; there every row takes the measured sum for its
    period, market and channel (0 when none), and measured rows matching no
    attributed row are dropped. Elsewhere rows keep their attributed values.
    """
    measured = (
        direct.dropDuplicates()
        .select(
            "period",
            normalize_name("market").alias("market"),
            "channel",
            F.coalesce(F.col("new_patients"), F.lit(0.0)).alias("new_patients"),
        )
        .groupBy("period", "market", "channel")
        .agg(F.sum("new_patients").alias("_direct_np"))
    )
    grain = attributed.select("period", "month", "market", "channel", "online_nps_attributed", "attribution_method")
    covered_periods = measured.select("period", "market").distinct().withColumn("_measured_period", F.lit(True))
    flagged = grain.join(covered_periods, ["period", "market"], "left")
    covered = F.max(F.coalesce(F.col("_measured_period"), F.lit(False))).over(Window.partitionBy("month", "market"))
    with_direct = flagged.withColumn("_covered", covered).join(measured, ["period", "market", "channel"], "left")
    return with_direct.select(
        "period",
        "month",
        "market",
        "channel",
        F.when(F.col("_covered"), F.coalesce(F.col("_direct_np"), F.lit(0.0)))
        .otherwise(F.col("online_nps_attributed"))
        .alias("online_nps_attributed"),
        F.when(F.col("_covered"), F.lit(DIRECT)).otherwise(F.col("attribution_method")).alias("attribution_method"),
    )
