"""People behind leads and patients, how long they take to convert, and the campaigns that deserve credit for them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachbook.functions.expressions import utc_day
from reachbook.functions.graph import components
from reachbook.operators.leads import identifiers

CAMPAIGN = ["customer_id", "campaign_id"]
#: Effects below this are rounding noise.
LEAST_EFFECT = 1e-9
#: Numbers (moves times campaigns) that a task holds at once while it follows journeys.
HELD_NUMBERS = 1 << 22


def resolve_people(leads: DataFrame, patients: DataFrame) -> DataFrame:
    """Every lead and patient with the smallest ids and the sizes of the person it belongs to.

    Records that share a click id, email or phone belong to one person, directly or through others.
    """
    records = (
        leads.dropDuplicates(["lead_id"]).select((F.col("lead_id") * 2).alias("record"), identifiers().alias("known"))
        .union(patients.select(F.col("patient_id") * 2 + 1, identifiers()))
    )
    shown = records.select("record", F.inline("known"))
    # Each identifier ties its records to one of them, so a very common one costs no more than its rows.
    first = shown.groupBy("rank", "value").agg(F.min("record").alias("first"))
    links = shown.join(first, ["rank", "value"]).select(F.col("record").alias("a"), F.col("first").alias("b"))
    person = (
        records.select("record").join(components(links), F.col("record") == F.col("node"), "left")
        .select("record", F.coalesce("root", "record").alias("person"))
    )
    is_lead, number = F.col("record") % 2 == 0, F.shiftright("record", 1)
    sizes = person.groupBy("person").agg(
        F.min(F.when(is_lead, number)).alias("first_lead_id"),
        F.min(F.when(~is_lead, number)).alias("first_patient_id"),
        F.count_if(is_lead).alias("leads"),
        F.count_if(~is_lead).alias("patients"),
    )
    return person.join(sizes, "person").select(
        F.when(is_lead, "lead").otherwise("patient").alias("kind"),
        number.alias("record_id"),
        *("first_lead_id", "first_patient_id", "leads", "patients"),
    )


def lead_conversion_curve(leads: DataFrame, patients: DataFrame, people: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of each month's new leads that became patients within so many days, by the product-limit estimate.

    People who haven't converted by ``as_of`` count for as long as they have been watched.
    ``people`` is what :func:`resolve_people` returns for all leads and patients.
    """
    days = (
        leads.select(F.lit("lead").alias("kind"), F.col("lead_id").alias("record_id"), utc_day("created_at").alias("day"))
        .union(patients.select(F.lit("patient"), "patient_id", "intake_date"))
        .where(F.col("day") <= F.lit(as_of))
    )
    clocks = (
        people.where("leads > 0").join(days, ["kind", "record_id"])
        .groupBy("first_lead_id")
        .agg(F.min(F.when(F.col("kind") == "lead", F.col("day"))).alias("start"), F.min(F.when(F.col("kind") == "patient", F.col("day"))).alias("won"))
        .where("start is not null and (won is null or won >= start)")
    )
    stopped = clocks.groupBy(
        F.date_format("start", "yyyy-MM").alias("cohort"), F.datediff(F.coalesce("won", F.lit(as_of)), "start").alias("day")
    ).agg(F.count(F.lit(1)).alias("stopped"), F.count("won").alias("converted"))
    # One row for each day of a cohort.
    by_day = Window.partitionBy("cohort").orderBy("day")
    at_risk = stopped.withColumn("at_risk", F.sum("stopped").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    left = F.product(1 - F.col("converted") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.where("converted > 0").select("cohort", "day", "at_risk", "converted", (1 - left).alias("converted_share"))


def campaign_journeys(leads: DataFrame, patients: DataFrame, people: DataFrame) -> DataFrame:
    """Leads from ads on their way to a patient, or to none: journey, patients (0 if lost), created_at, lead_id, campaign.

    A patient's journey holds all such leads that share an identifier and came by the intake day. Patients who are alike
    in both share a journey. People without a patient have one journey each.
    """
    ads = (
        leads.where("customer_id is not null and campaign_id is not null").dropDuplicates(["lead_id"])
        .select("lead_id", "created_at", F.struct(*CAMPAIGN).alias("campaign"), identifiers().alias("known"))
    )
    alike = patients.groupBy(identifiers().alias("known"), "intake_date").agg(F.count(F.lit(1)).alias("patients"), F.min("patient_id").alias("journey"))
    offered = ads.select("lead_id", "created_at", "campaign", F.inline("known"))
    won = (
        alike.select("journey", "patients", "intake_date", F.inline("known")).join(offered, ["rank", "value"])
        .where(utc_day("created_at") <= F.col("intake_date"))
        .select("journey", "patients", "created_at", "lead_id", "campaign").distinct()
    )
    unmatched = people.where("kind = 'lead' and patients = 0").select(F.col("record_id").alias("lead_id"), (-F.col("first_lead_id") - 1).alias("journey"))
    lost = ads.join(unmatched, "lead_id").select("journey", F.lit(0).cast("long").alias("patients"), "created_at", "lead_id", "campaign")
    return won.union(lost)


def _groups(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest of the ``count`` campaigns that each one is linked to by moves between ``a`` and ``b``, directly or not."""
    least = np.arange(count)
    while True:
        after = least.copy()
        np.minimum.at(after, a, least[b])
        np.minimum.at(after, b, least[a])
        after = after[after]
        if (after == least).all():
            return least
        least = after


def _conversion_chance(source: np.ndarray, target: np.ndarray, chance: np.ndarray, wins: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """Chance of a conversion from each campaign, in one column for each of the ``removed`` ones (-1 removes nothing).

    ``source`` is sorted; ``wins`` is the chance of converting with the next move.
    """
    rows, begins = np.unique(source, return_index=True)
    columns = np.flatnonzero(removed >= 0)
    values = np.zeros((len(wins), len(removed)))
    while True:
        after = np.repeat(wins[:, None], len(removed), axis=1)
        if len(rows):
            after[rows] += np.add.reduceat(chance[:, None] * values[target], begins, axis=0)
        after[removed[columns], columns] = 0
        if np.abs(after - values).max(initial=0) < 1e-15:
            return after
        values = after


def removal_effects(moves: DataFrame) -> DataFrame:
    """campaign and removal_effect: the relative fall in conversions if nobody got to that campaign any more.

    ``moves`` (start, next, n) counts moves between campaigns; start is null at the beginning of a journey,
    next is null at its end, where ``won`` counts the conversions. There is a row for each pair of campaigns that follow
    each other, however many journeys there are. Removing a campaign changes nothing for those that no journey links to
    it, so each is removed only from the group of campaigns that it is linked to.
    """
    table = pd.DataFrame(moves.collect(), columns=moves.columns)
    starts, nexts = ([s and tuple(s) for s in table[c]] for c in ("start", "next"))
    campaigns = sorted({n for n in nexts if n})
    count, number = len(campaigns), {c: i for i, c in enumerate(campaigns)}
    # The beginning is one more state behind the campaigns.
    source, target = (np.array([number[e] if e else count for e in ends], int) for ends in (starts, nexts))
    between = (source < count) & (target < count)
    group = _groups(source[between], target[between], count)
    # Campaigns are numbered anew, so that each group's stand together.
    order = np.argsort(group, kind="stable")
    campaigns, group = [campaigns[i] for i in order], group[order]
    place = np.append(np.argsort(order), count)
    source, target = place[source], place[target]

    chance = table["n"].to_numpy(float) / np.bincount(source, table["n"], count + 1)[source]
    final, first = target == count, source == count
    wins = np.bincount(source[final], (chance * table["won"] / table["n"])[final], count + 1)[:count]
    entry = np.bincount(target[first & ~final], chance[first & ~final], count)
    at = np.flatnonzero(between)[np.argsort(source[between], kind="stable")]
    source, target, chance = source[at], target[at], chance[at]
    usual = _conversion_chance(source, target, chance, wins, np.array([-1]))[:, 0]
    whole = entry @ usual

    def without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = np.sort(batch["id"].to_numpy())
            for g in np.unique(group[ids]):
                low, high = np.searchsorted(group, [g, g + 1])
                own, moved = slice(low, high), slice(*np.searchsorted(source, [low, high]))
                width = max(1, HELD_NUMBERS // (moved.stop - moved.start + high - low))
                asked = ids[group[ids] == g]
                for begin in range(0, len(asked), width):
                    removed = asked[begin : begin + width]
                    left = _conversion_chance(source[moved] - low, target[moved] - low, chance[moved], wins[own], removed - low)
                    lost = entry[own] @ (usual[own, None] - left)
                    effect = lost / whole if whole else np.full(len(removed), np.nan)
                    yield pd.DataFrame([(*campaigns[i], e) for i, e in zip(removed, effect, strict=True)], columns=[*CAMPAIGN, "removal_effect"])

    spark = moves.sparkSession
    found = spark.range(count, numPartitions=min(max(1, count // 16), 200)).mapInPandas(without, "customer_id long, campaign_id long, removal_effect double")
    effect = F.when(F.col("removal_effect") < LEAST_EFFECT, 0.0).otherwise(F.nanvl("removal_effect", F.lit(None).cast("double")))
    return found.withColumn("removal_effect", effect)


def share_patient_credit(leads: DataFrame, patients: DataFrame, people: DataFrame) -> DataFrame:
    """Patients credited to each ad campaign by its removal effect, over all campaigns that brought them leads."""
    journeys = campaign_journeys(leads, patients, people).checkpoint()
    in_order = Window.partitionBy("journey").orderBy("created_at", "lead_id")
    times = F.greatest("patients", F.lit(1))
    steps = journeys.select(
        "patients", times.alias("times"), "campaign", F.lag("campaign").over(in_order).alias("before"), F.lead("lead_id").over(in_order).isNull().alias("last")
    )
    arrived = F.struct(F.col("before").alias("start"), F.col("campaign").alias("next"), F.lit(0).cast("long").alias("won"))
    ended = F.struct(F.col("campaign").alias("start"), F.lit(None).cast(steps.schema["campaign"].dataType).alias("next"), F.col("patients").alias("won"))
    moves = (
        steps.select("times", F.inline(F.array_compact(F.array(arrived, F.when(F.col("last"), ended)))))
        .groupBy("start", "next").agg(F.sum("times").alias("n"), F.sum("won").alias("won"))
    )
    touched = (
        journeys.select("journey", "patients", "campaign.*").distinct()
        .groupBy(*CAMPAIGN).agg(F.sum("patients").alias("touched_patients"))
    )
    won = journeys.where("patients > 0").select("journey", "patients").distinct().agg(F.coalesce(F.sum("patients"), F.lit(0)).alias("won"))
    effects = removal_effects(moves).checkpoint()
    total = effects.agg(F.sum("removal_effect").alias("total"))
    credit = F.col("won") * F.col("removal_effect") / F.col("total")
    # Two tables of one row each.
    return touched.join(effects, CAMPAIGN).crossJoin(F.broadcast(won)).crossJoin(F.broadcast(total)).select(
        *CAMPAIGN, "touched_patients", "removal_effect", F.coalesce(credit, F.lit(0.0)).alias("new_patients")
    )
