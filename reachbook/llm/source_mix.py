"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equally many words. Slot ``t`` is placed at
the fractional part of ``t`` times the golden ratio, and the source whose share
of the cumulative weights covers that point gets the slot; any stretch of the
schedule therefore holds each source close to its weight. Within a source,
documents are shuffled by a hash, laid end to end and cut into blocks as long
as a slot, and the r-th slot of the source takes the r-th block. When the blocks
run out they are read again from the start.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachbook.llm.common import read_table, running_total, saved, slices

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix for each word of the corpus.
MIX_SHARE = 1.5
#: A source is read at most so many times.
MAX_REPEATS = 2.0
SLOT_WORDS = 256

#: Odd multiplier nearest to 2**31 / golden ratio: t * GOLDEN mod 2**31 visits every point once.
GOLDEN, CIRCLE = 1327217885, 1 << 31
CELLS = 4096


@dataclass(frozen=True)
class Source:
    name: str | None
    size: int
    target: float


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def plan_targets(
    sizes: dict[str | None, int],
    weights: tuple[float, ...] = WEIGHTS,
    share: float = MIX_SHARE,
    repeats: float = MAX_REPEATS,
) -> list[Source]:
    """Target words for each source: weighted shares, capped at ``repeats`` times the source, the excess reshared.

    Sources go by code point with null last and take the weights in turn.
    """
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target: dict[str | None, float] = {}
    left, free = share * sum(sizes.values()), set(names)
    while free:
        unit = left / sum(weight[n] for n in free)
        full = {n for n in free if weight[n] * unit > repeats * sizes[n]}
        if not full:
            target |= {n: weight[n] * unit for n in free}
            break
        target |= {n: repeats * sizes[n] for n in full}
        left -= sum(repeats * sizes[n] for n in full)
        free -= full
    return [Source(n, sizes[n], target[n]) for n in names]


def _schedule(spark: SparkSession, plan: list[Source], slot_words: int) -> DataFrame:
    """Slots of the mix: slot, source_no, block, words (taken from the start of that block)."""
    needs = []
    for source in plan:
        words, blocks = math.floor(source.target + 0.5), math.ceil(source.size / slot_words)
        rounds, rest = divmod(words, source.size) if source.size else (0, 0)
        needs.append((words, blocks, rounds * blocks + math.ceil(rest / slot_words)))
    # Spare slots for each source cover how far a stretch of the schedule can be from its weight.
    spare = 2 * math.ceil(math.log2(sum(n for *_, n in needs) + 2)) + 4
    total = sum(n + spare for *_, n in needs)
    cells, low = [], 0.0
    for i, ((words, blocks, need), source) in enumerate(zip(needs, plan, strict=True)):
        high = low + (need + spare) * CIRCLE / total
        for cell in range(int(low * CELLS / CIRCLE), min(CELLS - 1, int(high * CELLS / CIRCLE)) + 1):
            cells.append((cell, low, high if i + 1 < len(plan) else float(CIRCLE), i, words, source.size, blocks, need))
        low = high
    ranges = spark.createDataFrame(
        cells, "cell int, low double, high double, source_no int, goal long, source_words long, blocks long, need long"
    )
    point = F.pmod(F.pmod("id", F.lit(CIRCLE)) * GOLDEN, F.lit(CIRCLE))
    slots = (
        spark.range(total)
        .select(F.col("id").alias("slot"), point.alias("point"))
        .withColumn("cell", F.floor(F.col("point") / (CIRCLE // CELLS)).cast("int"))
        .join(ranges, "cell")
        .where("point >= low and point < high")
        .withColumn("stretch", F.floor(F.col("slot") / (1 << 16)))
    )
    ranked = running_total(slots, ["source_no"], "stretch", ["slot"], F.lit(1), "rank").where("rank < need")
    start = F.floor(F.col("rank") / F.col("blocks")) * F.col("source_words") + F.col("block") * slot_words
    return (
        ranked.withColumn("block", F.pmod("rank", "blocks"))
        .withColumn("words", F.least(F.lit(slot_words), F.col("goal") - start))
        .select("slot", "source_no", "block", "words")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = MIX_SHARE,
    repeats: float = MAX_REPEATS,
    slot_words: int = SLOT_WORDS,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (doc_id, text, source): a table of documents and the schedule.

    Documents: doc_id, size, source_size, target, taken, one row for each row of
    ``docs``. Schedule: slot, doc_id, first_word, words, one row for each stretch
    of a document that a slot reads, in the order of the mix by slot.

    Null and empty texts have size 0 and are never taken. Null is a source of its
    own. Rows that repeat a doc_id are laid side by side and share their taken words
    evenly. The driver holds one line for each source, as the weights do.
    """
    spark = docs.sparkSession
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    totals = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    plan = plan_targets(totals, weights, share, repeats)
    if not plan:
        empty = "doc_id long, size long, source_size long, target double, taken long"
        return spark.createDataFrame([], empty), spark.createDataFrame(
            [], "slot long, doc_id long, first_word long, words long"
        )
    lines = spark.createDataFrame(
        [(s.name, i, s.size, s.target) for i, s in enumerate(plan)],
        "_name string, source_no int, source_size long, target double",
    )
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    placed = sized.join(lines, F.col("source").eqNullSafe(F.col("_name"))).select(
        "doc_id", "size", "source_no", "source_size", "target",
        order.alias("place"), F.pmod(order, F.lit(slices(spark))).alias("piece"),
    )
    laid = running_total(
        placed.where("size > 0"), ["source_no"], "piece", ["place", "doc_id", "size"], F.col("size"), "start"
    )
    last = F.floor((F.col("start") + F.col("size") - 1) / slot_words)
    parts = laid.select(
        "doc_id", "source_no", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / slot_words), last)).alias("block"),
    )
    begin = F.greatest(F.col("start"), F.col("block") * slot_words)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * slot_words + F.col("words"))
    schedule = (
        parts.join(_schedule(spark, plan, slot_words), ["source_no", "block"])
        .select("slot", "doc_id", (begin - F.col("start")).alias("first_word"), (end - begin).alias("words"))
        .where("words > 0")
    )
    taken = schedule.groupBy("doc_id").agg(F.sum("words").alias("_taken"))
    rows = placed.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows"))
    documents = (
        placed.join(taken.join(rows, "doc_id"), "doc_id", "left")
        .select(
            "doc_id", "size", "source_size", "target",
            F.when(F.col("size") > 0, F.floor(F.coalesce(F.col("_taken") / F.col("_rows"), F.lit(0)) + 0.5))
            .otherwise(0).cast("long").alias("taken"),
        )
    )
    return documents, schedule


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix_sources(read_table(spark, root, "documents"))[0]
