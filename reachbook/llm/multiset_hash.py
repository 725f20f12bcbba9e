"""Document fingerprints by a homomorphic multiset hash over paragraphs.

Every paragraph is hashed to a wide vector and a document's fingerprint is the
sum of its paragraphs' vectors, each component modulo a power of two. Documents
with the same paragraphs in any order have equal fingerprints, and adding or
removing a paragraph is adding or subtracting its vector.

A paragraph's vector has its hash in one of ``LANES`` components and, so that
equality rests on more, two further hashes in two components shared by all.
Lanes that no changed paragraph falls on stay equal, so the share of equal ones
tells how much two documents have in common. Half of the lanes take three
quarters of the paragraphs, a quarter of the lanes most of the rest, and so on,
which keeps some of them telling for documents of any length.

A vector is kept as the sorted list of its non-zero components, each a number
that holds the component's place above its 32-bit value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reachbook.llm.common import read_table, slices

LANES = 64
#: First lane and number of lanes of each level; level n takes about one paragraph in 4**n.
LEVELS = ((0, 32), (32, 16), (48, 8), (56, 8))
#: Components are sums modulo 2**32.
MASK = (1 << 32) - 1
#: Paragraphs end at line breaks, and long running text is also cut after sentences.
PARAGRAPH_END = r"\n+|(?<=[.!?])\s+"


def _lane(h: Column) -> Column:
    """Which of the lanes a hash falls on."""
    level = F.shiftrightunsigned(h, 50)
    spot = F.shiftrightunsigned(h, 40).bitwiseAND(F.lit(31))
    lane = LEVELS[0][0] + spot
    for step, (first, width) in enumerate(LEVELS[1:], 1):
        lane = F.when(level.bitwiseAND(F.lit(4**step - 1)) == 0, first + spot % width).otherwise(lane)
    return lane.cast("int")


def _component(place: int | Column, total: Column) -> Column:
    return (F.lit(place) if isinstance(place, int) else place).cast("long") * (MASK + 1) + total.bitwiseAND(F.lit(MASK))


def multiset_vectors(texts: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """One row for each row of ``texts``: ``keys`` and a vector for each text column, named by ``columns``.

    ``keys`` must tell the rows apart. Null texts count as empty. Sums are taken
    lane by lane, then gathered; if ``texts`` is partitioned by some of the keys,
    nothing is shuffled.
    """
    versions = F.array(*[
        F.struct(F.lit(i).alias("version"), F.coalesce(F.col(c), F.lit("")).alias("text")) for i, c in enumerate(columns)
    ])
    h = F.col("_hash")
    lanes = (
        texts.select(*keys, F.explode(versions).alias("_v"))
        .select(*keys, F.col("_v.version").alias("_version"), F.explode(F.split("_v.text", PARAGRAPH_END)).alias("_p"))
        .select(*keys, "_version", F.xxhash64("_p").alias("_hash"), F.hash("_p").cast("long").alias("_second"))
        .groupBy(*keys, "_version", _lane(h).alias("_lane"))
        .agg(
            F.sum(h.bitwiseAND(F.lit(MASK))).alias("_sum"),
            F.sum(F.shiftrightunsigned(h, 32)).alias("_high"),
            F.sum("_second").alias("_other"),
        )
    )

    def vector(version: int) -> Column:
        here = F.col("_version") == version
        return F.concat(
            F.sort_array(F.collect_list(F.when(here, _component(F.col("_lane"), F.col("_sum"))))),
            F.array(_component(LANES, F.sum(F.when(here, F.col("_high"))))),
            F.array(_component(LANES + 1, F.sum(F.when(here, F.col("_other"))))),
        )

    return lanes.groupBy(*keys).agg(*[vector(i).alias(name) for i, name in enumerate(columns.values())])


def add_vectors(a: Column, b: Column, sign: int = 1) -> Column:
    """Vector of two documents taken together, or with ``sign=-1`` of the first without the second."""

    def components(vector: Column) -> Column:
        return F.map_from_entries(
            F.transform(vector, lambda x: F.struct(F.shiftrightunsigned(x, 32), x.bitwiseAND(F.lit(MASK))))
        )

    total = F.map_zip_with(
        components(a), components(b),
        lambda place, x, y: _component(place, F.coalesce(x, F.lit(0)) + sign * F.coalesce(y, F.lit(0))),
    )
    kept = F.filter(F.map_values(total), lambda x: (x.bitwiseAND(F.lit(MASK)) != 0) | (x >= LANES * (MASK + 1)))
    return F.sort_array(kept)


def vector_text(vector: Column) -> Column:
    """The vector in hexadecimal: for each component two digits for its place and eight for its value."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.lower(F.hex(x)), 10, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """1 for equal vectors, else the share of the lanes that either uses in which both are equal."""
    x, y = F.slice(a, 1, F.size(a) - 2), F.slice(b, 1, F.size(b) - 2)
    same = F.size(F.array_intersect(x, y))
    places = [F.transform(v, lambda c: F.shiftrightunsigned(c, 32)) for v in (x, y)]
    return F.when(a == b, 1.0).otherwise(same / F.greatest(F.size(F.array_union(*places)), F.lit(1))).cast("double")


def with_next(rows: DataFrame, key: str, pieces: int) -> tuple[DataFrame, WindowSpec]:
    """``rows`` dealt into ranges of ``key``, each with a copy of the row that follows it (``guest``).

    With the window returned, ``lead`` finds the next row by ascending key; the
    last row is followed by the first. Range borders are keys of the table, found by
    one aggregation; no range outgrows its share and no single task sees all rows.
    Null keys come first.
    """
    shares = F.array(*[F.lit(i / pieces) for i in range(1, pieces)]) if pieces > 1 else F.array(F.lit(0.5))
    found = rows.agg(
        F.percentile_approx(key, shares, F.lit(20 * pieces)).alias("borders"), F.min(key).alias("least"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("nulls"),
    ).first()
    first = None if found["nulls"] else found["least"]
    borders = sorted({b for b in found["borders"] or [] if found["nulls"] or b > found["least"]})
    of = F.array(*[F.lit(b) for b in borders]).cast("array<long>")
    piece = F.coalesce(F.size(F.filter(of, lambda b: b <= F.col(key))), F.lit(0))
    own = F.struct(piece.alias("piece"), F.lit(False).alias("guest"), F.lit(0).alias("turn"))
    before = F.struct((piece - 1).alias("piece"), F.lit(True).alias("guest"), F.lit(0).alias("turn"))
    around = F.struct(F.lit(len(borders)).alias("piece"), F.lit(True).alias("guest"), F.lit(1).alias("turn"))
    places = F.filter(
        F.array(
            own,
            F.when(F.array_contains(of, F.col(key)), before) if borders else F.lit(None),
            F.when(F.col(key).eqNullSafe(F.lit(first).cast("long")), around),
        ),
        lambda p: p.isNotNull(),
    )
    dealt = rows.withColumn("_place", F.explode(places)).select("*", "_place.*").drop("_place")
    return dealt, Window.partitionBy("piece").orderBy("turn", key, "guest")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text of ``docs`` (doc_id, text) and of its edited form, and how alike they are.

    The edited text has its last quarter of code points replaced by as many, or all,
    from the start of the next document by doc_id; the last document is followed by
    the first. Null texts are empty. Texts are shuffled once.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    dealt, following = with_next(texts, "doc_id", slices(docs.sparkSession) // 2)
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("next_text", F.lit(1), quarter)
    )
    pairs = dealt.withColumn("next_text", F.coalesce(F.lead("text").over(following), F.lit(""))).select(
        "doc_id", "piece", "guest", "turn", "text", edited.alias("edited"), F.monotonically_increasing_id().alias("row"),
        F.length("text").cast("long").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
    )
    keys = ["piece", "row", "doc_id", "guest", "turn", "n_chars", "edited_sha256"]
    vectors = multiset_vectors(pairs, keys, {"text": "vector", "edited": "edited_vector"})
    return (
        vectors.withColumn("next_vector", F.lead("vector").over(following))
        .where(~F.col("guest"))
        .select(
            "doc_id", "n_chars", "edited_sha256",
            vector_text(F.col("vector")).alias("fingerprint"),
            vector_text(F.col("edited_vector")).alias("edited_fingerprint"),
            likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
            likeness(F.col("vector"), F.col("next_vector")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and its edited form."""
    return fingerprint_documents(read_table(spark, root, "documents"))
