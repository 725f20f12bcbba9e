"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

Two 64-bit fingerprints that differ in at most four bits agree on one of three
segments up to a single bit. So each fingerprint is filed under its three
segments with one bit left out at a time (64 variants); fingerprints that meet
under a variant are compared in full. Copies share a fingerprint and are folded
into one before that, and inside a variant only enough links are kept to hold
its groups together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachbook.functions.graph import components
from reachbook.llm.common import paired_blocks, read_table, saved, slices

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: First bit and width of the segments; with three of them, four differing bits leave one with at most one.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Fingerprints compared in one group; larger variants are cut into blocks that meet pairwise.
BLOCK_ROWS = 4096


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text over its word shingles, repeats included; 0 without words.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    stops = ends[width - 1 :].tolist()
    starts = [0, *(ends[: len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)), "<u8", len(stops))
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    counts = np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (64 bits in a signed long) of every whole text; null counts as empty."""

    @F.pandas_udf("long")
    def mark(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [fingerprint(t if isinstance(t, str) else None, shingle_words) for t in batch]
            yield pd.Series(np.array(found, np.uint64).view(np.int64))

    return docs.select("doc_id", mark("text").alias("fingerprint"))


def spanning_links(values: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join all unsigned ``values`` connected by steps of at most ``max_bits``; one fewer than values in each group."""
    links, rest = [], values
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            here = queue.pop()
            near = np.bitwise_count(rest ^ here) <= max_bits
            if near.any():
                found = rest[near]
                links += [(int(here), int(v)) for v in found]
                queue.extend(found)
                rest = rest[~near]
    return links


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that connect the ``distinct`` fingerprints lying within ``max_bits`` of each other."""
    if max_bits >= 2 * len(SEGMENTS):
        raise ValueError("more differing bits than the segments can find")
    variants = []
    for first, width in SEGMENTS:
        segment = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))
        variants += [
            segment.bitwiseAND(F.lit(~(1 << bit))) + F.lit((first + bit) << 22) for bit in range(width)
        ]
    # Each row becomes 64, so the few bytes of fingerprints are spread over all partitions first.
    # A hash, since Spark leaves out a step that deals rows by what they are dealt by already.
    wide = distinct.repartition(slices(distinct.sparkSession) // 4, F.xxhash64("fingerprint"))
    filed = wide.select("fingerprint", F.explode(F.array(*variants)).alias("variant"))
    met = (
        paired_blocks(filed, "variant", F.xxhash64("fingerprint"), block_rows)
        .groupBy("variant", "left_block", "right_block")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            sizes = np.diff(column.offsets.to_numpy())
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64) if len(sizes) else sizes
            links: list[tuple[int, int]] = []
            for size in np.unique(sizes):
                at = starts[sizes == size]
                if size <= 16:  # most small groups hold no near pair at all; find that for many at once
                    rows = values[at[:, None] + np.arange(size)]
                    a, b = np.triu_indices(size, 1)
                    at = at[(np.bitwise_count(rows[:, a] ^ rows[:, b]) <= max_bits).any(axis=1)]
                for start in at:
                    links += spanning_links(values[start : start + size], max_bits)
            pairs = np.array(sorted(set(links)), np.uint64).view(np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return met.mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links between
    fingerprints of at most ``max_bits`` differing bits. Null and empty texts have
    fingerprint 0 and are linked like any other. Repeated rows are returned as often as given.
    """
    marked = saved(fingerprints(docs, shingle_words))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(linked_fingerprints(distinct.select("fingerprint"), max_bits, block_rows))
    rooted = saved(
        distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
