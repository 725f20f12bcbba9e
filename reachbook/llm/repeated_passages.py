"""Removal of byte strings that occurred before, anywhere in the corpus, by suffix arrays.

Every string of ``length`` bytes contains one ``GRAM``-byte piece whose hash is the
smallest; equal strings share it. Stretches of a text whose strings share that
piece form a block, and blocks are filed under it, so all places of a string
meet. Equal blocks are folded into one with its first place. Where different
blocks meet under a piece, a suffix array over their bytes puts equal strings side
by side, and all but the first of them are removed. Stretches of a block whose
surroundings of the piece no other block has are left out of the array. Pieces with
very many blocks are dealt to several tasks in which every two of them still meet.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachbook.llm.common import in_paired_blocks, read_table, stored
from reachbook.llm.suffix_sort import repeated_windows

LENGTH = 100
#: A multiple of 8.
GRAM = 40
#: Bits that hold a position while the smallest piece is looked for. Longer texts are cut into stretches, which
#: also bounds the memory that a text takes.
PLACE_BITS = 22
#: Blocks of one piece that a task compares, and bytes sorted together.
BLOCK_ROWS, SORTED_BYTES = 2048, 8192
#: Strings are told apart by their piece's surroundings in steps of so many bytes.
REACH = 15

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(raw: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from every position."""
    words = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    count = len(raw) - GRAM + 1
    mixed = words[:count] * _ODD
    for i in range(1, GRAM // 8):
        mixed ^= mixed >> np.uint64(31)
        mixed += words[8 * i : 8 * i + count]
        mixed *= _ODD
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values, from running minima of both directions within chunks."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    chunks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(chunks, axis=1).ravel()
    back = np.minimum.accumulate(chunks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def text_pieces(raw: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Piece hash, first string start, number of strings and bytes before the piece of every block of a text."""
    size = 1 << PLACE_BITS
    if len(raw) <= size:
        return _stretch_pieces(raw, length)
    # Stretches overlap by one byte less than a string, so every string lies in exactly one.
    begins = range(0, len(raw) - length + 1, size - length + 1)
    found = [_stretch_pieces(raw[b : b + size], length) for b in begins]
    keys, starts, counts, leads = (np.concatenate(column) for column in zip(*found, strict=True))
    return keys, starts + np.repeat(begins, [len(f[0]) for f in found]), counts, leads


def _stretch_pieces(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    if len(raw) < length:
        empty = np.empty(0, np.int64)
        return empty, empty, empty, empty
    hashes = _gram_hashes(np.frombuffer(raw, np.uint8))
    # Equal pieces in one string: the leftmost counts, so a text that repeats itself nearby makes blocks of its own.
    bits = np.uint64(PLACE_BITS)
    ranked = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    least = _window_minimum(ranked, length - GRAM + 1)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    counts = np.diff(np.append(starts, len(least)))
    pieces = (least[starts] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    return hashes[pieces].view(np.int64), starts, counts, pieces - starts


def text_blocks(raw: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """As :func:`text_pieces`, with a hash of each block's content after that of its piece."""
    keys, starts, counts, leads = text_pieces(raw, length)
    ends = (starts + counts + length - 1).tolist()
    digest = xxhash.xxh3_64_intdigest
    bodies = np.fromiter((digest(raw[a:b]) for a, b in zip(starts.tolist(), ends, strict=True)), np.uint64, len(starts))
    return keys, bodies.view(np.int64), starts, counts, leads


def _raw(value: object) -> bytes:
    return bytes(value) if isinstance(value, bytes | bytearray | memoryview) else b""


def _corpus_keys(texts: DataFrame, length: int) -> DataFrame:
    """Only the piece hashes of all blocks, a row for each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found = [text_pieces(r or b"", length)[0] for r in batch.column("raw")[at : at + 256].to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["key"])

    return texts.select("raw").mapInArrow(cut, "key long")


def _corpus_blocks(texts: DataFrame, length: int) -> DataFrame:
    """key, body, doc_id, place (first start), starts (how many) and lead (bytes before the piece) of all blocks.

    A body that a document repeats has ``again`` set for its later places.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                found = [text_blocks(_raw(r), length) for r in part["raw"]]
                sizes = [len(f[0]) for f in found]
                key, body, place, starts, lead = (np.concatenate([f[i] for f in found]) for i in range(5))
                number = np.repeat(np.arange(len(part)), sizes)
                order = np.lexsort((place, body, key, number))
                same = np.zeros(len(order), bool)
                same[1:] = np.all([x[order][1:] == x[order][:-1] for x in (key, body, number)], axis=0)
                again = np.empty(len(order), bool)
                again[order] = same
                yield pd.DataFrame(
                    {"key": key, "body": body, "doc_id": np.repeat(part["doc_id"].to_numpy(), sizes),
                     "place": place, "starts": starts, "lead": lead, "again": again}
                )

    return texts.mapInPandas(cut, "key long, body long, doc_id long, place long, starts int, lead int, again boolean")


def likely_repeats(members: list[dict], length: int = LENGTH) -> Iterator[tuple[dict, int, int]]:
    """Blocks of one piece (raw, lead) with the first and last offset of strings that another block may hold too.

    A string has some bytes before the piece and the rest of its ``length`` behind
    it. Two equal strings therefore share the piece with at least as much around it,
    rounded down to steps of REACH. A block may come up several times.
    """
    alike = defaultdict(list)
    for member in members:
        raw, lead = member["raw"], member["lead"]
        least = lead - (len(raw) - length)
        for before in range(least - least % REACH, lead + 1, REACH):
            behind = max(GRAM, length - before - REACH + 1)
            alike[before, raw[lead - before : lead + behind]].append(member)
    for (before, _), found in alike.items():
        if len(found) > 1:
            for m in found:
                yield m, max(0, m["lead"] - before - REACH + 1), min(len(m["raw"]) - length, m["lead"] - before)


def _compared(blocks: DataFrame, length: int) -> DataFrame:
    """Repeated strings among different blocks of a piece (key, members, doc_id, place, lead, raw): doc_id, start, stop."""
    groups = (
        in_paired_blocks(blocks, F.ceil(F.col("members") / BLOCK_ROWS).cast("int"), F.xxhash64("doc_id", "place"))
        .groupBy("key", "left_block", "right_block")
        .agg(F.collect_list(F.struct("doc_id", "place", "lead", "raw")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def repeated(stretches: dict[tuple[int, int], tuple[bytes, int, int]]) -> Iterator[tuple[int, int, int]]:
        """Equal strings only occur within a group, so groups may be sorted together; a block in several of them counts once."""
        members = [(doc_id, place + a, raw[a : b + length]) for (doc_id, place), (raw, a, b) in sorted(stretches.items())]
        sizes = [len(raw) for _, _, raw in members]
        begin = np.cumsum([0, *[s + 1 for s in sizes[:-1]]])
        counts = np.array(sizes) - length + 1
        owner = np.repeat(np.arange(len(members)), counts)
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        classes = repeated_windows(b"\0".join(raw for _, _, raw in members), begin[owner] + offset, length)
        later = np.ones(len(owner), bool)
        later[np.unique(classes, return_index=True)[1]] = False
        hits = np.flatnonzero(later)
        if len(hits):
            breaks = np.flatnonzero((np.diff(hits) > 1) | (np.diff(owner[hits]) > 0))
            for a, b in zip(np.append(0, breaks + 1), np.append(breaks, len(hits) - 1), strict=True):
                doc_id, place, _ = members[owner[hits[a]]]
                yield doc_id, int(place + offset[hits[a]]), int(place + offset[hits[b]] + length)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, waiting = [], {}
            for members in batch["members"]:
                for m, first, last in likely_repeats(members, length):
                    _, a, b = waiting.get((m["doc_id"], m["place"]), (b"", first, last))
                    waiting[m["doc_id"], m["place"]] = m["raw"], min(a, first), max(b, last)
                if sum(b - a + length for _, a, b in waiting.values()) >= SORTED_BYTES:
                    rows.extend(repeated(waiting))
                    waiting = {}
            if waiting:
                rows.extend(repeated(waiting))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "stop"])

    return groups.mapInPandas(compare, "doc_id long, start long, stop long")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id and spans (start, stop in UTF-8 bytes, in order, may overlap) to remove from ``docs`` (doc_id, text).

    A byte is removed if a string of ``length`` bytes that covers it also starts at
    an earlier place: in a document with a smaller doc_id, or before it in the same
    one. Only documents with spans are returned. Null and short texts have none, and
    rows that repeat a doc_id count as one document.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    raw = F.encode("text", "UTF-8").alias("raw")
    whole = texts.select(F.col("doc_id").cast("long"), raw)
    blocks = _corpus_blocks(whole, length)
    # Most pieces occur once; only the others go further.
    known = _corpus_keys(whole, length).groupBy("key").agg(F.count(F.lit(1)).alias("_places")).where("_places > 1").select("key")
    shared = stored(blocks.join(known, "key"))
    firsts = shared.groupBy("key", "body").agg(F.min("doc_id").alias("first_id"))
    met = shared.join(firsts, ["key", "body"])
    stop = F.col("place") + F.col("starts") + length - 1
    copies = met.where("again or doc_id > first_id").select("doc_id", F.col("place").alias("start"), stop.alias("stop"))
    # Every body is compared at its first place, so the bodies of a piece are the members of its group.
    mixed = firsts.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    asked = (
        met.where("not again and doc_id = first_id").join(mixed, "key")
        .groupBy("doc_id").agg(F.collect_set(F.struct("key", "members", "place", "lead", stop.alias("stop"))).alias("asked"))
    )
    cut = F.transform(
        "asked",
        lambda b: F.struct(b["key"], b["members"], b["place"], b["lead"], F.substring("raw", (b["place"] + 1).cast("int"), (b["stop"] - b["place"]).cast("int")).alias("raw")),
    )
    fetched = (
        texts.join(asked, "doc_id").select("doc_id", "asked", raw)
        .select("doc_id", F.inline(cut))
    )
    return (
        copies.union(_compared(fetched, length))
        .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    )


def without_spans(raw: bytes, spans: list | None) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of separate runs removed."""
    kept, end, runs = [], 0, 0
    gone = 0
    for span in spans if spans is not None else ():
        start, stop = span["start"], min(span["stop"], len(raw))
        if start > gone or not runs:
            kept.append(raw[end:start])
            runs += 1
        gone = end = max(gone, stop)
    return b"".join([*kept, raw[end:]]), runs


def passages_removed(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``text`` less its repeated strings; characters cut in half at an edge are dropped whole."""
    spans = repeated_spans(docs, length).select(F.col("doc_id").alias("_span_id"), F.col("spans").alias("_spans"))

    @F.pandas_udf("string")
    def keep(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, found in batches:
            yield pd.Series(
                [
                    t if s is None or not isinstance(t, str) else without_spans(t.encode(), s)[0].decode("utf-8", "ignore")
                    for t, s in zip(texts, found, strict=True)
                ],
                dtype=object,
            )

    joined = docs.join(spans, F.col("doc_id") == F.col("_span_id"), "left")
    return joined.select(*[keep("text", "_spans").alias("text") if c == "text" else F.col(c) for c in docs.columns])


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without 100-byte strings that occurred before."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    spans = repeated_spans(docs).withColumnRenamed("doc_id", "_span_id")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, raw, found in zip(batch["doc_id"], batch["raw"], batch["spans"], strict=True):
                whole = _raw(raw)
                kept, runs = without_spans(whole, found)
                rows.append((doc_id, len(whole), len(whole) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    # With the same filter as where blocks are fetched, one shuffle of the texts serves both.
    return (
        docs.where("doc_id is not null").join(spans, F.col("doc_id") == F.col("_span_id"), "left")
        .unionByName(docs.where("doc_id is null"), allowMissingColumns=True)
        .select("doc_id", F.encode("text", "UTF-8").alias("raw"), "spans")
        .mapInPandas(measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    )
