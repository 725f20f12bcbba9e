"""Removal of all copies of long word sequences, found behind a count-min sketch.

A window of words is filed under one short piece of it, the one with
the smallest hash; equal windows share it, so a piece occurs at least as often as any
window filed under it. A first pass counts the pieces in a sketch for each partition and
merges these. The sketch may count too many, never too few: windows it finds once
can't be repeated. A second pass sends on only the others, and groups them exactly:
neighbouring windows of one piece form a stretch, equal stretches are counted as a
whole, and only where different ones share a piece are their single windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachbook.llm.common import read_table, stored

WINDOW = 35
#: The sketch has so many rows of 2 ** CELL_BITS cells. A cell counts 0, 1 or more, in two bits, 16 MB in all. More text
#: than some 100 million words for each 2 ** 25 cells lets more windows through to the exact count, and loses none.
SKETCH_ROWS, CELL_BITS = 2, 25
#: Sketches are merged in blocks of so many bytes.
BLOCK_BYTES = 1 << 17
#: Texts are hashed together, or in parts, of about so many words, and so many bits hold a place in them.
PART_WORDS, PLACE_BITS = 1 << 17, 19

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring sequences from their hashes."""
    mixed = (left ^ (left >> np.uint64(29))) * _ODD + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD
    return mixed ^ (mixed >> np.uint64(31))


def sequence_hashes(words: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each of ``lengths`` (ascending), the hash of so many words from every place, out of the words' own hashes."""
    found, hashes, size = [], words, 1
    for length in lengths:
        while size * 2 <= length:
            hashes, size = _joined(hashes[:-size], hashes[size:]), size * 2
        # Two overlapping sequences tell the whole one.
        rest = length - size
        found.append(_joined(hashes[:-rest], hashes[rest:]) if rest else hashes)
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _hashed_words(text: str | None) -> np.ndarray:
    """Hash of every word; words are what stands between ASCII white space."""
    words = (text or "").encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _stretches(parts: list[tuple[int, int, np.ndarray]], window: int) -> tuple[np.ndarray, ...]:
    """As :func:`text_stretches` for parts of texts: number of the text, first word and hashes of the words."""
    rows, begins, hashes = zip(*parts, strict=True)
    sizes, words = np.array([len(h) for h in hashes]), np.concatenate(hashes)
    piece = 1 << max(0, (window // 4).bit_length() - 1)
    pieces, windows = sequence_hashes(words, (piece, window))
    # Equal pieces in one window: the leftmost counts, so equal windows have theirs at the same place.
    bits = np.uint64(PLACE_BITS)
    ranked = (pieces >> bits << bits) | np.arange(len(pieces), dtype=np.uint64)
    place = (_least(ranked, window - piece + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    ends, inside = np.cumsum(sizes), sizes - window + 1
    index = np.arange(inside.sum()) + np.repeat(ends - sizes - np.cumsum(inside) + inside, inside)
    starts = np.append(0, np.flatnonzero(np.diff(place[index])) + 1)
    counts = np.diff(np.append(starts, len(index)))
    first = index[starts]
    part = np.searchsorted(ends, first, side="right")
    # The first and the last window overlap, so they tell all words of a stretch.
    body = _joined(windows[first], windows[first + counts - 1]) + counts.astype(np.uint64)
    return np.array(rows)[part], pieces[place[first]], body, np.array(begins)[part] + first - (ends - sizes)[part], counts


def text_stretches(texts: Iterable[str | None], window: int = WINDOW) -> Iterator[tuple[np.ndarray, ...]]:
    """Number of the text, piece, body (hash of all words), first window and number of windows of all stretches."""
    waiting, held = [], 0
    for row, text in enumerate(texts):
        words = _hashed_words(text)
        for begin in range(0, len(words) - window + 1, PART_WORDS):
            waiting.append((row, begin, words[begin : begin + PART_WORDS + window - 1]))
            held += len(waiting[-1][2])
            if held >= PART_WORDS:
                yield _stretches(waiting, window)
                waiting, held = [], 0
    if waiting:
        yield _stretches(waiting, window)


def _cells(pieces: np.ndarray, row: int, cell_bits: int) -> np.ndarray:
    """The cells of a sketch row that count ``pieces``."""
    return ((pieces * (_ODD + np.uint64(2 * row))) >> np.uint64(64 - cell_bits)).astype(np.int64)


def _add(once: np.ndarray, more: np.ndarray, cells: np.ndarray) -> None:
    """Count ``cells`` in the bits of ``once`` and, where they were counted before, of ``more``."""
    cells, counts = np.unique(cells, return_counts=True)
    place, bit = cells >> 3, (1 << (cells & 7)).astype(np.uint8)
    again = (counts > 1) | (once[place] & bit > 0)
    np.bitwise_or.at(more, place[again], bit[again])
    np.bitwise_or.at(once, place, bit)


def repeat_sketch(docs: DataFrame, window: int = WINDOW, cell_bits: int = CELL_BITS) -> np.ndarray:
    """For each row of the sketch, a bit for each cell that counts more than one piece of ``docs`` (text).

    Its size is fixed, whatever the number of documents, so it can be sent to every task.
    """
    size = 1 << (cell_bits - 3)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((SKETCH_ROWS, 2, size), np.uint8)
        for batch in batches:
            for _, pieces, *_ in text_stretches(_texts(batch), window):
                for row in range(SKETCH_ROWS):
                    _add(*sketch[row], _cells(pieces, row, cell_bits))
        for row in range(SKETCH_ROWS):
            for at in range(0, size, BLOCK_BYTES):
                once, more = sketch[row, :, at : at + BLOCK_BYTES]
                if once.any():
                    yield block(row * size + at, once, more)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                at = batch.column("at")[i].as_py()
                once, more = (np.frombuffer(batch.column(c)[i].as_buffer(), np.uint8) for c in ("once", "more"))
                if at in merged:
                    before, repeated = merged[at]
                    merged[at] = before | once, repeated | more | (before & once)
                else:
                    merged[at] = once.copy(), more.copy()
        for at, (once, more) in merged.items():
            yield block(at, once, more)

    def block(at: int, once: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
        helper = TaskContext.get().partitionId() % 16
        return pa.RecordBatch.from_pylist([{"at": at, "helper": helper, "once": once.tobytes(), "more": more.tobytes()}], columns)

    columns = pa.schema([("at", pa.int64()), ("helper", pa.int32()), ("once", pa.binary()), ("more", pa.binary())])
    schema = "at long, helper int, once binary, more binary"
    sketches = docs.select("text").mapInArrow(count, schema)
    # Blocks are first merged in several tasks each, then the few results once more.
    merged = sketches.repartition("at", "helper").mapInArrow(merge, schema).repartition("at").mapInArrow(merge, schema)
    repeated = np.zeros(SKETCH_ROWS * size, np.uint8)
    for block in merged.select("at", "more").collect():
        repeated[block["at"] : block["at"] + len(block["more"])] = np.frombuffer(block["more"], np.uint8)
    return repeated.reshape(SKETCH_ROWS, size)


def _texts(batch: pa.RecordBatch) -> Iterator[str | None]:
    return (text.as_py() for text in batch.column("text"))


def _likely_repeats(docs: DataFrame, sketch: Broadcast, window: int, cell_bits: int) -> DataFrame:
    """Stretches whose piece the sketch counts more than once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = sketch.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for rows, pieces, bodies, places, counts in text_stretches(_texts(batch), window):
                likely = np.ones(len(pieces), bool)
                for row in range(SKETCH_ROWS):
                    cells = _cells(pieces, row, cell_bits)
                    likely &= (repeated[row, cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 > 0
                columns = (pieces.view(np.int64), bodies.view(np.int64), ids[rows], places, counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[likely], pa.int64()) for c in columns], ["piece", "body", "doc_id", "place", "windows"]
                )

    return docs.select("doc_id", "text").mapInArrow(cut, "piece long, body long, doc_id long, place long, windows long")


def _single_windows(docs: DataFrame, stretches: DataFrame, window: int) -> DataFrame:
    """Every window of ``stretches`` (piece, copies, doc_id, place, windows) with its hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, asked in zip(batch.column("doc_id"), batch.column("text"), batch.column("asked"), strict=True):
                hashes = sequence_hashes(_hashed_words(text.as_py()), (window,))[0].view(np.int64)
                piece, copies, place, windows = (asked.values.field(i).to_numpy() for i in range(4))
                places = np.repeat(place - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                # Only rows that repeat an id can ask for places beyond a text.
                there = places < len(hashes)
                columns = [np.repeat(piece, windows), np.repeat(copies, windows), np.full(len(places), doc_id.as_py()), places]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c[there], pa.int64()) for c in columns), pa.array(hashes[places[there]])],
                    ["piece", "copies", "doc_id", "place", "hash"],
                )

    # As many as a text has at most.
    asked = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("piece", "copies", "place", "windows")).alias("asked"))
    return docs.join(asked, "doc_id").select("doc_id", "text", "asked").mapInArrow(
        cut, "piece long, copies long, doc_id long, place long, hash long"
    )


def repeated_windows(docs: DataFrame, window: int = WINDOW, cell_bits: int = CELL_BITS) -> DataFrame:
    """doc_id and spans (first and last window, by their first word) of all windows in ``docs`` that occur more than once.

    Only documents (doc_id, text) with such windows are returned. Null texts have no words, and documents without an
    id are left out. An id must not stand for different texts.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    sketch = docs.sparkSession.sparkContext.broadcast(repeat_sketch(docs, window, cell_bits))
    likely = stored(_likely_repeats(docs, sketch, window, cell_bits))
    bodies = stored(
        likely.groupBy("piece", "body")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "place", "windows")).alias("first"))
    )
    copied = likely.join(bodies.where("copies > 1").select("piece", "body"), ["piece", "body"])
    whole = copied.select("doc_id", F.col("place").alias("first"), (F.col("place") + F.col("windows") - 1).alias("last"))
    # Different stretches of one piece may share some windows. Of equal ones, the first is compared for all.
    mixed = bodies.groupBy("piece").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("piece")
    single = stored(_single_windows(docs, bodies.join(mixed, "piece").select("piece", "copies", "first.*"), window))
    again = single.groupBy("piece", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("piece", "hash")
    parts = single.where("copies = 1").join(again, ["piece", "hash"]).select("doc_id", F.col("place").alias("first"), F.col("place").alias("last"))
    return whole.union(parts).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))


def without_windows(words: list[bytes], spans: list | None, window: int = WINDOW) -> list[bytes]:
    """The ``words`` that no window of ``spans`` covers."""
    kept, end = [], 0
    for span in spans if spans is not None else ():
        kept += words[end : span["first"]] if span["first"] > end else []
        end = max(end, span["last"] + window)
    return kept + words[end:]


def document_windows(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the sequences of 35 words that occur more than once."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    spans = repeated_windows(docs).withColumnRenamed("doc_id", "_span_id")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["spans"], strict=True):
                words = text.encode().split() if isinstance(text, str) else []
                kept = without_windows(words, found)
                rows.append((doc_id, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return docs.join(spans, F.col("doc_id") == F.col("_span_id"), "left").select("doc_id", "text", "spans").mapInPandas(
        measure, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )
