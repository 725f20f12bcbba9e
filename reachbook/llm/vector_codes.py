"""Compression of vectors to a few bytes: every part of a vector becomes the index of its nearest codebook entry.

Components are whole numbers, so results don't depend on how the rows are dealt.
Codebooks are trained by Lloyd's rounds with adaptive distance bounds: beside its
entry, each part remembers a few runners-up with lower bounds of their distances
in ascending order, and one bound for all other entries. When entries move, bounds
shrink by as much. Parts whose own distance stays below all bounds keep their entry
unseen; the others are settled by exact distances to the runners-up, or to
all entries once the last bound is passed. How many runners-up are kept follows from
how many were needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachbook.llm.common import read_table, saved, stored

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Greatest whole-number component, so that distances are exact in double precision.
LARGEST = 1 << 23
#: Runners-up are kept for this share of parts; the rest are compared with all entries.
SETTLED = 0.99


def nearest(x: np.ndarray, book: np.ndarray, tracked: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``tracked`` nearest entries of each row of ``x`` in order, lower bounds of the next ones, squared distance.

    Ties go to the lower index. Bound i is that of the entry in place i + 1; the last one holds for all others too.
    """
    count = len(book)
    squares = (x * x).sum(1)[:, None] - 2 * (x @ book.T) + (book * book).sum(1)
    # Distance and index in one number.
    ranked = squares.astype(np.int64) * count + np.arange(count)
    tracked = min(tracked, count)
    if tracked < count:
        ranked = np.partition(ranked, range(tracked + 1), axis=1)[:, : tracked + 1]
    else:
        ranked = np.sort(ranked, axis=1)
    found = ranked // count
    bounds = np.full((len(x), tracked), np.inf, np.float32)
    bounds[:, : found.shape[1] - 1] = below(np.sqrt(found[:, 1:]))
    return (ranked % count)[:, :tracked].astype(np.uint8), bounds, found[:, 0]


def below(distances: np.ndarray) -> np.ndarray:
    """Single-precision numbers that are never above ``distances``."""
    return np.nextafter(distances.astype(np.float32), np.float32(-np.inf))


def settle(
    x: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`nearest` for rows whose entries and bounds were known before entries ``moved``; also the bounds passed."""
    shrunk = bounds - np.column_stack([moved[near[:, 1:]], np.full(len(x), moved.max())])
    # A bound also holds for all entries behind it, which keeps them in order.
    bounds = below(np.minimum.accumulate(shrunk[:, ::-1], axis=1)[:, ::-1])
    near, own = near.copy(), ((x - book[near[:, 0]]) ** 2).sum(1).astype(np.int64)
    passed = (bounds <= np.sqrt(own)[:, None] * (1 + 1e-9)).sum(1)
    tracked = near.shape[1]
    unsure = np.flatnonzero((passed > 0) & (passed < tracked))
    if len(unsure):
        exact = ((x[unsure, None] - book[near[unsure]]) ** 2).sum(2).astype(np.int64) * len(book) + near[unsure]
        exact.sort(axis=1)
        near[unsure], own[unsure] = exact % len(book), exact[:, 0] // len(book)
        outer = bounds[unsure, -1:]
        bounds[unsure, :-1] = np.minimum(below(np.sqrt(exact[:, 1:] // len(book))), outer)
    lost = np.flatnonzero(passed == tracked)
    if len(lost):
        near[lost], bounds[lost], own[lost] = nearest(x[lost], book, tracked)
    return near, bounds, own, passed


def _vectors(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """Components as (row, part, place within the part)."""
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(batch.num_rows, parts, -1)


def _known(batch: pa.RecordBatch, name: str, kind: type, parts: int) -> np.ndarray:
    """What was kept of each part; rows that keep fewer runners-up than others set the number for all."""
    cells = [np.frombuffer(cell, kind).reshape(parts, -1) for cell in batch.column(name).to_pylist()]
    fewest = min(c.shape[1] for c in cells)
    return np.stack([c[:, :fewest] for c in cells])


def _assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """``rows`` (row, vector and, from the second time on, near and bounds) with near, bounds and error."""
    parts, entries, _ = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _vectors(batch, parts)
            if moved is None:
                found = [nearest(x[:, p], books[p], max(2, entries // 8)) for p in range(parts)]
                kept = found[0][0].shape[1]
            else:
                near, bounds = _known(batch, "near", np.uint8, parts), _known(batch, "bounds", np.float32, parts)
                found = [settle(x[:, p], books[p], moved[p], near[:, p], bounds[:, p]) for p in range(parts)]
                kept = max(1, int(np.quantile([f[3] for f in found], SETTLED)) + 1)
            near, bounds = (np.stack([f[i] for f in found], axis=1)[:, :, :kept] for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("vector"),
                    pa.array([n.tobytes() for n in near], pa.binary()),
                    pa.array([b.tobytes() for b in bounds], pa.binary()),
                    pa.array(sum(f[2] for f in found), pa.int64()),
                ],
                ["row", "vector", "near", "bounds", "error"],
            )

    plain = StructType([rows.schema["row"], rows.schema["vector"]])
    schema = StructType(plain.fields).add("near", "binary").add("bounds", "binary").add("error", "long")
    return rows.mapInArrow(assign, schema)


def _centred(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of their parts; unused entries stay."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                own = _known(batch, "near", np.uint8, parts)[:, :, 0] + np.arange(parts) * entries
                x = _vectors(batch, parts).astype(np.int64).reshape(-1, width)
                np.add.at(sums, own.ravel(), np.column_stack([x, np.ones(len(x), np.int64)]))
        used = np.flatnonzero(sums[:, -1])
        columns = [pa.array(used), *[pa.array(column) for column in sums[used].T]]
        yield pa.RecordBatch.from_arrays(columns, ["entry", *[f"s{i}" for i in range(width + 1)]])

    names = [f"s{i}" for i in range(width + 1)]
    partial = rows.select("vector", "near").mapInArrow(add_up, "entry long, " + ", ".join(f"{n} long" for n in names))
    # One row for each entry, however many vectors there are.
    totals = partial.groupBy("entry").agg(*[F.sum(n).alias(n) for n in names]).collect()
    after = books.reshape(-1, width).copy()
    for total in totals:
        after[total["entry"]] = [total[n] // total[names[-1]] for n in names[:-1]]
    return after.reshape(books.shape)


def whole_vectors(vectors: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Rows of ``vectors`` as ``row`` (all their other columns) and ``vector`` (floor(scale * x) of each component).

    Rows without a vector, or with null, infinite or NaN components, are left out,
    and so are components beyond what exact distances allow (over 32,000 at a scale of 256).
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    others = [c for c in vectors.columns if c != vector]
    return (
        vectors.where(F.coalesce(usable, F.lit(False)) & (F.size(vector) > 0))
        .select(F.struct(*others).alias("row"), scaled.cast("array<int>").alias("vector"))
    )


def compress_vectors(
    vectors: DataFrame,
    vector: str = "embedding",
    key: str = "vec_id",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` and the codebooks (part, entry, component).

    The other columns of ``vectors`` are kept, as ``row``; ``code`` holds one byte for each part,
    and ``error`` the squared distance to what the code stands for. Codebooks start as the vectors with the
    smallest keys, fewer than ``entries`` if there are no more. Vectors of another length than the first
    one's take no part. Repeated rows count each time.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte tells at most 256 entries apart")
    whole = whole_vectors(vectors, vector, scale)
    first = [r["vector"] for r in whole.orderBy(f"row.{key}", "vector").limit(entries).collect()]
    width = len(first[0]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    books = np.array([v for v in first if len(v) == width], np.int64).reshape(-1, parts, width // parts).swapaxes(0, 1)
    rows, moved = whole.where(F.size("vector") == width), None
    if first:
        for _ in range(rounds):
            rows = stored(_assigned(rows, books, moved))
            after = _centred(rows, books)
            moved = np.sqrt(((after - books) ** 2).sum(2)) * (1 + 1e-9)
            books = after
        coded = _assigned(rows, books, moved)
    else:
        coded = rows.withColumns({"near": F.lit(b""), "error": F.lit(0).cast("long")})
    stride = F.length("near") / parts
    code = F.concat(*[F.substring("near", (stride * p + 1).cast("int"), F.lit(1)) for p in range(parts)])
    return coded.select("row", code.alias("code"), "error"), books


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every usable embedding, with the errors of its label added up."""
    codes, books = compress_vectors(read_table(spark, root, "embeddings").select("vec_id", "label", "embedding"))
    rows = saved(codes.select("row.*", F.lower(F.hex("code")).alias("code"), "error"))
    by_label = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(c) for c in books.ravel().tolist()).encode()).hexdigest()
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
