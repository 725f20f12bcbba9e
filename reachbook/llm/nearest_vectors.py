"""Approximate nearest neighbours by collision-counting hashing.

Every vector is projected on random directions, and each projection of a block
of vectors is kept as one sorted array. A query opens a window around its own
value in every array and counts how many windows each vector falls in; vectors
that reach the collision threshold are verified with exact cosines. Windows grow
by a constant factor (virtual rehashing, no array is built anew) until enough
vectors were verified. Blocks of queries meet blocks of vectors in separate
tasks, and each query's best results of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachbook.llm.common import read_table, saved

PROJECTIONS = 96
#: Share of the projections in which a vector has to fall in the query's window.
COLLISIONS = 0.6
FIRST_WINDOW, GROWTH = 0.35, 1.35
#: Vectors of a block that are verified at least: a share of it, and so many for each neighbour asked for.
VERIFIED_SHARE, VERIFIED_PER_NEIGHBOUR = 0.01, 60
#: Vectors and queries that one task holds.
BLOCK_VECTORS, BLOCK_QUERIES = 65536, 512


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def block_search(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray, neighbours: int, seed: int = 11
) -> Iterator[tuple[int, int, float]]:
    """(query id, vector id, cosine) of the nearest vectors found in one block, for every query."""
    directions = np.random.default_rng(seed).normal(size=(vectors.shape[1], PROJECTIONS))
    units, asked = _unit(vectors), _unit(queries)
    projected = units @ directions
    order = np.asfortranarray(np.argsort(projected, axis=0, kind="stable"))
    arrays = np.asfortranarray(np.take_along_axis(projected, order, axis=0))
    centres = asked @ directions
    needed = int(np.ceil(COLLISIONS * PROJECTIONS))
    enough = min(len(vectors), int(VERIFIED_SHARE * len(vectors)) + VERIFIED_PER_NEIGHBOUR * neighbours)

    def borders(of: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
        pairs = [
            (np.searchsorted(arrays[:, p], of[:, p] - width), np.searchsorted(arrays[:, p], of[:, p] + width, "right"))
            for p in range(PROJECTIONS)
        ]
        low, high = (np.stack(x, axis=1) for x in zip(*pairs, strict=True))
        return low, high

    active, width = np.arange(len(queries)), FIRST_WINDOW
    counts = np.zeros((len(queries), len(vectors)), np.uint8)
    before = borders(centres, 0.0)[0]
    inner = (before, before)
    done: list[tuple[int, np.ndarray]] = []
    while len(active):
        outer = borders(centres[active], width)
        going = []
        for i, q in enumerate(active):
            fresh = [
                order[a:b, p]
                for p in range(PROJECTIONS)
                for a, b in ((outer[0][i, p], inner[0][i, p]), (inner[1][i, p], outer[1][i, p]))
            ]
            counts[q] += np.bincount(np.concatenate(fresh), minlength=len(vectors)).astype(np.uint8)
            found = np.flatnonzero(counts[q] >= needed)
            if len(found) >= enough or (outer[1][i] - outer[0][i] == len(vectors)).all():
                done.append((q, found))
            else:
                going.append(i)
        active, inner, width = active[going], (outer[0][going], outer[1][going]), width * GROWTH
    for q, found in done:
        found = found[vector_ids[found] != query_ids[q]]
        cosines = (vectors[found] @ queries[q]) / (np.linalg.norm(vectors[found], axis=1) * np.linalg.norm(queries[q]))
        for i in np.lexsort((vector_ids[found], -cosines))[:neighbours]:
            yield int(query_ids[q]), int(vector_ids[found[i]]), float(cosines[i])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (cosine in double precision) of the nearest vectors found.

    Both inputs have vec_id and embedding. A query's own row (same vec_id) is no
    candidate; ties go to the smaller vec_id. Vectors that are null, zero, of another
    length than most, or hold null or non-finite components take no part, nor do null ids.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    sizes = vectors.where(usable).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable &= F.size("embedding") == sizes["n"]
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    base = vectors.where(usable).select(*columns)
    asked = queries.where(usable).select(*columns)
    blocks = -(-sizes["count"] // BLOCK_VECTORS)
    groups = max(1, -(-asked.count() // BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int, is_query: bool) -> DataFrame:
        return rows.select(
            "*", F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(count)).cast("long").alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other), F.lit(is_query).alias("is_query"),
        )

    met = dealt(base, "block", blocks, "group", groups, False).unionByName(
        dealt(asked, "group", groups, "block", blocks, True)
    )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        is_query = rows["is_query"].to_numpy()
        own, others = rows[is_query].sort_values("vec_id"), rows[~is_query].sort_values("vec_id")
        found = []
        if len(own) and len(others):
            found = list(
                block_search(
                    np.stack(own["embedding"]), own["vec_id"].to_numpy(), np.stack(others["embedding"]),
                    others["vec_id"].to_numpy(), neighbours,
                )
            )
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = met.groupBy("block", "group").applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        saved(found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
