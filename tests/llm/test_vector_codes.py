"""Codes, errors and codebooks against a plain version that compares every part with every entry."""

import numpy as np
import pytest

from reachbook.llm.vector_codes import compress_vectors, compressed_embeddings


def plain_codes(vectors: dict[int, np.ndarray], parts: int, entries: int, rounds: int, scale: int):
    whole = np.array([np.floor(scale * vectors[i].astype(float)) for i in sorted(vectors)]).astype(int)
    cut = whole.reshape(len(whole), parts, -1)
    books = cut[:entries].copy()

    def assign():
        far = ((cut[:, None] - books[None]) ** 2).sum(3)
        return far.argmin(1), far.min(1).sum(1)

    for _ in range(rounds):
        own, _ = assign()
        for p in range(parts):
            for e in range(len(books)):
                members = cut[own[:, p] == e, p]
                if len(members):
                    books[e, p] = members.sum(0) // len(members)
    own, error = assign()
    return {i: (bytes(c.tolist()), int(e)) for i, c, e in zip(sorted(vectors), own, error, strict=True)}, books.swapaxes(0, 1)


@pytest.mark.parametrize(("entries", "rounds"), [(64, 2), (16, 5), (500, 1)])
def test_codes_equal_a_plain_version(spark, entries, rounds):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    vectors = {i: (centres[i % 12] + rng.normal(scale=0.2, size=24)).astype(np.float32) for i in range(5, 400)}
    vectors[300] = vectors[5]
    rows = [(i, "x" if i % 3 else None, v.tolist()) for i, v in vectors.items()]
    odd = [(1, None, None), (2, "x", []), (3, "y", [None] * 24), (4, "y", [float("inf")] * 24), (900, "x", [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector string, embedding array<float>").repartition(3)
    if entries > 256:
        with pytest.raises(ValueError, match="256"):
            compress_vectors(table, entries=entries)
        return
    codes, books = compress_vectors(table, parts=6, entries=entries, rounds=rounds)
    found = {r["row"]["vec_id"]: (bytes(r["code"]), r["error"]) for r in codes.collect()}
    expected, expected_books = plain_codes(vectors, 6, entries, rounds, 256)
    assert found == expected
    assert (books == expected_books).all()


def test_fewer_vectors_than_entries_and_none(spark):
    table = spark.createDataFrame([(i, [i / 7.0] * 16) for i in (3, 1, 2, 2)], "vec_id long, embedding array<float>")
    codes, books = compress_vectors(table)
    assert books.shape == (16, 4, 1)
    assert {r["error"] for r in codes.collect()} == {0}
    assert compress_vectors(table.limit(0))[0].count() == 0


def test_label_errors_add_up(spark, small):
    rows = compressed_embeddings(spark, small).collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()}
    totals = {}
    for r in rows:
        totals[labels[r.vec_id]] = totals.get(labels[r.vec_id], 0) + r.error
    assert all(r.label_error == totals[labels[r.vec_id]] and len(r.code) == 32 for r in rows)
    assert len({r.codebooks_sha256 for r in rows}) == 1
