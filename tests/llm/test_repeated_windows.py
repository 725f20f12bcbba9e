"""Removed words against a plain version that counts every window of every text."""

import hashlib
import random
from collections import Counter

import pytest

from reachbook.llm import repeated_windows as module
from reachbook.llm.repeated_windows import document_windows, repeated_windows, without_windows


def plain_kept(texts: dict[int, str | None], window: int) -> dict[int, list[bytes]]:
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    seen = Counter(tuple(w[s : s + window]) for w in words.values() for s in range(len(w) - window + 1))
    kept = {}
    for i, w in words.items():
        gone = {s + k for s in range(len(w) - window + 1) if seen[tuple(w[s : s + window])] > 1 for k in range(window)}
        kept[i] = [x for k, x in enumerate(w) if k not in gone]
    return kept


@pytest.mark.parametrize(("window", "cell_bits"), [(35, 25), (35, 5), (12, 20), (3, 20)])
def test_kept_words_equal_a_plain_version(spark, window, cell_bits):
    dice = random.Random(window)
    words = [f"w{i}" for i in range(300)]
    passages = [dice.choices(words, k=n) for n in (10, 34, 35, 36, 60, 200)]
    texts = {}
    for i in range(120):
        parts = [dice.choice(passages) if dice.random() < 0.5 else dice.choices(words, k=dice.randint(1, 80)) for _ in range(dice.randint(0, 6))]
        texts[i] = dice.choice((" ", "\n", "\t ")).join(w for p in parts for w in p)
    texts |= {200: None, 201: "", 202: "a " * 300, 203: "a b " * 100, 204: "a b c d e " * 40, 205: " ".join(words), 206: " ".join(words)}
    table = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, spans string").repartition(5)
    spans = {r["doc_id"]: r["spans"] for r in repeated_windows(table, window, cell_bits).collect()}
    found = {i: without_windows((t or "").encode().split(), spans.get(i), window) for i, t in texts.items()}
    assert found == plain_kept(texts, window)


def test_long_texts_are_cut_without_loss(monkeypatch):
    texts = [" ".join(f"w{i * i % 97}" for i in range(400)), None, "a b", " ".join(f"w{i}" for i in range(70))]

    def windows() -> set[tuple[int, int]]:
        return {(r, p + i) for rows, _, _, places, counts in module.text_stretches(texts, 35) for r, p, n in zip(rows, places, counts, strict=True) for i in range(n)}

    whole = windows()
    assert whole == {(0, i) for i in range(366)} | {(3, i) for i in range(36)}
    monkeypatch.setattr(module, "PART_WORDS", 50)
    assert windows() == whole


def test_no_documents(spark, small):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_windows(docs).count() == 0


def test_every_document_comes_back(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()}
    kept = plain_kept(texts, 35)
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in document_windows(spark, small).collect()}
    assert rows == {
        i: (len((t or "").encode().split()), len((t or "").encode().split()) - len(kept[i]), hashlib.sha256(b" ".join(kept[i])).hexdigest())
        for i, t in texts.items()
    }
