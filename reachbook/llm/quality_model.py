"""Quality classifier: a factorisation machine over hashed words, text structure and size.

Besides a weight for each feature, every feature has a short vector, and the
score adds the products of all pairs of features weighted by the dot products
of their vectors. The sum over pairs equals half of (the square of the summed
vectors less the sum of their squares), so scoring is linear in the number of
features. Training runs on the driver over a bounded sample of labelled
documents; scoring runs in Arrow batches over all of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachbook.llm.common import read_table

WORD_BUCKETS = 1 << 13
FACTORS = 8
#: At most so many labelled documents are used for training, those with the smallest hashed ids.
SAMPLE_ROWS = 6000
THRESHOLD = 0.3
#: One document in so many is held out of training.
FOLDS = 5

STRUCTURE = (
    "length", "words", "letters", "capitals", "digits", "symbols", "commas", "stops", "word length",
    "distinct words", "lines", "distinct lines", "line length", "odd word ends", "bare symbols", "one",
)
FEATURES = WORD_BUCKETS + len(STRUCTURE)
_LETTER_TABLE = bytes(
    1 if 97 <= c <= 122 or c >= 128 else 2 if 65 <= c <= 90 else 3 if 48 <= c <= 57 else 0 if c in b" \t\n\r\v\f" else 4
    for c in range(256)
)


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text; null counts as empty.

    Every distinct word counts once, whatever the length of the text, and words share
    a norm of one so that long texts weigh no more than short ones.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    distinct = set(words)
    lines = raw.split(b"\n")
    kinds = np.bincount(np.frombuffer(raw.translate(_LETTER_TABLE), np.uint8), minlength=5)
    solid, n = max(1, len(raw) - int(kinds[0])), max(1, len(words))
    odd = sum(1 for w in distinct if w[-1] in b"!#$%&*+/<=>@\\^_`{|}~")
    bare = sum(map(words.count, [w for w in distinct if len(w) == 1 and not w.isalnum()])) if len(distinct) else 0
    structure = (
        np.log1p(len(raw)) / 10, np.log1p(len(words)) / 10, kinds[1] / solid, kinds[2] / solid, kinds[3] / solid,
        kinds[4] / solid, raw.count(b",") / n, raw.count(b".") / n, min(solid / n / 10, 3.0), len(distinct) / n,
        np.log1p(len(lines)) / 10, len(set(lines)) / len(lines), np.log1p(len(raw) / len(lines)) / 10,
        odd / max(1, len(distinct)), bare / n, 1.0,
    )
    hashed = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct)) & (WORD_BUCKETS - 1)
    index = np.concatenate([hashed, np.arange(WORD_BUCKETS, FEATURES)])
    value = np.concatenate([np.full(len(distinct), 1 / np.sqrt(max(1, len(distinct)))), structure])
    return index, value.astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def margins(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Log odds of label 1 for each row of features."""
        starts = np.cumsum([0, *(len(i) for i, _ in rows[:-1])])
        index, value = (np.concatenate(x) for x in zip(*rows, strict=True))
        vectors = self.factor[index] * value[:, None]
        total = np.add.reduceat(vectors, starts)
        squares = np.add.reduceat(vectors**2, starts)
        linear = np.add.reduceat(self.weight[index] * value, starts)
        return self.bias + linear + 0.5 * (total**2 - squares).sum(axis=1)

    def scores(self, texts: pd.Series, chunk: int = 64) -> np.ndarray:
        parts = [
            self.margins([text_features(t if isinstance(t, str) else None) for t in texts.iloc[i : i + chunk]])
            for i in range(0, len(texts), chunk)
        ]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(parts or [np.empty(0)]), -30, 30).astype(np.float64)))


def train(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 8, batch: int = 64,
    rate: float = 0.08, decay: float = 1e-4, seed: int = 5,
) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the logistic loss; without both labels the score is their share."""
    random = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(
        float(np.log(share / (1 - share))), np.zeros(FEATURES, np.float32),
        random.normal(0, 0.01, (FEATURES, FACTORS)).astype(np.float32),
    )
    if len(set(labels.tolist())) < 2:
        model.factor[:] = 0
        return model
    seen = np.full((FEATURES, FACTORS + 1), 1e-3, np.float32)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = [rows[i] for i in order[at : at + batch]]
            lengths = np.array([len(i) for i, _ in chosen])
            index, value = (np.concatenate(x) for x in zip(*chosen, strict=True))
            error = 1 / (1 + np.exp(-np.clip(model.margins(chosen), -30, 30))) - labels[order[at : at + batch]]
            vectors = model.factor[index] * value[:, None]
            total = np.repeat(np.add.reduceat(vectors, np.cumsum([0, *lengths[:-1]])), lengths, axis=0)
            each = (np.repeat(error, lengths) * value / len(chosen))[:, None]
            step = np.concatenate([each, each * (total - vectors)], axis=1)
            touched, place = np.unique(index, return_inverse=True)
            gradient = np.zeros((len(touched), FACTORS + 1), np.float32)
            for column in range(FACTORS + 1):
                gradient[:, column] = np.bincount(place, step[:, column], len(touched))
            gradient[:, 0] += decay * model.weight[touched]
            gradient[:, 1:] += decay * model.factor[touched]
            seen[touched] += gradient**2
            change = rate * gradient / np.sqrt(seen[touched])
            model.weight[touched] -= change[:, 0]
            model.factor[touched] -= change[:, 1:]
    return model


def held_out(doc_id: Column) -> Column:
    """True for the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(True))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Train on ``labels`` (doc_id, quality) outside the held-out fold, joined to their whole texts.

    At most ``sample_rows`` labels are used. Labels other than 0 and 1 and labels
    without a document are left out; a document labelled twice counts once for each label.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
        .select(F.col("doc_id").alias("_labelled"), "quality")
        .orderBy(F.xxhash64("_labelled"), "_labelled", "quality")
        .limit(sample_rows)
    )

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_features(t if isinstance(t, str) else None) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "_labelled": batch["_labelled"], "quality": batch["quality"],
                    "index": [i.astype("<i4").tobytes() for i, _ in found],
                    "value": [v.astype("<f4").tobytes() for _, v in found],
                }
            )

    # The labels sent to every task are at most sample_rows ids.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))
        .select("_labelled", "quality", "text")
        .mapInPandas(features, "_labelled long, quality int, index binary, value binary")
        .toPandas()
        .sort_values(["_labelled", "quality", "index"], ignore_index=True)
    )
    samples = [
        (np.frombuffer(i, "<i4"), np.frombuffer(v, "<f4")) for i, v in zip(rows["index"], rows["value"], strict=True)
    ]
    return train(samples, rows["quality"].to_numpy(np.float32))


def quality_score(model: FactorisationMachine, text: Column) -> Column:
    """Column with the score of each whole text, from 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.scores(batch))

    return score(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model trained on the labels outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(docs, read_table(spark, root, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
