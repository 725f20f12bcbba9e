"""Best-fit packing of tokenized documents into training sequences, planned on the length histogram.

There are at most as many piece lengths as a sequence has tokens, so best-fit
runs over counts of lengths on the driver, whatever the number of documents.
The plan says which ranks of each length go to which sequences and where in
them; pieces are ranked within their length and join their places.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachbook.llm.common import read_table, running_total, saved, slices

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
VOCABULARY = "byte_bpe_50k"

#: Split pattern and special token that belong to the vocabulary file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Vocabulary(NamedTuple):
    """A vocabulary as a file of token ranks and in its JSON form."""

    ranks: bytes
    whole: str


def load_encoder(ranks: bytes):
    """Encoder for a file of token ranks; the same ids as the JSON form of the vocabulary, several times as fast."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(VOCABULARY, pat_str=PATTERN, mergeable_ranks=table, special_tokens=SPECIAL)


def text_encoder(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    """Token ids of any text."""
    encoder, slow = load_encoder(vocabulary.ranks), []

    def encode(text: str) -> list[int]:
        try:
            return encoder.encode(text, allowed_special="all")
        except ValueError:  # it gives up on white space of about a million characters
            from tokenizers import Tokenizer

            slow[:] = slow or [Tokenizer.from_str(vocabulary.whole)]
            return slow[0].encode(text, add_special_tokens=False).ids

    return encode


def tokenized_pieces(docs: DataFrame, vocabulary: Vocabulary, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every text: doc_id, piece, start, length and the CRC-32 of the ids as little-endian 32-bit numbers.

    A document is its token ids and one end-of-text id; null texts are empty.
    Only documents longer than a sequence are cut, and then all pieces but the
    first are whole sequences.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array, strict=True):
                found = encode("" if pd.isna(text) else text)
                ids = np.array([*found, END_OF_TEXT], "<u4")
                start, end, piece = 0, len(ids) % sequence_tokens or sequence_tokens, 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end, piece = end, end + sequence_tokens, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"}
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length: (length, first rank, ranks, first sequence, offset).

    Longest first, each piece to the fullest sequence that still holds it, and
    to a new sequence if none does. Sequences that are filled alike are handled
    together, so the work and the plan depend on the lengths, not on the counts.
    """
    plan = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # space left: (first sequence, sequences)
    opened = 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0

        def place(first: int, bins: int, each: int, space: int, length: int = length) -> None:
            nonlocal left, rank
            for i in range(each):
                plan.append((length, rank, bins, first, capacity - space + i * length))
                rank += bins
            left -= bins * each
            room[space - each * length].append((first, bins))

        for space in sorted(s for s in room if s >= length):
            groups, each = room.pop(space), space // length
            while groups and left:
                first, bins = groups.pop()
                full = min(bins, left // each)
                if full:
                    place(first, full, each, space)
                if full < bins and 0 < left < each:
                    place(first + full, 1, left, space)
                    full += 1
                if full < bins:
                    groups.append((first + full, bins - full))
            if groups:
                room[space].extend(groups)
            if not left:
                break
        each = capacity // length
        for bins, held in ((left // each, each), (1, left % each)):
            if bins and held:
                place(opened, bins, held, capacity)
                opened += bins
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (any rows with a ``length`` from 1 to ``capacity``) with sequence_id and offset.

    Places in a sequence are gapless from 0. Rows that are repeated get places of their own.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        plan_best_fit(counts, capacity),
        "length long, _first long, _ranks long, _sequence long, offset long",
    )
    keyed = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices(spark))))
    ranked = running_total(keyed, ["length"], "_slice", ["doc_id", "piece"], F.lit(1), "_rank")
    here = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_first") + F.col("_ranks"))
    # The plan has a few rows for each length and no more with more documents.
    return (
        ranked.join(F.broadcast(plan), "length")
        .where(here)
        .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_first"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def read_vocabulary(folder: str | None = None) -> Vocabulary:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    file = Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return Vocabulary(file.with_suffix(".tiktoken").read_bytes(), file.with_suffix(".json").read_text("utf-8"))


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary | None = None, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them; one row for each piece with its place."""
    pieces = saved(tokenized_pieces(docs, vocabulary or read_vocabulary(), sequence_tokens))
    return pack_pieces(pieces, sequence_tokens)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
