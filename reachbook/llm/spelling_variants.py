"""Rare spellings grouped under the common word they are one letter away from.

Words that may be one letter apart share their first or their last half, so each is
filed under both halves. Within a file, a bit-sliced index holds, for every position
and letter, the set of words with that letter there as bits of whole machine words. A
word is looked up letter by letter: one set follows the words without an error so far,
three more those with one error, where a letter was replaced, left out or added and
later positions are shifted. All words of a file are looked up at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachbook.llm.common import saved

LETTERS = "A-Za-zÀ-ÿ"
RUN = re.compile(f"[{LETTERS}]+")
LOWER = {c: c + 32 for c in range(65, 91)}
LEAST_LETTERS, LEAST_COUNT, DOMINANCE = 6, 5, 5
#: Words of one half in one task, and letters (words times the longest one's length) that a task indexes together.
FILE_WORDS, INDEX_LETTERS = 8192, 1 << 17
#: Distinct words that a task holds before it hands their counts on.
HELD_WORDS = 1 << 17


def count_words(
    docs: DataFrame,
    least_letters: int = LEAST_LETTERS,
    least_count: int = LEAST_COUNT,
    texts: Callable[[pa.RecordBatch], Iterable[str | None]] | None = None,
) -> DataFrame:
    """word and n: runs of Latin letters in ``docs`` (text), A-Z in lower case, and how often they occur.

    Null texts have no words. Counts are added up within a task before they are shuffled.
    ``texts`` makes the texts from rows of ``docs``, if they aren't its column ``text``, in the process that counts them.
    """
    if texts is None:
        docs, texts = docs.select("text"), lambda batch: (text.as_py() for text in batch.column("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in texts(batch):
                counts.update(RUN.findall((text or "").translate(LOWER)))
                if len(counts) > HELD_WORDS:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    def _counted(counts: Counter[str]) -> pa.RecordBatch:
        long = [(w, n) for w, n in counts.items() if len(w) >= least_letters]
        return pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"]
        )

    return docs.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _filed(words: DataFrame) -> DataFrame:
    """Each word's files: longest (length of their longest word), front (which half is shared) and half.

    A word may be the longer or the shorter one of a pair, so it goes to the files of two lengths.
    """
    length = F.length("word")
    files = []
    for longest in (length, length + 1):
        cut = F.floor(longest / 2).cast("int")
        files += [
            F.struct(longest.alias("longest"), F.lit(True).alias("front"), F.substring("word", F.lit(1), cut).alias("half")),
            F.struct(longest.alias("longest"), F.lit(False).alias("front"), F.right("word", longest - cut).alias("half")),
        ]
    return words.select("word", "n", F.explode(F.array(*files)).alias("file"))


def _dealt(filed: DataFrame) -> DataFrame:
    """Words to index and words to look up in them, so that every two words of a file meet once in a task of bounded size."""
    sizes = filed.groupBy("file").agg(F.ceil(F.count(F.lit(1)) / FILE_WORDS).cast("int").alias("blocks"), F.count(F.lit(1)).alias("size"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")

    def role(index: Column, query: Column, indexed: bool) -> Column:
        return F.struct(index.alias("index_block"), query.alias("query_block"), F.lit(indexed).alias("indexed"))

    other = F.col("other")
    return (
        filed.join(sizes.where("size > 1").drop("size"), "file")
        .withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))})
        .select("file", "word", "n", F.inline(F.array(role(F.col("own"), other, True), role(other, F.col("own"), False))))
    )


def one_letter_apart(
    words: list[str], starts: np.ndarray, queries: list[str], files: np.ndarray, longest: np.ndarray, front: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word) that differ by one letter, looked up in the words of the query's file.

    The words of file i stand from ``starts[i]`` to ``starts[i + 1]``. ``longest`` and ``front`` tell for each file
    which pairs it answers for, as every pair has two lengths and may share both halves.
    """
    sizes, lengths = np.array([len(w) for w in words]), np.array([len(q) for q in queries])
    # The longest queries come first, so that those not yet at their end are always the first rows.
    order = np.argsort(-lengths, kind="stable")
    lengths, files = lengths[order], files[order]
    deepest, letters = int(max(sizes.max(), lengths.max())), {c: i for i, c in enumerate(sorted(set("".join([*words, *queries]))))}

    def spelled(texts: list[str]) -> np.ndarray:
        table = np.full((len(texts), deepest + 2), -1, np.int16)
        for row, text in zip(table, texts, strict=True):
            row[: len(text)] = [letters[c] for c in text]
        return table

    def as_bits(flags: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(flags), -(-len(words) // 64) * 64), bool)
        padded[:, : len(words)] = flags
        return np.packbits(padded, axis=1, bitorder="little").view("<u8")

    spelling, letter_numbers = spelled(words), np.arange(len(letters))[:, None]

    def words_with(i: int) -> np.ndarray:
        """For each letter, the words that have it at position i."""
        return as_bits(spelling[:, i] == letter_numbers)

    place = np.arange(len(words))
    of_file = as_bits((place >= starts[:-1, None]) & (place < starts[1:, None]))
    of_length = as_bits(sizes == np.arange(deepest + 2)[:, None])

    asked = spelled([queries[i] for i in order])
    none = of_file[files]
    replaced, left_out, added = (np.zeros_like(none) for _ in range(3))
    shared = np.zeros_like(none)
    cuts = np.where(front[files], -1, longest[files] // 2)
    before, at, after = np.zeros_like(words_with(0)), words_with(0), words_with(1)
    for i in range(int(lengths.max())):
        rows = slice(0, int(np.searchsorted(-lengths, -i)))
        halfway = np.flatnonzero(cuts == i)
        shared[halfway] = none[halfway]
        letter = asked[rows, i]
        behind, here, ahead = before[letter], at[letter], after[letter]
        clean = none[rows]
        left_out[rows] = (left_out[rows] & behind) | clean
        added[rows] = (added[rows] | clean) & ahead
        replaced[rows] = (replaced[rows] & here) | (clean & ~here)
        none[rows] = clean & here
        before, at, after = at, after, words_with(i + 2)
    longer = (lengths == longest[files])[:, None]
    found = np.where(
        longer,
        (replaced & of_length[lengths]) | (left_out & of_length[lengths - 1]),
        (added | none) & of_length[lengths + 1],
    ) & ~shared
    query, word = np.nonzero(np.unpackbits(found.view(np.uint8), axis=1, bitorder="little"))
    return order[query], word


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near and near (n, word): how many other ``words`` are one letter away, and the commonest of them.

    On a tie the first in code-point order is the commonest. Only words with near ones are returned.
    """
    group = ["file", "index_block", "query_block"]
    tasks = _dealt(_filed(words)).groupBy(*group).agg(F.collect_list(F.struct("word", "n", "indexed")).alias("members")).select("file", "members")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting: list[tuple[dict, list[dict]]] = []
            held = longest = 0
            for i in range(batch.num_rows):
                file, members = batch.column("file")[i].as_py(), batch.column("members")[i].as_py()
                held, longest = held + len(members), max(longest, file["longest"])
                if waiting and held * longest > INDEX_LETTERS:
                    yield answer(waiting)
                    waiting, held, longest = [], len(members), file["longest"]
                waiting.append((file, members))
            if waiting:
                yield answer(waiting)

    def answer(waiting: list[tuple[dict, list[dict]]]) -> pa.RecordBatch:
        indexed = [[m for m in members if m["indexed"]] for _, members in waiting]
        queries = [[m for m in members if not m["indexed"]] for _, members in waiting]
        words, asked = [m for own in indexed for m in own], [m for own in queries for m in own]
        if not words or not asked:
            return _answers({})
        query, word = one_letter_apart(
            [m["word"] for m in words],
            np.cumsum([0, *map(len, indexed)]),
            [m["word"] for m in asked],
            np.repeat(np.arange(len(queries)), [len(own) for own in queries]),
            np.array([file["longest"] for file, _ in waiting]),
            np.array([file["front"] for file, _ in waiting]),
        )
        best: dict[str, tuple[int, tuple[int, str]]] = {}
        for q, w in zip(query.tolist(), word.tolist(), strict=True):
            near = (-words[w]["n"], words[w]["word"])
            count, first = best.get(asked[q]["word"], (0, near))
            best[asked[q]["word"]] = count + 1, min(first, near)
        return _answers(best)

    def _answers(best: dict[str, tuple[int, tuple[int, str]]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array(list(best), pa.string()),
                pa.array([count for count, _ in best.values()], pa.int64()),
                pa.array([-near[0] for _, near in best.values()], pa.int64()),
                pa.array([near[1] for _, near in best.values()], pa.string()),
            ],
            ["word", "n_near", "near_n", "near"],
        )

    found = tasks.mapInArrow(look_up, "word string, n_near long, near_n long, near string")
    commonest = F.min_by(F.struct(F.col("near_n").alias("n"), F.col("near").alias("word")), F.struct(-F.col("near_n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), commonest.alias("near"))


def group_spellings(words: DataFrame, dominance: float = DOMINANCE) -> DataFrame:
    """``words`` (word, n) with form, root, n_near and form_n.

    A word's form is the commonest word one letter away, if that occurs at least ``dominance``
    times as often; its root is where following forms ends, the word itself if it has none.
    Words must be distinct and not null, and ``dominance`` above 1, so that forms never run in a circle.
    """
    if dominance <= 1:
        raise ValueError("a form must be commoner than its variants")
    words = saved(words.select("word", "n"))
    near = near_words(words).withColumnRenamed("word", "_word")
    form = F.when(F.col("near.n") >= F.col("n") * dominance, F.col("near"))
    formed = saved(
        words.join(near, F.col("word") == F.col("_word"), "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form"))
    )
    # Each step doubles how far forms have been followed.
    steps = formed.where("form is not null").select("word", F.col("form.word").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        steps = saved(steps.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return formed.join(steps.drop("moved"), "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n")
    )


def spelling_variants(docs: DataFrame, texts: Callable[[pa.RecordBatch], Iterable[str | None]] | None = None) -> DataFrame:
    """The words of ``docs`` (text, or what ``texts`` makes of its rows) with the common word that each is a variant of."""
    return group_spellings(count_words(docs, texts=texts))
