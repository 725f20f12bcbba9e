"""Near words, forms and roots against a plain version that compares every two words."""

import random

import pytest

from reachbook.llm import spelling_variants
from reachbook.llm.spelling_variants import count_words, group_spellings


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(counts: dict[str, int]) -> dict[str, tuple]:
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if one_apart(word, w)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
    found = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, n, len(near[word]), counts.get(forms[word]))
    return found


@pytest.mark.parametrize("file_words", [8192, 3])
def test_groups_equal_a_plain_version(spark, monkeypatch, file_words):
    monkeypatch.setattr(spelling_variants, "FILE_WORDS", file_words)
    monkeypatch.setattr(spelling_variants, "INDEX_LETTERS", 300)
    dice = random.Random(5)
    counts = {"aaaaaa": 7, "aaaaaaa": 40, "aaaaaaaa": 300, "ababab": 9, "bababa": 9, "abababa": 50, "éééééé": 5, "ééééée": 25, "y" * 30_000: 5, "y" * 30_001: 30}
    for _ in range(60):
        word = "".join(dice.choices("abcé", k=dice.randint(6, 9)))
        for _ in range(4):
            counts[word] = dice.choice((5, 6, 30, 150, 1000))
            at = dice.randrange(len(word))
            word = dice.choice((word[:at] + word[at + 1 :], word[:at] + "c" + word[at:], word[:at] + "b" + word[at + 1 :]))
            if len(word) < 6:
                break
    rows = group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == plain_groups(counts)
    assert len(rows) == len(counts)


def test_words_of_odd_texts(spark):
    texts = ["Straße STRASSE, über-über x2über÷ÜBER", None, "", "über " * 5, "ÿ" * 100_000]
    docs = spark.createDataFrame([(t, "k") for t in texts], "text string, word string")
    found = {r.word: r.n for r in count_words(docs, least_letters=4, least_count=1).collect()}
    assert found == {"straße": 1, "strasse": 1, "über": 7, "über÷Über": 1, "ÿ" * 100_000: 1}
    assert group_spellings(count_words(docs.limit(0))).count() == 0


def test_texts_can_be_made_while_words_are_counted(spark):
    docs = spark.createDataFrame([(1, "letter"), (2, None)], "id long, body string")

    def twice(batch):
        return (body.as_py() and f"{body} {body}" for body in batch.column("body"))

    assert [tuple(r) for r in count_words(docs, least_count=1, texts=twice).collect()] == [("letter", 2)]
