"""Operators on whole texts against plain versions, over small tables with nulls, ties, copies and odd columns."""

import hashlib
import re
import time
import zlib

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from reachbook.llm import main_text, multiset_hash, packing, quality_model, repeated_passages, simhash, source_mix, url_rules
from reachbook.llm.suffix_sort import suffix_array

WORDS = [f"w{i:03d}" for i in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, spans int, size double"


def _text(seed: int, words: int) -> str:
    """Invented prose, made up for the test."""
    picked = np.random.default_rng(seed).choice(WORDS, words)
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(picked))


def _rows() -> list[tuple]:
    long, plain = _text(1, 9000), _text(2, 300)
    texts = [plain, None, "", "one", plain, plain.replace("w1", "v1", 1), long, _text(3, 200) + " " + plain[200:700],
             "ab" * 300, "é" * 150 + plain[:150], "  \n\t ", _text(4, 250), plain[300:] + "é", long[:5000]]
    return [(3 * i, t, None, None if i % 4 == 3 else f"s{i % 3}", len(t or ""), "x", i, 0.5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_array_sorts_suffixes():
    random = np.random.default_rng(1)
    for letters in (1, 2, 4, 26) * 50:
        text = bytes(random.integers(97, 97 + letters, random.integers(0, 50)).tolist())
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("block_rows", [2048, 1])
def test_repeated_passages_match_brute_force(docs, monkeypatch, block_rows):
    monkeypatch.setattr(repeated_passages, "BLOCK_ROWS", block_rows)
    seen, expected = set(), {}
    for doc_id, text, *_ in _rows():
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(raw[i : i + 100])
        expected[doc_id] = bytes(np.frombuffer(raw, np.uint8)[~gone]).decode("utf-8", "ignore")
    kept = {r.doc_id: r.text for r in repeated_passages.passages_removed(docs).collect()}
    assert {k: v or "" for k, v in kept.items()} == expected
    assert kept[3] is None and kept[9] == "one"


def test_long_texts_have_the_pieces_of_their_strings(monkeypatch):
    raw = _text(6, 2000).encode()

    def pieces():
        keys, starts, counts, leads = repeated_passages.text_pieces(raw)
        assert starts.tolist() == [0, *np.cumsum(counts)[:-1]] and counts.sum() == len(raw) - 99
        return np.repeat(keys, counts).tolist(), np.repeat(starts + leads, counts).tolist()

    whole = pieces()
    monkeypatch.setattr(repeated_passages, "PLACE_BITS", 9)
    assert pieces() == whole


def test_simhash_links_match_brute_force(docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    marks = {r[0]: plain(r[1]) for r in _rows()}
    root = {k: k for k in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs, block_rows=2).collect()}
    assert found == {k: (marks[k], root[k]) for k in marks}
    assert found[3] == (0, 3) and found[6] == (0, 3)


def test_components_of_a_long_chain_and_a_star(spark):
    from reachbook.llm.common import components

    links = [(i, i + 1) for i in range(60)] + [(100, n) for n in range(101, 160)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 160), 100)}


def test_fingerprints_follow_the_edit_and_ignore_paragraph_order(spark, docs):
    rows, found = _rows(), {r.doc_id: r for r in multiset_hash.fingerprint_documents(docs).collect()}
    for i, (doc_id, text, *_) in enumerate(rows):
        text, after = text or "", rows[(i + 1) % len(rows)][1] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc_id].n_chars == len(text)
        assert (found[doc_id].fingerprint == found[doc_id].edited_fingerprint) == (text == edited)
    assert found[0].fingerprint == found[12].fingerprint != found[15].fingerprint
    assert found[33].near_edited > found[33].near_next
    shuffled = spark.createDataFrame([(1, "a b.\nc d.\nc d."), (2, "c d.\na b.\nc d."), (3, "c d.\na b.")], "doc_id long, text string")
    marks = [r.fingerprint for r in multiset_hash.fingerprint_documents(shuffled).orderBy("doc_id").collect()]
    assert marks[0] == marks[1] != marks[2]


def test_fingerprint_vectors_add_and_subtract(spark):
    rows = spark.createDataFrame([("a b.\nc d.", "a b.", "c d.")], "both string, x string, y string")
    vectors = multiset_hash.multiset_vectors(rows.withColumn("row", multiset_hash.F.lit(1)), ["row"], {c: c for c in rows.columns})
    sums = vectors.select(
        multiset_hash.add_vectors(multiset_hash.F.col("x"), multiset_hash.F.col("y")) == multiset_hash.F.col("both"),
        multiset_hash.add_vectors(multiset_hash.F.col("both"), multiset_hash.F.col("y"), -1) == multiset_hash.F.col("x"),
    )
    assert tuple(sums.first()) == (True, True)


def test_mix_reaches_targets(docs):
    documents, schedule = source_mix.mix_sources(docs, slot_words=16)
    rows = documents.collect()
    assert sorted(r.doc_id for r in rows) == [r[0] for r in _rows()]
    sources = {r[0]: r[3] for r in _rows()}
    for source in set(sources.values()):
        own = [r for r in rows if sources[r.doc_id] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].source_size == sum(r.size for r in own)
    assert all(r.taken <= 2 * r.size for r in rows)
    assert schedule.groupBy("slot", "doc_id", "first_word").count().where("count > 1").count() == 0


def test_a_source_of_one_long_document_stays_in_the_mix(spark):
    sizes = {"a": 3000, "b": 1200, "c": 2800, "d": 3000}
    rows = [(i, _text(i, n), source) for i, (source, n) in enumerate(sizes.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert source_mix.plan_targets(sizes)[2].target < 2800 / 2
    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    assert sorted(r.source for r in mixed.collect()) == ["a", "a", "b", "b", "c", "d", "d"]


def test_targets_are_capped_and_reshared():
    plan = {s.name: s.target for s in source_mix.plan_targets({"b": 100, "a": 10, None: 100})}
    assert plan == {"a": 20.0, "b": pytest.approx(295 * 2 / 3), None: pytest.approx(295 / 3)}


def test_packing_places_every_token_once(docs):
    rows = packing.pack_documents(docs, sequence_tokens=64).collect()
    encode = packing.text_encoder(packing.read_vocabulary())
    ids = {r[0]: [*encode(r[1] or ""), 0] for r in _rows()}
    places = {}
    for r in rows:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert zlib.crc32(part.tobytes()) == r.ids_crc32 and len(part) == r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for place in places.values():
        place.sort()
        assert [o for o, _ in place] == [sum(n for _, n in place[:i]) for i in range(len(place))]
        assert sum(n for _, n in place) <= 64


def test_encoder_gives_the_ids_of_the_vocabulary_file():
    import os

    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.text_encoder(packing.read_vocabulary())
    long = [f"a{c * 1_200_000}b <|endoftext|>" for c in " \nx"]
    for text in ("It's 12 a.m.\n\n  été <|endoftext|> x", "  ", " a b\t\n", "日本語 123abc'll", _text(5, 50), *long):
        assert encode(text) == whole.encode(text, add_special_tokens=False).ids


def test_quality_model_separates_held_out_documents(spark, small):
    scored = quality_model.document_quality(spark, small).join(spark.read.parquet(f"{small}/labels.parquet"), "doc_id")
    rows = scored.where("held_out").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9


def test_factor_products_equal_the_sum_over_pairs():
    random = np.random.default_rng(3)
    model = quality_model.FactorisationMachine(0.5, random.normal(size=quality_model.FEATURES), random.normal(size=(quality_model.FEATURES, 4)))
    index, value = np.array([1, 5, 9]), np.array([0.5, 2.0, -1.0])
    pairs = sum(model.factor[index[i]] @ model.factor[index[j]] * value[i] * value[j] for i in range(3) for j in range(i))
    assert model.margins([(index, value)])[0] == pytest.approx(0.5 + model.weight[index] @ value + pairs)


def test_empty_tables_give_empty_results(empty):
    assert repeated_passages.passages_removed(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert multiset_hash.fingerprint_documents(empty).count() == 0
    assert source_mix.mix_sources(empty)[0].count() == 0
    assert packing.pack_documents(empty).count() == 0


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""), ("", ""), ("<nav>Menu</nav><script>x='</p>'</script>", ""),
        ("<div class='ad'>Buy</div><article><h1>T &amp; t</h1><p>One,<b> two\n three<p>Four</article><footer>f</footer>", "T & t One, two three Four"),
        ("<body><ul id=menu><li>Home</ul><div><p>" + "Long prose, really. " * 9 + "</p><p>End.</p></div><div class=comments><p>Me too</p></div>",
         ("Long prose, really. " * 9 + "End.")),
    ],
)
def test_main_text(html, text):
    assert main_text.main_text(html) == text


PROSE = " ".join(["Long prose, really."] * 9)


@pytest.mark.parametrize(
    "wrapper",
    ["<div class='content has-sidebar'>{}</div>", "<div class='post no-comments'>{}</div>", "<div class='story alert'>{}</div>",
     "<form action='/'>{}</form>", "<div id=page class=with-nav><form><div class='notice'>{}</div></form></div>"],
)
def test_marked_wrappers_do_not_hide_the_article(wrapper):
    beside = "<nav>Menu</nav><div class=comments><p>Me too</p></div><div class='cookie-notice'>We use cookies.</div>"
    assert main_text.main_text(wrapper.format(f"{beside}<p>{PROSE}</p><p>End.</p>")) == PROSE + " End."
    assert main_text.main_text(wrapper.format(f"<p>{PROSE}</p>") + beside) == PROSE


def test_long_comments_do_not_replace_a_short_article():
    page = f"<div class=post><p>{PROSE}</p></div><div class=comments><p>{PROSE * 20}</p></div>"
    assert main_text.main_text(page) == PROSE


@pytest.mark.parametrize("box", ["div", "section"])
def test_short_sections_and_loose_text_stay(box):
    parts = [PROSE * 3, PROSE, "Short end."]
    page = "".join(f"<{box}><p>{p}</p></{box}>" for p in parts) + "Loose <b>wo</b>rds." + f"<{box}><a href=x>More to read</a></{box}>"
    assert main_text.main_text(page) == " ".join([*parts, "Loose words."])


@pytest.mark.parametrize("unit", ["<div>", "<div ", "<b>x", "<p><td><b>", "</div>", "<!", "<a href='", "<li><p>a", "<form><div class=ad>a"])
def test_time_grows_with_the_length_of_malformed_pages(unit):
    began = time.perf_counter()
    main_text.main_text(f"<p>{PROSE}</p>" + unit * (1_000_000 // len(unit)))
    assert time.perf_counter() - began < 12


def test_url_verdicts(spark):
    urls = {"http://WWW.Example.com/en/1": "www.example.com/en/", "https://a.example.com/en/?x": "example.com/en/",
            "http://example.com/e": "com/", "http://b.net/es/1#t": "net/es/", "http://b.net/ES/1": None, "http://com": None,
            "http://notexample.com/en/": "com/", None: None, "no scheme": None}
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = url_rules.judge_urls(pages, url_rules.SITE_RULES).orderBy("page_id").collect()
    assert [r.rule for r in rows] == list(urls.values())
    assert (rows[0].host, rows[0].path) == ("www.example.com", "/en/1")
    assert [r.verdict for r in rows] == ["allow", "block", "allow", "block", "allow", "allow", "allow", "allow", "allow"]
