"""Benchmark passages against a plain scan of every word window."""

import random
import re

import numpy as np

from pairfold.llm.decontaminate import find_passages
from pairfold.llm.fm_index import FMIndex

LOWER = {c: c + 32 for c in range(65, 91)}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def _expected(doc, items):
    words, hit, found = _words(doc), set(), set()
    for item, text in items:
        own = _words(text)
        width = min(13, len(own))
        windows = {tuple(own[i:i + width]) for i in range(len(own) - width + 1)} if own else set()
        for i in range(len(words) - width + 1):
            if own and tuple(words[i:i + width]) in windows:
                hit |= set(range(i, i + width))
                found.add(str(item))
    return len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(0)
    text = np.where(rng.random(3000) < 0.05, 0, rng.integers(1, 5, 3000))
    index = FMIndex(text)
    phrases = rng.integers(1, 6, (200, 4))
    lengths = rng.integers(1, 5, 200)
    low, high = index.search(phrases, lengths)
    for p, n, a, e in zip(phrases, lengths, low, high, strict=True):
        want = [i for i in range(len(text) - n + 1) if (text[i:i + n] == p[4 - n:]).all()]
        assert sorted(index.locate(np.arange(a, e)).tolist()) == want


def test_documents_equal_plain_scan(spark):
    rng = random.Random(2)
    word = lambda: rng.choice("der die das une été the of and 42 x9 ÉTÉ".split())
    items = [(k, " ".join(word() for _ in range(rng.choice([1, 2, 5, 13, 14, 30])))) for k in range(3, 15)]
    items += [(20, None), (21, "..."), (3, "only here once more"), (22, "Solo,item")]
    docs = []
    for k in range(120):
        text = [word() for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.6:
            own = _words(rng.choice(items)[1])
            at, cut = rng.randint(0, len(text)), rng.randint(0, 3)
            text[at:at] = own[cut:]
        docs.append((k, rng.choice([" ", ", ", "\n-"]).join(text)))
    docs += [(500, None), (501, ""), (502, "?!"), (None, "solo item"), (500, None)]
    long = [i for i in items if len(_words(i[1])) > 4]
    for some in (items, long):
        got = find_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(some, "item_id int, text string")).collect()
        want = [(i, t, *_expected(t, some)) for i, t in docs]
        assert sorted(((r.doc_id, r.text, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got), key=str) == sorted(want, key=str)
        for r in got:
            assert sum(len(_words(r.text[s.first:s.after])) for s in r.spans) == r.n_hit
        table = spark.createDataFrame(docs, "doc_id long, text string")
        assert sorted(map(str, find_passages(table, spark.createDataFrame(some, "item_id int, text string"), part_bytes=150).collect())) == sorted(map(str, got))


def test_long_text(spark):
    text = "so it goes " * 400_000 + "Solo item, " + "on and on " * 400_000
    items = spark.createDataFrame([("a", "solo item")], "item_id string, text string")
    got = find_passages(spark.createDataFrame([(text,)], "text string"), items).first()
    assert (got.n_words, got.n_hit, [tuple(s) for s in got.spans]) == (2_400_002, 2, [(4_400_000, 4_400_009)])


def test_empty_tables_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "solo item", 9)], "row int, text string, n_hit int")
    items = spark.createDataFrame([("a", "solo item")], "item_id string, text string")
    got = find_passages(docs, items)
    assert got.columns == ["row", "text", "n_words", "n_hit", "items", "spans", "contaminated"]
    assert got.first()[:5] == (1, "solo item", 2, 2, ["a"])
    assert find_passages(docs, items.limit(0)).first().n_hit == 0
    assert find_passages(docs.limit(0), items).collect() == []
