"""Repeated word sequences against a search that tries every period. All texts are made up for the test."""

import random

import numpy as np

from pairfold.llm.periodic_runs import SquareCatcher, find_runs


def _runs_of(words, least, turns):
    """Every maximal stretch that repeats every ``period`` words, shortest periods first."""
    found = {}
    for period in range(1, len(words) // turns + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, turns * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _collapsed(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def _text(rng):
    """Words of a small alphabet with planted repeats, so that runs touch, overlap and nest."""
    words = []
    while len(words) < rng.randint(0, 120):
        part = rng.choices("aAbc", k=rng.randint(1, 7)) * rng.randint(1, 4)
        words += (part * rng.randint(1, 3))[:rng.randint(1, 60)]
    return words


def test_runs_equal_those_of_every_period(spark):
    rng = random.Random(5)
    rows = [(k, _text(rng)) for k in range(600)]
    docs = spark.createDataFrame([(k, rng.choice(["", " "]) + rng.choice([" ", "\n\t "]).join(w) + rng.choice(["", "\r"])) for k, w in rows], "doc_id long, text string")
    for least, turns in (6, 4), (1, 2), (9, 3):
        got = {r.doc_id: r for r in find_runs(docs, least=least, turns=turns).collect()}
        for k, words in rows:
            expected = _runs_of(words, least, turns)
            assert [tuple(r) for r in got[k].runs] == expected, (words, least, turns)
            assert (got[k].n_words, got[k].collapsed) == (len(words), _collapsed(words, expected))


def test_words_may_arrive_in_pieces():
    rng = np.random.default_rng(3)
    words = np.concatenate([rng.integers(1, 1 << 60, 300, dtype=np.uint64), np.tile(rng.integers(1, 1 << 60, 37, dtype=np.uint64), 9), np.full(50, 7, np.uint64)])
    whole, pieces = SquareCatcher(200), SquareCatcher(200)
    whole.append(words)
    for part in np.split(words, [1, 2, 3, 10, 320, 321, 500]):
        pieces.append(part)
    assert whole.runs(2).tolist() == pieces.runs(2).tolist() == [[300, 633, 37], [633, 683, 1]]


def test_odd_rows(spark):
    long = "over and out " * 300_000
    rows = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, " \n ", None), (3, long, "x"), (4, "é" * 9 + " é" * 6, "x"), (5, "No no no no no no no", "x")]
    got = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    found = sorted((r.doc_id or 0, r.n_words, r.collapsed, [tuple(x) for x in r.runs]) for r in got)
    assert found == [(0, 0, "", []), (1, 0, "", []), (2, 0, "", []), (2, 0, "", []), (3, 900_000, "over and out", [(0, 900_000, 3)]),
                     (4, 7, "é" * 9 + " é", [(1, 6, 1)]), (5, 7, "No no", [(1, 6, 1)])]
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
