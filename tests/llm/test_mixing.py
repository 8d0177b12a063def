"""Targets, the splitting tree and the mix over small corpora."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pairfold.llm.mixing import mix_sources, mixed_corpus, shard_blocks, share_out


def test_targets_are_capped_and_reshared():
    assert share_out([100, 100, 100], [5, 2, 1], 300, 3) == [187.5, 75.0, 37.5]
    assert share_out([10, 100, 190], [5, 2, 1], 300, 3) == [30.0, 180.0, 90.0]
    assert share_out([0, 7], [5, 2], 7, 3) == [0.0, 7.0]
    assert share_out([], [], 0, 3) == []


def test_shards_split_the_blocks_exactly():
    quotas = np.array([40, 0, 7, 300])
    seen = [Counter() for _ in quotas]
    for shard in range(9):
        first, counts = shard_blocks(quotas, 9, shard, 1)
        assert abs(counts.sum() - quotas.sum() / 9) < 1
        for k in range(len(quotas)):
            seen[k].update(range(first[k], first[k] + counts[k]))
    assert [dict(s) for s in seen] == [dict.fromkeys(range(q), 1) for q in quotas]


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.choice([1, 5, 30, 200])), rng.choice(["a", "a", "a", "a", "b", "ü", "Z", None])) for i in range(700)]
    rows += [(900, None, "a"), (901, " ", "a"), (902, "x", "only blank? no"), (903, "", "empty source"), (None, "x y", None), (None, "x y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "7 as size", "1 as `key`")
    got = mix_sources(docs.repartition(3), block_words=50, shard_blocks=8).collect()
    assert sorted(map(str, [(r.doc_id, r.text, r.source) for r in got])) == sorted(map(str, rows))
    taken, targets = defaultdict(int), {}
    for r in got:
        assert r["size"] == len((r.text or "").split()) and r.taken == r["size"] * len(r.places) and len(r.places) <= 3
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in got))
    assert all(abs(taken[s] - targets[s]) <= 2 for s in targets)
    again = mix_sources(docs.repartition(5), block_words=50, shard_blocks=8).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    copies = mixed_corpus(docs, block_words=50, shard_blocks=8).collect()
    assert len(copies) == sum(len(r.places) for r in got) and len({r.shard for r in copies}) > 5


def test_many_short_documents_fill_the_place_of_a_long_one(spark):
    rows = [(i, "w " * 10, "a") for i in range(4000)] + [(i, "w " * 60_000, "a") for i in range(4000, 4005)] + [(i, "w " * 10_000, "b") for i in range(5000, 5040)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, weights=(30, 710), block_words=1000, shard_blocks=10).where("source = 'a'").select("target", "taken", "size", "places").collect()
    assert got[0].target == pytest.approx(30_000) and sum(r.taken for r in got) == 30_000
    shards = Counter()
    for r in got:
        shards.update({p.shard: r["size"] for p in r.places})
    assert max(shards.values()) < 8000


def test_long_documents_end_as_near_to_the_target_as_possible(spark):
    for own, other, best in [([90_000], 10_000, 90_000), ([9_000] * 3, 30_000, 45_000)]:
        rows = [(k, "w " * n, "a") for k, n in enumerate(own)] + [(100 + k, "w " * 100, "b") for k in range(other // 100)]
        got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("source = 'a'").select("taken").collect()
        assert sum(r.taken for r in got) == best


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
