"""Near-duplicate groups against all pairs compared one by one."""

import random
import re

import pytest

from pairfold.llm.ngram_join import near_duplicates


def _shingles(text, width=5):
    table = {c: c + 32 for c in range(65, 91)}
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(table))
    if not words:
        return set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or {tuple(words)}


def _expected(rows):
    sets = [(i, _shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows if i is not None}
    changed = True
    links = [(a, b) for a, x in sets for b, y in sets if a is not None and b is not None and a < b and x and 100 * len(x & y) >= 75 * len(x | y)]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return sorted(((i, len(s), group.get(i)) for i, s in sets), key=str)


def _rows(seed=1, families=12):
    rng = random.Random(seed)
    common = "the of and to in is on for with as".split()
    word = lambda: rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("abcdefgh", k=rng.randint(2, 5)))
    passage = [word() for _ in range(60)]
    rows = []
    for f in range(families):
        base = [word() for _ in range(rng.choice([3, 5, 8, 40, 120]))]
        for _ in range(rng.choice([1, 2, 5, 14])):
            text = list(base)
            for _ in range(rng.randint(0, 1 + len(text) // 25)):
                text[rng.randrange(len(text))] = word()
            if rng.random() < 0.3:
                text += passage
            rows.append((rng.choice([" ", "\n", "\t "])).join(text).upper() if rng.random() < 0.2 else " ".join(text))
    rng.shuffle(rows)
    return [(100 + 7 * i, t) for i, t in enumerate(rows)]


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one  TWO"), (6, "É é"), (7, "é é"), (None, "one two"), (9, None)]


@pytest.mark.parametrize("cell_shingles", [2_000_000, 900])
def test_groups_equal_brute_force(spark, cell_shingles):
    rows = _rows() + ODD
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), cell_shingles=cell_shingles).collect()
    assert sorted((tuple(r) for r in got), key=str) == _expected(rows)


def test_repeated_rows_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 5, 6), (1, "a b c d e f", 5, 6), (2, "A b c d e f", 5, 6)], "doc_id long, text string, set_id int, component_id int")
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert near_duplicates(docs.limit(0)).collect() == []
