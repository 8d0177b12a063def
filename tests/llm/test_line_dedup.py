"""Line removal against a direct rule over small documents."""

import random
from collections import defaultdict

from pairfold.llm.line_dedup import LineRuns, drop_repeated_lines

LOWER = {c: c + 32 for c in range(65, 91)}


def _key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def _expected(rows):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None:
                holders[_key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(_key(x)) < 10 or min(holders[_key(x)]) == i]
        out.append((i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_lines_equal_direct_rule(spark):
    rng = random.Random(5)
    pool = ["All rights reserved.", "  ALL RIGHTS reserved.\t", "short", "", "ÉCOLE normale supérieure", "école normale supérieure", "a" * 9, "b" * 10, "x\x0b  y zzzzzzz\r"]
    rows = [(i, "\n".join(rng.choice(pool) if rng.random() < 0.5 else f"line number {rng.randint(0, 40)} here" for _ in range(rng.randint(1, 12)))) for i in rng.sample(range(1000), 60)]
    rows += [(2001, None), (2002, ""), (2003, "\n\n"), (None, "All rights reserved."), (None, None), rows[0], (2004, "All rights reserved."), (2005, "tail line of its own\n" * 500)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert sorted(map(tuple, got.collect()), key=str) == _expected(rows)


def test_other_columns_and_empty_table(spark):
    docs = spark.createDataFrame([("u", 1, "the same line\nx", 7, 3), ("v", 2, "The same line", None, 4)], "version string, doc_id int, text string, lines int, n_dropped int")
    got = drop_repeated_lines(docs)
    assert got.columns == ["version", "doc_id", "text", "lines", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.collect())) == [("u", 1, "the same line\nx", 7, 2, 0), ("v", 2, "", None, 1, 1)]
    assert drop_repeated_lines(docs.limit(0)).collect() == []
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def test_later_batches_meet_compacted_runs(spark):
    runs, levels = LineRuns(spark), []
    for k in range(8):
        levels.append([len(level) for level in runs.levels])
        runs.add(spark.createDataFrame([(10 * k + j, (k * j) % 7, 0) for j in range(1, 5)], "doc_id long, hash1 long, hash2 long"))
    assert levels[4] == [1, 1] and levels[7][1] == 2
    owners = {(r.hash1, r.owner) for r in runs.owners().collect()}
    runs.close()
    first = {}
    for k in range(8):
        for j in range(1, 5):
            first.setdefault((k * j) % 7, 10 * k + j)
    assert owners == set(first.items())
