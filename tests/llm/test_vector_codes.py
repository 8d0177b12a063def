"""Vector codes against direct searches of every entry. All vectors are made up for the test."""

import math

import numpy as np

from pairfold.llm.queries import vector_codes
from pairfold.llm.vector_codes import Codebook, quantize


def _nearest(part, entries):
    return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(entries))


def _expected(vectors, entries, parts=4, rounds=4):
    """Codes and errors of (id, vector) rows, one entry and component at a time."""
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in sorted(vectors)]
    each = len(whole[0][1]) // parts
    codes, errors, books = {i: "" for i, _ in whole}, {i: 0 for i, _ in whole}, []
    for k in range(parts):
        own = [(i, v[k * each:(k + 1) * each]) for i, v in whole]
        book = [v for _, v in own[:entries]]
        for _ in range(rounds):
            groups = {}
            for _, v in own:
                groups.setdefault(_nearest(v, book)[1], []).append(v)
            book = [[sum(x) // len(groups[e]) for x in zip(*groups[e], strict=True)] if e in groups else old for e, old in enumerate(book)]
        for i, v in own:
            distance, e = _nearest(v, book)
            codes[i] += f"{e:02x}"
            errors[i] += distance
        books.append(book)
    return codes, errors, books


def test_nearest_entries_with_ties():
    rng = np.random.default_rng(1)
    for entries, spread in (1, 3), (40, 2), (256, 3), (200, 4000):
        book, parts = rng.integers(-spread, spread, (entries, 4)), rng.integers(-spread, spread, (500, 4))
        number, distance = Codebook(book).nearest(parts)
        assert [(d, k) for d, k in zip(distance.tolist(), number.tolist(), strict=True)] == [_nearest(p, book.tolist()) for p in parts.tolist()]


def test_codes_equal_a_direct_computation(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = [(int(i), [float(x) for x in rng.normal(0, 0.02, 8).round(3)]) for i in rng.permutation(700)]
    odd = [(900, None, 1), (901, [0.1] * 7 + [None], 1), (902, [0.1] * 7 + [float("nan")], 1), (903, [float("-inf")] * 8, None)]
    rows = [(i, v, None if i % 5 == 0 else i % 3) for i, v in vectors] + odd
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, _ = _expected(vectors, 256)
    got = vector_codes(spark, str(tmp_path)).collect()
    assert {r.vec_id: r.code for r in got} == codes and {r.vec_id: r.error for r in got} == errors and len(got) == 700
    labels = {r[0]: r[2] for r in rows}
    totals = {}
    for i in codes:
        totals[labels[i]] = totals.get(labels[i], 0) + errors[i]
    assert all(r.label_error == totals[labels[r.vec_id]] for r in got)


def test_odd_tables(spark):
    rows = [(1, [1.0, 2.0, 3.0], "a"), (1, [1.0, 2.0, 3.0], "a"), (None, [5e30, -1.0], "b"), (2, [], "c")]
    coded, books = quantize(spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string"))
    assert books.shape == (4, 4, 1) and coded.columns == ["vec_id", "embedding", "code", "error"]
    assert sorted((r.vec_id or 0, r.code, r.error) for r in coded.collect()) == [(0, "03030200", 0), (1, "00000000", 0), (1, "00000000", 0), (2, "02020200", 0)]
    coded, books = quantize(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert coded.collect() == [] and books.size == 0
