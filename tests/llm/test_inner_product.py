"""Top inner products against all products."""

import numpy as np
import pytest

from pairfold.llm.inner_product import largest_inner_products


def _expected(rows, wanted, k):
    usable = [(i, np.floor(64 * np.array(v, float))) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for q, x in usable:
        if q in wanted:
            scores = sorted((-int(sum(a * b for a, b in zip(x, y))), i) for i, y in usable if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("query_block", [5, 8192])
def test_results_equal_all_products(spark, query_block):
    rng = np.random.default_rng(6)
    values = rng.normal(size=(700, 12)) * rng.lognormal(size=(700, 1)) * np.linspace(2, 0.1, 12)
    values[100:150] = values[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(1000, None), (1020, [1.0, None]), (1040, [float("nan")] * 12), (1060, [float("inf")] * 12), (1080, [3.0, 1.0]), (None, [50.0] * 12), (1100, []), (701, rows[3][1]), (701, rows[3][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as id", "2 as score").repartition(4)
    got = largest_inner_products(vectors, vectors.where("vec_id % 20 = 0"), query_block=query_block)
    assert sorted(map(tuple, got.collect())) == _expected(rows, {i for i, _ in rows if i is not None and i % 20 == 0}, 20)


def test_few_rows(spark):
    vectors = spark.createDataFrame([(20, [1.0]), (3, [2.0]), (4, [2.0])], "vec_id int, embedding array<float>")
    assert sorted(map(tuple, largest_inner_products(vectors, vectors.where("vec_id = 20")).collect())) == [(20, 1, 3, 8192), (20, 2, 4, 8192)]
    assert largest_inner_products(vectors.limit(0), vectors.limit(0)).collect() == []
