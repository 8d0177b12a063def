"""Edge rules on small hand-made rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pairfold.functions import keys as K
from pairfold.operators.dedupe import merge_repeats
from pairfold.plans import splits as S
from pairfold.plans import standardize as ST


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clean_key_strips_unicode_white_space(spark):
    df = one_col(spark, ["\xa0CCO\n", "\tC C\r", "   ", "", "nan", None])
    got = [r[0] for r in df.select(K.clean_key("v")).collect()]
    assert got == ["CCO", "C C", None, None, "nan", None]


def test_largest_fragment_rules(spark):
    df = one_col(spark, ["CC.OCCO.NCCN", "CCO.[Na+]", "[H+].[2H]", "C[nH]C", "..", None, "BrCl"])
    got = [tuple(r) for r in df.select(K.largest_fragment_struct("v").alias("x")).select("x.*").collect()]
    assert got == [("OCCO", 4), ("CCO", 3), ("[H+]", 0), ("C[nH]C", 3), (None, None), (None, None), ("BrCl", 2)]


def test_missing_target_texts(spark):
    df = one_col(spark, ["", "nan", "None", None, " ", "ACD"])
    got = [r[0] for r in df.select(K.is_missing_target("v")).collect()]
    assert got == [True, True, True, True, False, False]


def test_drug_id_float_spelling(spark):
    got = [r[0] for r in one_col(spark, ["50123.0", "CPD1a.0", "7", "1.5"]).select(K.normalize_drug_id("v")).collect()]
    assert got == ["50123", "CPD1a.0", "7", "1.5"]


@pytest.mark.parametrize("labels,expected", [
    ([1.0, 5.0, 9.0], 5.0), ([1.0, 5.0], 3.0), ([float("nan"), 2.0, 4.0], 3.0),
    ([float("nan")], None), ([None, None], None)])
def test_median_merge(spark, labels, expected):
    df = spark.createDataFrame([("k", y, i) for i, y in enumerate(labels)], "k string, y double, i int")
    r = merge_repeats(df, ["k"], count_as="n").first()
    assert r["affinity_label"] == expected and r["n"] == len(labels)


def test_some_non_null_id(spark):
    df = spark.createDataFrame([("k", None, 1.0), ("k", "b", 2.0), ("k", "c", 3.0), ("z", None, 1.0)],
                               "k string, drug_id string, y double")
    got = {r["k"]: r["drug_id"] for r in merge_repeats(df, ["k"], any_of=("drug_id",)).collect()}
    assert got["k"] in ("b", "c") and got["z"] is None


def test_dedupe_is_idempotent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/affinity_raw.parquet")
    once = ST.dedupe_pairs(raw)
    again = ST.dedupe_pairs(once.withColumnRenamed("affinity_label", "y")).drop("n_rows")
    diff = once.drop("n_rows").exceptAll(again).count() + again.exceptAll(once.drop("n_rows")).count()
    assert diff == 0


def test_group_key_fallback(spark):
    cmap = spark.createDataFrame(
        [("A", "A", "ring"), ("B", "B", None), ("C", "C", ""), ("x", "D", "ring2")],
        "smiles string, canonical_smiles string, scaffold string")
    got = {r[0]: (r[1], r[2]) for r in ST.group_keys(cmap).collect()}
    assert got == {"A": ("ring", True), "B": ("B", False), "C": ("C", False), "D": ("D", False)}


def _pairs(spark, n, dataset="d"):
    return spark.createDataFrame([(dataset, f"drug{i}", f"T{i % 3}", float(i)) for i in range(n)],
                                 "dataset string, drug_smiles string, target_sequence string, affinity_label double")


@pytest.mark.parametrize("n,sizes", [(2, (1, 0, 1)), (5, (4, 0, 1)), (10, (8, 1, 1)), (11, (8, 1, 2)),
                                     (1000, (800, 100, 100)), (5953, (4762, 595, 596))])
def test_random_split_exact_sizes(spark, n, sizes):
    out = S.random_split(_pairs(spark, n))
    c = {r["fold"]: r["count"] for r in out.groupBy("fold").count().collect()}
    assert (c.get("train", 0), c.get("val", 0), c.get("test", 0)) == sizes
    assert out.count() == n


def test_random_split_empty_and_single(spark):
    assert S.random_split(_pairs(spark, 0)).count() == 0
    with pytest.raises(Exception, match="single pair"):
        S.random_split(_pairs(spark, 1)).collect()


def test_random_split_ignores_order_and_partitioning(spark):
    df = _pairs(spark, 3000)
    a = {tuple(r[:3]): r["fold"] for r in S.random_split(df).collect()}
    b = {tuple(r[:3]): r["fold"] for r in S.random_split(df.orderBy(F.rand(7)).repartition(13)).collect()}
    assert a == b


@pytest.mark.parametrize("m,sizes", [(1, (1, 0, 0)), (2, (1, 0, 1)), (10, (8, 1, 1))])
def test_entity_split_counts(spark, m, sizes):
    ents = spark.createDataFrame([("d", f"e{i}") for i in range(m)], "dataset string, entity string")
    c = {r["fold"]: r["count"] for r in S.partition_entities(ents).groupBy("fold").count().collect()}
    assert (c.get("train", 0), c.get("val", 0), c.get("test", 0)) == sizes


def test_target_cold_split_is_disjoint_and_whole(spark):
    rows = [("d", f"drug{i}", "HOT" if i % 3 == 0 else f"T{i % 50}", 1.0) for i in range(3000)]
    pairs = spark.createDataFrame(rows, "dataset string, drug_smiles string, target_sequence string, affinity_label double")
    out = S.target_cold_split(pairs)
    assert out.count() == 3000
    assert out.groupBy("target_sequence").agg(F.countDistinct("fold").alias("k")).where("k > 1").count() == 0
    ents = {r["fold"]: r["count"] for r in out.select("target_sequence", "fold").distinct().groupBy("fold").count().collect()}
    assert sum(ents.values()) == 51 and ents["train"] == 40


def test_exact_median_matches_numpy(spark):
    from pairfold.operators.quantiles import exact_median, value_bucket
    rng = np.random.default_rng(5)
    groups = {
        "odd": [float(x) for x in rng.normal(size=1001)],
        "even": [float(x) for x in rng.lognormal(3, 2, size=2000)],
        "tied": [10000.0] * 700 + [float(x) for x in rng.uniform(0, 10000, size=600)],
        "signs": [-5.0, -1e-300, 0.0, 2.0 ** -1074, 3.0, 1e300, 8.0, 7.999999999999999],
        "one": [42.0],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    rows += [("odd", float("nan")), ("odd", None), ("empty", None), ("empty", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["m"] for r in exact_median(df, ["g"], "v", "m").collect()}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert got[g] == float(np.median(np.array(vs))), g
    ordered = sorted(v for vs in groups.values() for v in vs)
    ids = [r[0] for r in spark.createDataFrame([(v,) for v in ordered], "v double")
           .select(value_bucket(F.col("v"))).collect()]
    assert all(a <= b for a, b in zip(ids, ids[1:]))
