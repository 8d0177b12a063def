"""Fold jobs checked against brute-force SQL over the folds they return.

Which pair lands in which fold is open, so each check reads the folds the
Spark job wrote and recomputes the summary from them independently in DuckDB.
"""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pairfold.operators.profile import approx_distinct_counts, approx_quantiles
from pairfold.operators.seeded import seeded_top_k
from tests.helpers import duck

FOLDERS = ["sf0.01", "odd"]


OVERLAP_SQL = """
WITH flags AS (
  SELECT dataset, strategy, kind, entity,
         bool_or(fold = 'train') AS tr, bool_or(fold = 'val') AS va, bool_or(fold = 'test') AS te
  FROM (SELECT dataset, strategy, fold, 'scaffold' AS kind, group_key AS entity FROM splits
        UNION ALL SELECT dataset, strategy, fold, 'target', target_sequence FROM splits)
  GROUP BY ALL
), c AS (
  SELECT dataset, strategy, kind, count(*) FILTER (WHERE tr AND va) AS train_val,
         count(*) FILTER (WHERE tr AND te) AS train_test, count(*) FILTER (WHERE va AND te) AS val_test
  FROM flags GROUP BY ALL
)
SELECT dataset, strategy, kind AS entity_kind, 'train_val' AS fold_pair, train_val AS shared FROM c
UNION ALL SELECT dataset, strategy, kind, 'train_test', train_test FROM c
UNION ALL SELECT dataset, strategy, kind, 'val_test', val_test FROM c
"""

FOLD_SIZES_SQL = """
WITH ks AS (SELECT DISTINCT dataset, strategy FROM splits),
fs AS (SELECT * FROM (VALUES ('train'), ('val'), ('test'), ('total')) t(fold))
SELECT k.dataset, k.strategy, f.fold,
       (SELECT count(*) FROM splits s WHERE s.dataset = k.dataset AND s.strategy = k.strategy
          AND (f.fold = 'total' OR s.fold = f.fold)) AS rows
FROM ks k CROSS JOIN fs f
"""

TEST_ROW_LEAKAGE_SQL = """
SELECT t.dataset, t.strategy, count(*) AS test_rows,
       avg(CASE WHEN EXISTS (SELECT 1 FROM splits r WHERE r.fold = 'train' AND r.dataset = t.dataset
                  AND r.strategy = t.strategy AND r.drug_smiles = t.drug_smiles) THEN 1.0 ELSE 0.0 END)
         AS drug_seen_share,
       avg(CASE WHEN EXISTS (SELECT 1 FROM splits r WHERE r.fold = 'train' AND r.dataset = t.dataset
                  AND r.strategy = t.strategy AND r.target_sequence = t.target_sequence) THEN 1.0 ELSE 0.0 END)
         AS target_seen_share
FROM splits t WHERE t.fold = 'test' GROUP BY ALL
"""

FOLD_LABEL_PROFILE_SQL = """
SELECT dataset, strategy, fold, count(*) AS rows, count(lab) AS labelled, avg(lab) AS mean_label,
       median(lab) AS median_label, min(lab) AS min_label, max(lab) AS max_label
FROM (SELECT *, CASE WHEN isnan(affinity_label) THEN NULL ELSE affinity_label END AS lab FROM splits)
GROUP BY ALL
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_seeded_sample_sizes_and_order_independence(spark, data_dir, folder):
    sr = spark.read.parquet(os.path.join(data_dir, folder, "scored_rows.parquet"))
    a = seeded_top_k(sr, ["dataset", "strategy"], ["score_id"], 500)
    b = seeded_top_k(sr.orderBy(F.rand(5)).repartition(9), ["dataset", "strategy"], ["score_id"], 500)
    assert sorted(r[0] for r in a.select("score_id").collect()) == sorted(r[0] for r in b.select("score_id").collect())
    sizes = {tuple(r[:2]): r[2] for r in sr.groupBy("dataset", "strategy").count().collect()}
    got = {tuple(r[:2]): r[2] for r in a.groupBy("dataset", "strategy").count().collect()}
    assert got == {k: min(500, v) for k, v in sizes.items()}
    assert a.select("score_id").distinct().count() == a.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_within_rank_error(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = approx_quantiles(spark.read.parquet(f"{root}/affinity_raw.parquet"), "dataset", "y").collect()
    con = duck(root)
    for r in got:
        ys = [v for (v,) in con.execute(
            "SELECT y FROM affinity_raw WHERE dataset = ? AND y IS NOT NULL AND NOT isnan(y)", [r["dataset"]]).fetchall()]
        n = len(ys)
        assert r["n"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            below = sum(v < q for v in ys)
            at_or_below = sum(v <= q for v in ys)
            assert q in ys
            assert below <= math.ceil(p * n + 0.01 * n) and at_or_below >= math.floor(p * n - 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_counts_within_error(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    cols = {"approx_drug_texts": "drug", "approx_drug_ids": "drug_id", "approx_targets": "target"}
    got = approx_distinct_counts(spark.read.parquet(f"{root}/affinity_raw.parquet"), "dataset", cols).collect()
    con = duck(root)
    for r in got:
        for out, col in cols.items():
            exact = con.execute(f"SELECT count(DISTINCT {col}) FROM affinity_raw WHERE dataset = ?",
                                [r["dataset"]]).fetchone()[0]
            assert abs(r[out] - exact) <= (2 if exact < 40 else 0.05 * exact)
