"""Ingestion reruns, text dataset names, whole-number pair counts and fold reports, on hand-made rows."""

import datetime

import pytest
from pyspark.sql import functions as F
from pairfold.plans import fold_reports, splits

LINES = "file_name string, line_no long, line string"


def _lines(spark, bad):
    rows = [("007--1.tsv", 1, "drug\ttarget\ty"), ("007--1.tsv", 2, "C\tMK\t1\r"), ("2024--1.tsv", 1, "drug\ttarget\ty"), ("2024--1.tsv", 2, "C\tMK\t" + ("?" if bad else "2"))]
    rows += [("007--1.tsv", 3, "C")] * bad
    return spark.createDataFrame(rows, LINES)


def _splits(spark):
    pairs = [(ds, None, "C" * (1 + k % 4), None, f"M{k}", 10000.0 if k % 2 else float(k)) for ds in ("007", "kinase_kd") for k in range(20)]
    pairs = spark.createDataFrame(pairs, "dataset string, drug_id string, drug_smiles string, target_id string, target_sequence string, affinity_label double")
    groups = spark.createDataFrame([], "canonical_smiles string, group_key string, has_scaffold boolean")
    return splits.generate_splits(pairs, groups), groups


def test_a_lost_fold_is_told_from_an_empty_one(spark, tmp_path):
    pairs = spark.createDataFrame([("d", None, f"C{k}", None, f"M{k % 2}", 1.0) for k in range(12)], splits.SPLIT_SCHEMA.replace("strategy string, fold string, ", ""))
    made = splits.generate_splits(pairs, spark.createDataFrame([], "canonical_smiles string, group_key string, has_scaffold boolean"))
    path = tmp_path / "s"
    splits.write_splits(made, str(path))
    # Two targets make a train fold and a test fold.
    assert {r["fold"] for r in splits.read_split(spark, str(path), "d", "target_cold").collect()} == {"train", "test"}
    for fold in "train", "val", "test":
        (path / f"dataset=d/strategy=random/fold={fold}").rename(tmp_path / fold)
        with pytest.raises(FileNotFoundError, match=f"d/random/{fold}"):
            splits.read_split(spark, str(path))
        (tmp_path / fold).rename(path / f"dataset=d/strategy=random/fold={fold}")
    (path / "_folds").rename(tmp_path / "manifest")
    with pytest.raises(FileNotFoundError, match="no finished splits"):
        splits.read_split(spark, str(path))


def test_fold_reports_agree_with_the_folds(spark):
    made, groups = _splits(spark)
    made = made.cache()
    hot = fold_reports.hot_entity_share(made, groups, k=3).where("dataset = '007' and entity_kind = 'scaffold'").orderBy("rank").collect()
    assert [(r["rank"], r["entity"], r["pairs"], r["share"]) for r in hot] == [(1, "C", 5, 0.25), (2, "CC", 5, 0.25), (3, "CCC", 5, 0.25)]
    held = {r["drug_smiles"]: r["fold"] for r in made.where("dataset = '007' and strategy = 'drug_cold'").collect()}
    assert all(held[r["entity"]] == r["fold"] for r in hot)
    drift = fold_reports.cold_split_size_drift(made, groups).groupBy("dataset", "strategy").agg(F.sum("pairs"), F.round(F.sum("drift"), 9), F.count("*")).collect()
    assert len(drift) == 4 and all(tuple(r)[2:] == (20, 0.0, 3) for r in drift)
    caps = fold_reports.label_cap_share(made).groupBy("dataset", "strategy").agg(F.sum("capped")).collect()
    assert {(r[0], r[2]) for r in caps} == {("007", None), ("kinase_kd", 10)}


def test_late_arrivals(spark):
    day = datetime.datetime(2024, 1, 1)
    row = lambda target, y, days: ("d", "1", "C", "t", target, y, day, day + datetime.timedelta(days=days))
    raw = spark.createDataFrame([row("MA", 1.0, 1), row("MA", 3.0, 22), row("MB", 1.0, 30), row("MC", 2.0, 21), row("MC", 2.0, 40)],
                                "dataset string, drug_id string, drug string, target_id string, target string, y double, measured_on timestamp, loaded_at timestamp")
    lookup = spark.createDataFrame([("C", "C", None)], "smiles string, canonical_smiles string, scaffold string")
    assert tuple(fold_reports.late_arrival_impact(raw, lookup).first()) == ("d", 5, 3, 3, 1, 1)
