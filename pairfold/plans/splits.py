"""Train / validation / test folds of standardized pairs.

Three strategies per dataset, seed 42:

* ``random``: pairs in seeded content order, exact 80/10/10 sizes.
* ``drug_cold``: whole scaffold groups of compounds go to one fold.
* ``target_cold``: whole target sequences go to one fold.

Cold strategies give the exact sizes to the distinct entities, then every
pair follows its entity. The result is one DataFrame with ``strategy`` and
``fold`` columns, so all strategies are written in one partitioned write.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairfold.operators.long_texts import on_short_texts, text_key, with_keys, with_texts
from pairfold.operators.seeded import DEFAULT_SEED, FOLDS, apply_folds, plan_folds
from pairfold.operators.slices import slice_count, slices
from pairfold.plans.standardize import PAIR_KEY, STANDARD_COLUMNS, with_group_key
from pairfold.session import run_dir
from pairfold.sources.tables import write_table

log = logging.getLogger(__name__)

STRATEGIES = ["random", "drug_cold", "target_cold"]
SPLIT_COLUMNS = ["dataset", "strategy", "fold", "drug_id", "drug_smiles", "target_id",
                 "target_sequence", "affinity_label"]
SPLIT_SCHEMA = ", ".join(f"{c} {'double' if c == 'affinity_label' else 'string'}" for c in SPLIT_COLUMNS)


def random_split(pairs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Row-level split with exact sizes; a dataset with one pair is an error."""
    plan = plan_folds(pairs.select("dataset", "drug_smiles", "target_sequence"), ["dataset"],
                      ["drug_smiles", "target_sequence"], seed=seed, fail_on_single=True)
    return apply_folds(pairs, plan)


def partition_entities(entities: DataFrame, entity_col: str = "entity",
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Fold of each distinct (dataset, entity): exact 80/10/10 entity counts, one entity -> train."""
    keys = entities.select("dataset", entity_col).where(F.col(entity_col).isNotNull()).distinct()
    plan = plan_folds(keys, ["dataset"], [entity_col], seed=seed, single_to_train=True)
    return apply_folds(keys, plan)


def cold_split(pairs: DataFrame, entity_col: str, seed: int = DEFAULT_SEED, entities: DataFrame | None = None) -> DataFrame:
    """Every pair takes the fold of its entity; entities (those of ``pairs`` by default) get exact fold counts."""
    keys = (pairs if entities is None else entities).select("dataset", entity_col).distinct()
    plan = plan_folds(keys, ["dataset"], [entity_col], seed=seed, single_to_train=True)
    return apply_folds(pairs, plan)


def target_cold_split(pairs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return cold_split(pairs, "target_sequence", seed)


def drug_cold_split(pairs: DataFrame, groups: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Entity = scaffold group of the compound (the compound itself without one)."""
    if "group_key" in pairs.columns:
        return cold_split(with_group_key(pairs, groups, out="entity"), "entity", seed)
    entities = with_group_key(pairs.select("dataset", "drug_smiles").distinct(), groups, out="entity")
    return on_short_texts(pairs, "target_sequence", lambda rows: cold_split(
        with_group_key(rows, groups, out="entity"), "entity", seed, entities))


def drug_target_cold_split(pairs: DataFrame, groups: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Compound groups and targets get folds independently; a pair keeps a fold
    only when both agree, so no test pair shares its group or target with train.

    Pairs whose two entities fall in different folds get fold 'excluded' and
    belong to no fold; they stay in the output so the table remains whole.
    """
    by_drug = drug_cold_split(pairs, groups, seed).withColumnsRenamed({"entity": "drug_entity", "fold": "drug_fold"})
    both = cold_split(by_drug, "target_sequence", seed, pairs).withColumnRenamed("fold", "target_fold")
    return both.withColumn(
        "fold", F.when(F.col("drug_fold") == F.col("target_fold"), F.col("drug_fold")).otherwise("excluded"))


def generate_splits(pairs: DataFrame, groups: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """All three strategies as one table (dataset, strategy, fold, and what the pairs have of their columns and ``group_key``)."""
    base = pairs.select(*[c for c in [*STANDARD_COLUMNS, "group_key"] if c in pairs.columns])
    parts = [
        random_split(base, seed).withColumn("strategy", F.lit("random")),
        drug_cold_split(base, groups, seed).drop("entity").withColumn("strategy", F.lit("drug_cold")),
        target_cold_split(base, seed).withColumn("strategy", F.lit("target_cold")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[c for c in [*SPLIT_COLUMNS, "group_key"] if c in out.columns])


def require_complete(stored: DataFrame) -> None:
    """Fail if a stored fold is missing: all strategies of a dataset hold the same number of pairs."""
    found: dict[str, dict[str, int]] = {}
    for r in stored.groupBy("dataset", "strategy").count().collect():
        found.setdefault(r["dataset"], {})[r["strategy"]] = r["count"]
    for dataset, counts in sorted(found.items()):
        if short := [s for s in STRATEGIES if counts.get(s, 0) < max(counts.values())]:
            raise FileNotFoundError(f"stored splits of {dataset} lack folds of: {', '.join(short)}")


def _extended(rows: DataFrame, known: str, keys: list[str], seed: int) -> DataFrame:
    """Rows with the stored fold in ``known``; keys without one are shared out among themselves."""
    fresh = rows.where(F.col(known).isNull()).select("dataset", *keys).distinct()
    plan = plan_folds(fresh, ["dataset"], keys, seed=seed, single_to_train=True)
    return apply_folds(rows, plan, how="left").withColumn("fold", F.coalesce(known, "fold"))


def extend_splits(stored: DataFrame, pairs: DataFrame, groups: DataFrame, seed: int = DEFAULT_SEED,
                  texts: DataFrame | None = None) -> DataFrame:
    """Folds of all ``pairs`` under every strategy, in which no stored pair or entity changes its fold.

    A new pair follows its scaffold group or target where that has a stored
    fold. New entities, and under ``random`` the new pairs, get exact 80/10/10
    sizes among themselves; a single one goes to train. ``is_new`` marks pairs
    without a stored fold. Labels are those of ``pairs``. ``texts`` holds the
    target sequences when ``pairs`` has keys in their place.
    """
    require_complete(stored)
    keys = {"random": PAIR_KEY[1:], "drug_cold": ["entity"], "target_cold": ["target_sequence"]}
    before = with_keys(stored, "target_sequence")

    n = slice_count(pairs)

    def written(parts: list[DataFrame]) -> DataFrame:
        """Rows stored after each join, part by part, so that the disk holds one shuffle of a part at a time."""
        path = run_dir(pairs.sparkSession, "known_folds")
        for part in parts:
            write_table(part, path, mode="append")
        return pairs.sparkSession.read.schema(parts[0].schema).parquet(path)

    rows = with_group_key(with_keys(pairs, "target_sequence"), groups, out="entity").drop("group_key")
    for s in STRATEGIES:
        old = before.where(F.col("strategy") == s)
        if s == "drug_cold":
            compounds = [c for c in ("drug_smiles", "group_key") if c in old.columns]
            old = with_group_key(old.select("dataset", *compounds, "fold").distinct(), groups, out="entity")
        by = keys[s][0]
        rows = written([r.join(o.groupBy("dataset", *keys[s]).agg(F.min("fold").alias(f"_{s}")), ["dataset", *keys[s]], "left")
                        for r, o in zip(slices(rows, by, n), slices(old, by, n))])
    texts = pairs.select("target_sequence") if texts is None else texts
    if n > 1:
        texts = written([t.distinct() for t in slices(texts, texts.columns[0], n)])
    rows = written([with_texts(r, t, "target_sequence") for r, t in zip(
        slices(rows.withColumn("is_new", F.col("_random").isNull()), "target_sequence", n), slices(texts, text_key(texts.columns[0]), n))])
    parts = [_extended(rows, f"_{s}", keys[s], seed).withColumn("strategy", F.lit(s)) for s in STRATEGIES]
    return reduce(DataFrame.unionByName, parts).select(
        "dataset", "strategy", "drug_smiles", "target_sequence", "affinity_label", "fold", "is_new")


def _fold_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every fold below ``path``; only file metadata is read."""
    return spark.read.schema("dataset string, strategy string, fold string").parquet(path).groupBy("dataset", "strategy", "fold").agg(F.count(F.lit(1)).alias("rows"))


def write_splits(splits: DataFrame, path: str) -> None:
    """One folder per dataset / strategy / fold, so readers prune by partition, then the manifest of all folds.

    Every task writes the rows it has, so a train fold (80% of a dataset) is
    written by many tasks, and no row is shuffled for it. The manifest has the rows of
    every fold, 0 for an empty one, and is written last: splits without one are not finished.
    """
    spark = splits.sparkSession
    write_table(splits, path, ["dataset", "strategy", "fold"])
    rows = _fold_rows(spark, path)
    folds = rows.select("dataset", "strategy", F.explode(F.array(*map(F.lit, FOLDS))).alias("fold")).distinct()
    counted = folds.join(rows, ["dataset", "strategy", "fold"], "left").select("dataset", "strategy", "fold", F.coalesce("rows", F.lit(0)).alias("rows"))
    counted.coalesce(1).write.parquet(f"{path}/_folds")


def read_split(spark: SparkSession, path: str, dataset: str | None = None, strategy: str | None = None, schema: StructType | str = SPLIT_SCHEMA) -> DataFrame:
    """Read written folds, pruned to one dataset / strategy when given; ``schema`` for those with other columns.

    Every fold must have the rows that the manifest names, so a lost fold or file is
    an error and an empty fold is not.
    """
    wanted = F.lit(True)
    for column, value in (("dataset", dataset), ("strategy", strategy)):
        wanted &= F.lit(True) if value is None else F.col(column) == value
    try:
        manifest = spark.read.parquet(f"{path}/_folds").where(wanted).collect()
    except AnalysisException as error:
        raise FileNotFoundError(f"no finished splits in {path}") from error
    if not manifest and (dataset or strategy):
        raise FileNotFoundError(f"no split {dataset}/{strategy} in {path}")
    present = {r[:3]: r["rows"] for r in _fold_rows(spark, path).where(wanted).collect()}
    if lost := [f"{'/'.join(r[:3])} ({present.get(r[:3], 0)} of {r['rows']} rows)" for r in sorted(manifest) if present.get(r[:3], 0) != r["rows"]]:
        raise FileNotFoundError(f"stored folds are incomplete: {', '.join(lost)}")
    return spark.read.schema(schema).parquet(path).where(wanted)
