"""Fold sizes, entity overlap between folds and leaked test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairfold.operators.dedupe import nan_to_null
from pairfold.operators.quantiles import exact_median

FOLD_PAIRS = [("train_val", "train", "val"), ("train_test", "train", "test"), ("val_test", "val", "test")]


def fold_sizes(splits: DataFrame) -> DataFrame:
    """Pairs per (dataset, strategy, fold) for train, val, test and 'total'; empty folds give 0."""
    counts = splits.groupBy("dataset", "strategy").agg(
        F.count_if(F.col("fold") == "train").alias("train"),
        F.count_if(F.col("fold") == "val").alias("val"),
        F.count_if(F.col("fold") == "test").alias("test"),
        F.count_if(F.col("fold").isin("train", "val", "test")).alias("total"))
    return counts.select("dataset", "strategy", F.explode(F.array(
        *[F.struct(F.lit(f).alias("fold"), F.col(f).alias("rows")) for f in ["train", "val", "test", "total"]]
    )).alias("x")).select("dataset", "strategy", "x.fold", "x.rows")


def entity_fold_flags(splits: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Per (dataset, strategy, entity_kind, entity): whether it has pairs in each fold."""
    long = splits.select("dataset", "strategy", "fold", F.explode(F.array(
        *[F.struct(F.lit(k).alias("k"), F.col(c).alias("e")) for k, c in kinds.items()])).alias("x"))
    return (long.groupBy("dataset", "strategy", F.col("x.k").alias("entity_kind"), F.col("x.e").alias("entity"))
            .agg(*[F.max((F.col("fold") == f).cast("int")).alias(f"in_{f}") for f in ["train", "val", "test"]]))


def overlap_counts(splits: DataFrame, kinds: dict[str, str] | None = None) -> DataFrame:
    """Distinct entities with pairs in both folds of each fold pair; zeros included."""
    kinds = kinds or {"scaffold": "group_key", "target": "target_sequence"}
    flags = entity_fold_flags(splits, kinds)
    agg = flags.groupBy("dataset", "strategy", "entity_kind").agg(
        *[F.count_if((F.col(f"in_{a}") == 1) & (F.col(f"in_{b}") == 1)).alias(name) for name, a, b in FOLD_PAIRS])
    return agg.select("dataset", "strategy", "entity_kind", F.explode(F.array(
        *[F.struct(F.lit(name).alias("fold_pair"), F.col(name).alias("shared")) for name, _, _ in FOLD_PAIRS]
    )).alias("x")).select("dataset", "strategy", "entity_kind", "x.fold_pair", "x.shared")


def split_verification(splits: DataFrame, standardized: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Cold splits must be entity-disjoint and complete; ``ok`` flags violations."""
    own = {"drug_cold": "scaffold", "target_cold": "target"}
    ov = (overlaps.where(F.col("strategy").isin(*own))
          .where(((F.col("strategy") == "drug_cold") & (F.col("entity_kind") == "scaffold"))
                 | ((F.col("strategy") == "target_cold") & (F.col("entity_kind") == "target")))
          .groupBy("dataset", "strategy").agg(F.sum("shared").cast("long").alias("overlap")))
    tot = (splits.where(F.col("strategy").isin(*own)).groupBy("dataset", "strategy")
           .agg(F.count(F.lit(1)).alias("total_rows")))
    exp = standardized.groupBy("dataset").agg(F.count(F.lit(1)).alias("expected_rows"))
    return (tot.join(exp, "dataset", "left").join(ov, ["dataset", "strategy"], "left")
            .select("dataset", "strategy", "total_rows",
                    F.coalesce("expected_rows", F.lit(0).cast("long")).alias("expected_rows"),
                    F.coalesce("overlap", F.lit(0).cast("long")).alias("overlap"))
            .withColumn("ok", (F.col("overlap") == 0) & (F.col("total_rows") == F.col("expected_rows"))))


def _train_sets(splits: DataFrame, col: str, flag: str) -> DataFrame:
    return (splits.where(F.col("fold") == "train").select("dataset", "strategy", col).distinct()
            .withColumn(flag, F.lit(True)))


def test_row_leakage(splits: DataFrame) -> DataFrame:
    """Share of test pairs whose compound / target also has a train pair."""
    test = splits.where(F.col("fold") == "test").select("dataset", "strategy", "drug_smiles", "target_sequence")
    t = (test.join(_train_sets(splits, "drug_smiles", "_ds"), ["dataset", "strategy", "drug_smiles"], "left")
         .join(_train_sets(splits, "target_sequence", "_ts"), ["dataset", "strategy", "target_sequence"], "left"))
    agg = t.groupBy("dataset", "strategy").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("_ds")).alias("_d"),
        F.count_if(F.col("_ts")).alias("_t"))
    keys = splits.select("dataset", "strategy").distinct()
    return (keys.join(agg, ["dataset", "strategy"], "left")
            .select("dataset", "strategy",
                    F.coalesce("test_rows", F.lit(0).cast("long")).alias("test_rows"),
                    F.try_divide(F.col("_d").cast("double"), F.col("test_rows")).alias("drug_seen_share"),
                    F.try_divide(F.col("_t").cast("double"), F.col("test_rows")).alias("target_seen_share")))


def random_leakage_note(splits: DataFrame) -> DataFrame:
    """How much the random split leaks: shared scaffolds / targets and affected test pairs.

    ``splits`` must carry ``group_key``.
    """
    rnd = splits.where(F.col("strategy") == "random")
    ov = overlap_counts(rnd).where(F.col("fold_pair") == "train_test").groupBy("dataset").agg(
        F.sum(F.when(F.col("entity_kind") == "scaffold", F.col("shared"))).cast("long").alias("scaffold_overlap"),
        F.sum(F.when(F.col("entity_kind") == "target", F.col("shared"))).cast("long").alias("target_overlap"))
    test = rnd.where(F.col("fold") == "test").select("dataset", "strategy", "group_key", "target_sequence")
    t = (test.join(_train_sets(rnd, "group_key", "_gs"), ["dataset", "strategy", "group_key"], "left")
         .join(_train_sets(rnd, "target_sequence", "_ts"), ["dataset", "strategy", "target_sequence"], "left"))
    agg = t.groupBy("dataset").agg(F.count(F.lit(1)).alias("test_rows"),
                                   F.count_if(F.col("_gs") | F.col("_ts")).alias("_leak"))
    return (ov.join(agg, "dataset", "left")
            .select("dataset", "scaffold_overlap", "target_overlap",
                    F.coalesce("test_rows", F.lit(0).cast("long")).alias("test_rows"),
                    F.try_divide(F.col("_leak").cast("double"), F.col("test_rows")).alias("leaked_row_share")))


def fold_label_profile(splits: DataFrame) -> DataFrame:
    """Label distribution per (dataset, strategy, fold); a fold is a large group,
    so the median is the distributed one."""
    lab = nan_to_null("affinity_label")
    key = ["dataset", "strategy", "fold"]
    stats = splits.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"), F.count(lab).alias("labelled"),
        F.avg(lab).alias("mean_label"), F.min(lab).alias("min_label"), F.max(lab).alias("max_label"))
    med = exact_median(splits, key, "affinity_label", "median_label")
    return stats.join(med, key, "left").select(
        *key, "rows", "labelled", "mean_label", "median_label", "min_label", "max_label")
