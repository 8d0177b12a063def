"""Reports on what holding out whole entities does to the folds and their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairfold.operators.seeded import FOLDS
from pairfold.plans.standardize import PAIR_KEY, merged_pairs, with_group_key

CAPS = {"kinase_kd": 10000.0, "binding_kd": 10000000.0}
"""Largest label that each dataset's assays can report."""
SHARES = {"train": 0.8, "val": 0.1, "test": 0.1}
LATE_DAYS = 21
_KINDS = {"target_cold": "target", "drug_cold": "scaffold"}


def _entities(splits: DataFrame, groups: DataFrame) -> DataFrame:
    """Fold and held-out entity of each pair under each cold strategy."""
    cell = ["dataset", "strategy", "fold"]
    targets = splits.where("strategy = 'target_cold'").select(*cell, F.col("target_sequence").alias("entity"))
    drugs = splits.where("strategy = 'drug_cold'")
    return targets.unionByName(with_group_key(drugs, groups, out="entity").select(*cell, "entity"))


def hot_entity_share(splits: DataFrame, groups: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` targets and scaffold groups with the most pairs of each dataset, and the fold that holds them."""
    kind = F.create_map(*[F.lit(x) for item in _KINDS.items() for x in item])[F.col("strategy")]
    counts = _entities(splits, groups).groupBy("dataset", kind.alias("entity_kind"), "entity", "fold").agg(F.count("*").alias("pairs"))
    totals = splits.where("strategy = 'target_cold'").groupBy("dataset").agg(F.count("*").alias("_all"))
    rank = F.row_number().over(Window.partitionBy("dataset", "entity_kind").orderBy(F.desc("pairs"), "entity"))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k).join(totals, "dataset")
            .select("dataset", "entity_kind", "rank", "entity", "pairs", (F.col("pairs") / F.col("_all")).alias("share"), "fold"))


def cold_split_size_drift(splits: DataFrame, groups: DataFrame) -> DataFrame:
    """How far each cold fold's share of the pairs is from 80, 10 and 10 percent; empty folds included."""
    counts = _entities(splits, groups).groupBy("dataset", "strategy", "fold").agg(F.count_distinct("entity").alias("entities"), F.count("*").alias("pairs"))
    totals = counts.groupBy("dataset", "strategy").agg(F.sum("pairs").alias("_all"))
    every = totals.withColumn("fold", F.explode(F.array(*map(F.lit, FOLDS)))).join(counts, ["dataset", "strategy", "fold"], "left").fillna(0, ["entities", "pairs"])
    wanted = F.create_map(*[F.lit(x) for item in SHARES.items() for x in item])[F.col("fold")]
    return (every.withColumn("share", F.col("pairs") / F.col("_all"))
            .select("dataset", "strategy", "fold", "entities", "pairs", "share", (F.col("share") - wanted).alias("drift")))


def label_cap_share(splits: DataFrame, caps: dict[str, float] | None = None) -> DataFrame:
    """The share of labels that sit on their dataset's cap, by fold."""
    cap = F.create_map(*[F.lit(x) for item in (caps or CAPS).items() for x in item])[F.col("dataset")]
    label = F.when(~F.isnan("affinity_label"), F.col("affinity_label"))
    out = splits.withColumn("cap", cap).groupBy("dataset", "strategy", "fold", "cap").agg(
        F.count("*").alias("pairs"), F.count(label).alias("labelled"), F.count_if(label == F.col("cap")).alias("_capped"))
    out = out.withColumn("capped", F.when(F.col("cap").isNotNull(), F.col("_capped")))
    return out.select("dataset", "strategy", "fold", "cap", "pairs", "labelled", "capped",
                      F.when(F.col("labelled") > 0, F.col("capped") / F.col("labelled")).alias("cap_share"))


def late_arrival_impact(raw: DataFrame, compound_map: DataFrame) -> DataFrame:
    """What rows loaded more than 21 days after measurement change in the standardized pairs.

    A pair counts as lost when only late rows support it, and as changed when
    its median label differs by more than rounding without them.
    """
    late = F.coalesce(F.col("loaded_at") > F.col("measured_on") + F.expr(f"INTERVAL '{24 * LATE_DAYS}' HOUR"), F.lit(False))
    rows = raw.groupBy("dataset").agg(F.count("*").alias("raw_rows"), F.count_if(late).alias("late_rows"))
    label = F.when(~F.isnan("affinity_label"), F.col("affinity_label"))
    every = merged_pairs(raw, compound_map).select(*PAIR_KEY, label.alias("_all"))
    timely = merged_pairs(raw.where(~late), compound_map).select(*PAIR_KEY, label.alias("_timely"), F.lit(True).alias("_kept"))
    close = F.abs(F.col("_all") - F.col("_timely")) <= 1e-9 * F.greatest(F.abs("_all"), F.abs("_timely"))
    same = F.coalesce(close, F.col("_all").isNull() & F.col("_timely").isNull())
    pairs = every.join(timely, PAIR_KEY, "left").groupBy("dataset").agg(
        F.count("*").alias("pairs"), F.count_if(F.col("_kept") & ~same).alias("changed_pairs"), F.count_if(F.col("_kept").isNull()).alias("lost_pairs"))
    return rows.join(pairs, "dataset", "left").fillna(0, ["pairs", "changed_pairs", "lost_pairs"]).select(
        "dataset", "raw_rows", "late_rows", "pairs", "changed_pairs", "lost_pairs")
