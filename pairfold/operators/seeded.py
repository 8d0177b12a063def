"""Seeded, content-based ordering with exact fold sizes, without a global window.

A key's position in the seeded order is its 64-bit hash of (seed, key columns),
ties broken by the key columns. The hash space is cut into ``2**bits``
order-preserving buckets. Counting keys per bucket and taking a running sum
over the (bounded) bucket table gives every bucket's first rank. A bucket that
lies wholly inside one fold gives its fold to all its keys with no further
work; only keys in the few buckets that straddle a cut point are ranked, with
a window over those buckets alone. Rows pick up their fold where they are, by a
broadcast join with the bucket table and one with the ranked keys (those of two
buckets at most), so no row is shuffled.

Fold sizes for ``n`` keys: train = floor(0.8 n), val = floor((n - train) / 2),
test = the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = ["train", "val", "test"]
DEFAULT_SEED = 42
DEFAULT_BITS = 16


def seeded_hash(seed: int, cols) -> Column:
    """64-bit hash of the seed and the key columns: the seeded order."""
    return F.xxhash64(F.lit(f"seed:{seed}"), *[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_bucket(h: Column, bits: int) -> Column:
    """Order-preserving bucket id in [0, 2**bits) of a signed 64-bit hash."""
    return F.shiftright(h, 64 - bits) + F.lit(1 << (bits - 1))


def fold_sizes_expr(n: Column, single_to_train: bool, fail_on_single: bool):
    """(train end, val end) ranks for n keys."""
    n_train = F.floor(n * 4 / 5).cast("long")
    if single_to_train:
        n_train = F.when(n == 1, F.lit(1).cast("long")).otherwise(n_train)
    n_val = F.floor((n - n_train) / 2).cast("long")
    t1 = n_train
    if fail_on_single:
        t1 = F.when(n == 1, F.raise_error(F.lit(
            "cannot split a single pair: the train fold would be empty")).cast("long")).otherwise(t1)
    return t1, n_train + n_val


def fold_of_rank(r: Column, t1: Column, t2: Column) -> Column:
    return F.when(r <= t1, "train").when(r <= t2, "val").otherwise("test")


@dataclass
class FoldPlan:
    """Bucket table plus the ranked keys of straddling buckets."""
    part_cols: list[str]
    key_cols: list[str]
    seed: int
    bits: int
    buckets: DataFrame   # part_cols, _b, _start, _cnt, _t1, _t2, _bfold (null when straddling)
    straddling: DataFrame  # part_cols, key_cols, fold


def plan_folds(keys: DataFrame, part_cols: list[str], key_cols: list[str],
               seed: int = DEFAULT_SEED, bits: int = DEFAULT_BITS,
               single_to_train: bool = False, fail_on_single: bool = False) -> FoldPlan:
    """Plan exact 80/10/10 folds of the distinct ``key_cols`` within ``part_cols``.

    ``keys`` must hold each key once per partition value.
    """
    keyed = keys.select(*part_cols, *key_cols,
                        seeded_hash(seed, key_cols).alias("_h")).withColumn("_b", hash_bucket(F.col("_h"), bits))
    counts = keyed.groupBy(*part_cols, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*part_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*part_cols)
    n = F.sum("_cnt").over(whole)
    counts = (counts.withColumn("_start", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).cast("long"))
              .withColumn("_n", n))
    t1, t2 = fold_sizes_expr(F.col("_n"), single_to_train, fail_on_single)
    counts = counts.withColumn("_t1", t1).withColumn("_t2", t2)
    end = F.col("_start") + F.col("_cnt")
    counts = counts.withColumn(
        "_bfold",
        F.when(end <= F.col("_t1"), "train")
         .when((F.col("_start") >= F.col("_t1")) & (end <= F.col("_t2")), "val")
         .when(F.col("_start") >= F.col("_t2"), "test"))
    buckets = counts.select(*part_cols, "_b", "_start", "_cnt", "_t1", "_t2", "_bfold")
    mixed = buckets.where(F.col("_bfold").isNull())
    in_mixed = keyed.join(F.broadcast(mixed), [*part_cols, "_b"])
    w = Window.partitionBy(*part_cols, "_b").orderBy("_h", *key_cols)
    ranked = in_mixed.withColumn("_r", F.row_number().over(w) + F.col("_start"))
    straddling = ranked.select(*part_cols, *key_cols,
                               fold_of_rank(F.col("_r"), F.col("_t1"), F.col("_t2")).alias("fold"))
    return FoldPlan(part_cols, key_cols, seed, bits, buckets, straddling)


def apply_folds(rows: DataFrame, plan: FoldPlan, key_exprs: dict[str, Column] | None = None, how: str = "inner") -> DataFrame:
    """Give every row the fold of its key under ``plan``; ``how="left"`` keeps rows whose key has none.

    ``key_exprs`` maps key column names of the plan to expressions over
    ``rows`` when the rows name the key differently.
    """
    key_exprs = key_exprs or {}
    kcols = [key_exprs.get(k, F.col(k)) for k in plan.key_cols]
    tmp = [f"_k{i}" for i in range(len(kcols))]
    r = rows.select("*", *[c.alias(t) for c, t in zip(kcols, tmp)])
    r = r.withColumn("_b", hash_bucket(seeded_hash(plan.seed, tmp), plan.bits))
    r = r.join(F.broadcast(plan.buckets.select(*plan.part_cols, "_b", "_bfold")), [*plan.part_cols, "_b"], how)
    strad = plan.straddling.select(*plan.part_cols, *[F.col(k).alias(t) for k, t in zip(plan.key_cols, tmp)],
                                   F.col("fold").alias("_sfold"))
    r = r.join(F.broadcast(strad), [*plan.part_cols, *tmp], "left").withColumn("fold", F.coalesce("_bfold", "_sfold"))
    return r.select(*rows.columns, "fold")


def seeded_top_k(df: DataFrame, part_cols: list[str], key_cols: list[str], k: int,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(k, group size) rows per group, chosen by the seeded key order.

    ``row_number() <= k`` is planned with a per-partition group limit before the
    shuffle, so each task ships at most ``k`` rows per group.
    """
    w = Window.partitionBy(*part_cols).orderBy(seeded_hash(seed, key_cols), *key_cols)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")
