"""Mixing sources to target weights.

Each source's documents are put in random order and cut into blocks of about
equal word counts. How many blocks a source gives follows from its target; a
target above the source's size repeats whole passes over it. The block quotas
are then split among the output shards by a tree: each node hands its left half
a multivariate hypergeometric draw from its blocks, so every shard is a random
sample without replacement and the quotas are met exactly. A node's draw depends
only on the seed and the node, so each shard finds its own blocks by walking
from the root, and no task or driver holds the whole assignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairfold.llm.textarrays import NOT_SPACE, slices, words
from pairfold.session import shared_dir

WEIGHTS = (5.0, 2.0, 1.0)
REPEATS = 3
BLOCK_WORDS = 20_000
SHARD_BLOCKS = 64
SEED = 42
_SLOT_ROWS = 5000
_LEAST_SLOTS = 4096
_ONE_BY_ONE = 1000


def share_out(sizes: list[int], weights: list[float], total: float, repeats: float) -> list[float]:
    """``total`` shared by weight, where nobody gets more than ``repeats`` times its size.

    What is above a limit is shared anew among the others until none is above.
    """
    targets, open_ = [0.0] * len(sizes), [k for k, s in enumerate(sizes) if s > 0]
    left = min(total, repeats * sum(sizes))
    while open_:
        weight = sum(weights[k] for k in open_)
        above = [k for k in open_ if left * weights[k] / weight > repeats * sizes[k]]
        if not above:
            for k in open_:
                targets[k] = left * weights[k] / weight
            break
        for k in above:
            targets[k] = float(repeats * sizes[k])
        left -= sum(targets[k] for k in above)
        open_ = [k for k in open_ if k not in set(above)]
    return targets


def shard_blocks(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first block and the number of blocks that ``shard`` gets of each source."""
    total = int(quotas.sum())
    low, high, first, counts = 0, shards, np.zeros(len(quotas), np.int64), quotas.astype(np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        take = total * middle // shards - total * low // shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(counts, take, method="marginals")
        if shard < middle:
            high, counts = middle, left
        else:
            low, first, counts = middle, first + left, counts - left
    return first, counts


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [np.diff(words(part, NOT_SPACE).bounds) for part in slices(batch.column(2))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))], ["key", "source", "size"])


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents that still fit, one after the other, into the room left."""
    rows = rows.sort_values(["start", "key"])
    left, fits = rows["room"].iloc[0], []
    for size in rows["size"]:
        fits.append(size <= left)
        left -= size if fits[-1] else 0
    return rows.loc[fits, ["number", "key", "size"]]


def _fillers(placed: DataFrame, n_slots: int) -> tuple[DataFrame, DataFrame]:
    """The documents after the cut that fill what is left of each source's target.

    In random order, every document is taken that still fits. Each round takes
    whole slots until the room runs out within one, goes through that slot and
    perhaps the next ones document by document, and leaves a smaller room to the next round.
    When nothing fits any more, the smallest document left is taken if it ends nearer to the target.
    The first table has each source's cut and the slots [first, last) of which all
    documents of up to ``room`` words are taken, the second the keys of the others.
    """
    spark = placed.sparkSession
    after = placed.where("size > 0 and rest > 0 and start + size > rest")
    cuts = after.groupBy("number").agg(F.min("start").alias("cut"), (F.max("rest") - F.min("start")).alias("room")).collect()
    runs, single = {r["number"]: [] for r in cuts}, spark.createDataFrame([], "number long, key long, size long")
    left = [(r["number"], 0, r["room"]) for r in cuts if r["room"]]
    in_order = Window.partitionBy("number").orderBy("slot")
    still = {}
    while left:
        still |= {number: room for number, _, room in left}
        rooms = spark.createDataFrame(left, "number long, first long, room long")
        slots = (after.join(_small(rooms, len(left)), "number").where("slot >= first and size <= room").groupBy("number", "first", "room", "slot").agg(F.sum("size").alias("words"), F.count("*").alias("n"))
                 .withColumn("words", F.sum("words").over(in_order)).withColumn("over", F.col("words") > F.col("room")).withColumn("rows", F.sum(F.when(F.col("over"), F.col("n"))).over(in_order)))
        stops = slots.groupBy("number", "first", "room").agg(
            F.min(F.when(F.col("over"), F.col("slot"))).alias("low"), F.max(F.when(F.col("over") & ((F.col("rows") == F.col("n")) | (F.col("rows") <= _ONE_BY_ONE)), F.col("slot"))).alias("high"),
            F.coalesce(F.max(F.when(~F.col("over"), F.col("words"))), F.lit(0)).alias("words")).collect()
        for r in stops:
            runs[r["number"]].append((r["first"], n_slots if r["low"] is None else r["low"], r["room"]))
            still[r["number"]] = r["room"] - r["words"]
        stops = [(r["number"], r["low"], r["high"], r["room"] - r["words"]) for r in stops if r["low"] is not None]
        if not stops:
            break
        parts = _small(spark.createDataFrame(stops, "number long, low long, high long, room long"), len(stops))
        filled = (after.join(parts, "number").where("slot between low and high and size <= room").select("number", "key", "size", "start", "room")
                  .groupBy("number").applyInPandas(_fill, "number long, key long, size long").checkpoint())
        single = single.union(filled)
        used = {r["number"]: r["words"] for r in filled.groupBy("number").agg(F.sum("size").alias("words")).collect()}
        still |= {number: room - used.get(number, 0) for number, _, _, room in stops}
        left = [(number, high + 1, still[number]) for number, _, high, _ in stops if still[number]]
    runs = spark.createDataFrame([(r["number"], r["cut"], runs[r["number"]]) for r in cuts], "number long, cut long, runs array<struct<first:long,last:long,room:long>>")
    runs = _small(runs, len(cuts))
    rooms = [(number, room) for number, room in still.items() if room]
    if rooms:
        open_ = _small(spark.createDataFrame(rooms, "number long, room long"), len(rooms))
        others = after.join(open_, "number").where("size < 2 * room").join(runs, "number").where(~_in_run()).join(single.select("key"), "key", "left_anti")
        single = single.union(others.groupBy("number").agg(F.min(F.struct("size", "start", "key")).alias("least")).select("number", "least.key", "least.size"))
    return runs, single.select("key", F.lit(1).alias("fills"))


def _in_run() -> Column:
    """Whether a document is one of those that ``runs`` takes."""
    return F.exists("runs", lambda r: (F.col("slot") >= r["first"]) & (F.col("slot") < r["last"]) & (F.col("size") <= r["room"]))


def _small(by_source: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(by_source) if rows <= 50_000 else by_source


def _shards(quotas: np.ndarray, shards: int, seed: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.column(0).to_pylist():
            first, counts = shard_blocks(quotas, shards, shard, seed)
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), shard)), pa.array(some), pa.array(first[some]), pa.array(counts[some])], ["shard", "number", "first", "n"])


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
                repeats: int = REPEATS, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> DataFrame:
    """``docs`` with size, source_size, target, taken and places.

    The size of a text is its number of words, runs of non-blank characters.
    Sources in code point order, null last, have the ``weights`` in turn and
    share the words of the whole corpus by them, each up to ``repeats`` times its own
    size. ``taken`` is the number of words the mix takes of a document, repeats
    counted, and ``places`` has the shard and the order within it of each copy.

    Null, empty and blank texts have size 0 and no place in the mix. A null
    source is a source of its own. Rows that are equal in id, source and text
    are taken or left together. Result columns replace columns of the same
    name. The same rows and seed give the same mix. The driver holds one row
    for each source.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    made = ["size", "source_size", "target", "taken", "places"]
    source = F.col(source_col).cast("string")
    key = F.xxhash64(F.col(id_col).isNull(), F.col(id_col), source.isNull(), source, F.col(text_col))
    units = (docs.select(key.alias("key"), source.alias("source"), F.col(text_col).cast("string").alias("text")).mapInArrow(_sizes, "key long, source string, size long")
             .groupBy("key", "source").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
             .withColumn("order", F.xxhash64(F.lit(seed), "key")).checkpoint())

    totals = sorted(units.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect(), key=lambda r: (r.source is None, r.source or ""))
    n_slots = max(_LEAST_SLOTS, *(-(-r["n"] // _SLOT_ROWS) for r in totals), 0)
    units = units.withColumn("slot", F.pmod("order", F.lit(n_slots)))
    sizes = [r["size"] for r in totals]
    targets = share_out(sizes, [weights[k % len(weights)] for k in range(len(totals))], sum(sizes), repeats)
    plan, quotas = [], np.zeros(len(totals), np.int64)
    for k, (r, target) in enumerate(zip(totals, targets, strict=True)):
        passes = int(target // r["size"]) if r["size"] else 0
        rest = round(target - passes * r["size"])
        blocks = -(-r["size"] // block_words)
        quotas[k] = passes * blocks + -(-rest // block_words)
        plan.append((r["source"], k, r["size"], float(target), passes, rest, blocks))
    plan = spark.createDataFrame(plan, "source string, number long, source_size long, target double, passes int, rest long, blocks long")
    plan = _small(plan, len(totals))

    # Words before each document in its source's random order: up to its slot, then inside the slot.
    slots = units.groupBy("source", "slot").agg(F.sum("size").alias("words"))
    slots = slots.select(F.col("source").alias("of"), F.col("slot").alias("at"), (F.sum("words").over(Window.partitionBy("source").orderBy("slot")) - F.col("words")).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("source", "slot").orderBy("order", "key").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (units.withColumn("inside", inside).join(slots, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("at"))).drop("of", "at")
              .withColumn("start", F.col("before") + F.col("inside")).join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .select("key", "number", "order", "slot", "size", "rows", "start", "source_size", "target", "passes", "rest", "blocks").checkpoint())
    runs, single = _fillers(placed, n_slots)
    before_cut = F.col("start") + F.col("size") <= F.col("rest")
    partly = F.when(before_cut | _in_run(), 1).otherwise(F.coalesce("fills", F.lit(0)))
    copies = placed.join(runs, "number", "left").join(single, "key", "left").withColumn("copies", F.when(F.col("size") > 0, F.col("passes") + partly).otherwise(0))

    shards = max(1, -(-int(quotas.sum()) // shard_blocks))
    blocks = (spark.range(shards).mapInArrow(partial(_shards, quotas, shards, seed), "shard long, number long, first long, n long")
              .select("shard", "number", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("block")))
    # Documents from after the cut are spread over the words that they fill.
    within = F.when((F.col("copy") < F.col("passes")) | before_cut, F.col("start")).otherwise(F.col("cut") + F.pmod(F.xxhash64("order"), F.col("rest") - F.col("cut")))
    places = (copies.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
              .withColumn("block", F.col("copy") * F.col("blocks") + F.floor(within / block_words)).join(blocks, ["number", "block"])
              .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("shard", F.xxhash64("order", "copy").alias("order")))).alias("places")))
    mixed = copies.select("key", (F.col("size") / F.col("rows")).cast("long").alias("size"), "source_size", "target").join(places, "key", "left")
    kept = [c for c in docs.columns if c not in made]
    rows = docs.select(F.struct(*kept).alias("row"), key.alias("key")).join(mixed, "key")
    return rows.select(*[F.col("row").getField(c).alias(c) for c in kept], "size", "source_size", "target",
                       (F.col("size") * F.coalesce(F.size("places"), F.lit(0))).cast("long").alias("taken"), F.coalesce("places", F.array().cast("array<struct<shard:bigint,order:bigint>>")).alias("places"))


def mixed_corpus(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row for each copy of a document, dealt out by shard and shuffled inside it."""
    mixed = mix_sources(docs, **options)
    kept = [c for c in mixed.columns if c != "places"]
    rows = mixed.select(*kept, F.explode("places").alias("place")).select(*kept, F.col("place.shard").alias("shard"), F.col("place.order").alias("shard_order"))
    return rows.repartition("shard").sortWithinPartitions("shard", "shard_order")
