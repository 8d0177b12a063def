"""Exact search for the largest inner products.

Vectors are processed by descending length. By Cauchy-Schwarz, a vector shorter
than a query's k-th best score divided by the query's length can't enter its
result, and neither can any after it. For the others, a rotation puts most of
the length into the first few coordinates: their partial sum, plus the product of
the lengths of what remains, bounds the score, and only vectors whose bound
reaches the k-th best score get an exact one.

The longest vectors of the whole table are scored first. They give every task a
k-th best score to prune with from its first row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairfold.session import run_dir

K = 20
SCALE = 64
LONGEST = 1024
"""Longest vectors that are scored first and that the rotation is fitted on."""
QUERY_BLOCK = 8192
"""Queries that tasks and driver hold at a time."""
_CHUNK = 512
_RESULT = "query_id long, vec_id long, score long"


def _vectors(batch: pa.RecordBatch, scale: int, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and floor(scale * x) of the usable vectors, padded with zeros to one width."""
    ids, lists = batch.column(0), batch.column(1)
    sizes = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, np.int64)
    sizes = np.where(lists.is_null().to_numpy(zero_copy_only=False), 0, sizes)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(float)  # null becomes NaN
    width = width or int(sizes.max(initial=1))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    inside = places < width
    out[rows[inside], places[inside]] = np.floor(scale * flat[inside])
    usable = ~lists.is_null().to_numpy(zero_copy_only=False) & ~ids.is_null().to_numpy(zero_copy_only=False)
    usable[rows[~np.isfinite(flat)]] = False
    return ids.to_numpy(zero_copy_only=False)[usable].astype(np.int64), out[usable]


class _Queries:
    """A block of queries, the best scores found so far, and what prunes."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, rotation: np.ndarray, head: int, k: int):
        self.ids, self.values, self.k, self.head, self.rotation = ids, values, k, head, rotation
        self.lengths = np.linalg.norm(values, axis=1)
        self.least = np.full(len(ids), -np.inf)
        self.rotated, self.rest = self._rotate(values)
        self.found = [np.zeros(0, np.int64)] * 3

    def _rotate(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rotated = values @ self.rotation
        return rotated[:, :self.head], np.linalg.norm(rotated[:, self.head:], axis=1)

    def scan(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Bring the results up to date with more vectors."""
        lengths = np.linalg.norm(values, axis=1)
        order = np.argsort(-lengths, kind="stable")
        exact = lengths.max(initial=0) * self.lengths.max(initial=0) < 2.0**52
        for at in range(0, len(order), _CHUNK):
            rows = order[at:at + _CHUNK]
            slack = 1e-6 * (1 + self.lengths * lengths[rows[0]])
            live = np.flatnonzero(self.lengths * lengths[rows[0]] + slack >= self.least)
            if not len(live):
                break
            head, rest = self._rotate(values[rows])
            bound = self.rotated[live] @ head.T + self.rest[live][:, None] * rest
            query, other = np.nonzero((bound + slack[live][:, None] >= self.least[live][:, None]) & (self.ids[live][:, None] != ids[rows]))
            if exact and len(query) > bound.size // 8:
                scores = (self.values[live] @ values[rows].T)[query, other].astype(np.int64)
            else:
                scores = np.concatenate([np.zeros(0, np.int64), *(np.einsum("ij,ij->i", self.values[live[q]].astype(np.int64), values[rows[o]].astype(np.int64))
                                                                   for q, o in zip(np.array_split(query, 1 + len(query) // 100_000), np.array_split(other, 1 + len(query) // 100_000), strict=True))])
            good = scores >= self.least[live[query]]
            self._keep(live[query[good]], ids[rows[other[good]]], scores[good])

    def _keep(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = (np.concatenate(x) for x in zip(self.found, (query, ids, scores), strict=True))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.least[query[last]] = np.maximum(self.least[query[last]], scores[last])
        self.found = [x[rank < self.k] for x in (query, ids, scores)]


def largest_inner_products(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = K, scale: int = SCALE,
                           query_block: int = QUERY_BLOCK) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` best other vectors of each query.

    Components become floor(``scale`` * x), so scores are whole numbers and exact.
    Equal scores go to the smaller id. Queries are searched for in blocks; each
    block's result is written before the next begins.

    Rows with a null id, a null vector, or a null or non-finite component take no
    part. A vector shorter than others counts as padded with zeros. A repeated
    row is a candidate each time it occurs; of queries with the same id the
    smallest vector is searched for. Other columns aren't read.
    """
    spark = vectors.sparkSession
    pick = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    table, wanted = pick(vectors), pick(queries).where("id is not null").groupBy("id").agg(F.min("vector").alias("vector"))

    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = _vectors(batch, scale)
            lengths = np.linalg.norm(values, axis=1)
            top = np.argsort(-lengths, kind="stable")[:LONGEST]
            yield pa.RecordBatch.from_arrays([pa.array(ids[top]), pa.array(lengths[top]), pa.array(list(values[top]), pa.list_(pa.float64()))], ["id", "length", "vector"])

    top = table.mapInArrow(longest, "id long, length double, vector array<double>").orderBy(F.desc("length"), "id", "vector").limit(LONGEST).collect()
    width = max(table.agg(F.max(F.size("vector"))).first()[0] or 1, 1)
    first = np.zeros((len(top), width))
    for row, r in zip(first, top, strict=True):
        row[:len(r["vector"])] = r["vector"]
    energy, rotation = np.linalg.eigh(first.T @ first)
    rotation, energy = rotation[:, ::-1], np.cumsum(energy[::-1])
    head = int(np.searchsorted(energy, 0.8 * energy[-1])) + 1

    folder = run_dir(spark, "inner_products")
    held = wanted.repartitionByRange(max(1, -(-wanted.count() // query_block)), "id").sortWithinPartitions("id").toLocalIterator()
    more = True
    while more:
        block = list(islice(held, query_block))
        more = len(block) == query_block
        ids, values = _vectors(pa.RecordBatch.from_arrays([pa.array([r["id"] for r in block], pa.int64()), pa.array([r["vector"] for r in block], pa.list_(pa.float64()))], ["id", "vector"]), scale, width)
        start = _Queries(ids, values, rotation, head, k)
        start.scan(np.array([r["id"] for r in top], np.int64), first)
        shared = spark.sparkContext.broadcast((ids, values, start.least))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, values, least = shared.value
            block = _Queries(ids, values, rotation, head, k)
            block.least = least.copy()
            for batch in batches:
                block.scan(*_vectors(batch, scale, width))
            query, other, scores = block.found
            yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(other), pa.array(scores)], ["query_id", "vec_id", "score"])

        best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        table.mapInArrow(search, _RESULT).withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(folder)
        shared.unpersist()
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(folder)

