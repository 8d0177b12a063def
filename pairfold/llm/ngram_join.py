"""Near-duplicate documents: a similarity join on sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. A document of n shingles shares at least T = ceil(threshold * n) of
them with any document it links to, so the join is a T-occurrence search over
inverted lists:

1. Shingle hashes are dealt out by value and turned into inverted lists. Lists
   of one document are dropped at once; a document that is left in fewer than
   T lists has no partner and is done. In ordinary text that is nearly all.
2. A remaining document can be missing from at most T - 1 of its longest lists.
   It is looked up in the others, and all documents of such a list meet in the
   cell of the list's smallest document. Documents that share many lists meet
   once or a few times, not once for each list.
3. In each cell, DivideSkip finds the partners: the short lists are merged into
   counts, and only documents that reach the overlap still possible are probed
   for in the long lists by binary search. Documents that are already
   connected are not compared again.

Equal sets count as one node throughout, so copies are never paired up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairfold.llm.textarrays import NOT_SPACE, mix, runs, slices, word_hashes, words
from pairfold.operators.components import component_roots
from pairfold.session import shared_dir

WIDTH = 5
PERCENT = 75
CELL_SHINGLES = 2_000_000
"""Shingles of one cell that a single task holds; larger cells are split into blocks."""
PIVOTS = 64
"""Documents of a split cell that every block gets, so that its blocks connect."""
_FLUSH = 1_000_000

_POSTINGS = "bucket int, hashes array<long>, sets array<long>, sizes array<int>, counts array<int>"
_SHARED = "part int, hashes array<long>, lengths array<int>, sets array<long>, sizes array<int>, counts array<int>"
_PARTNERED = "set_id long, size int, shingles array<long>, scanned array<long>"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's position and its sorted distinct shingle hashes.

    A text of fewer words than ``width`` has its whole word sequence as its
    only shingle; one without words, or null, has none.
    """
    for part in slices(texts):
        found = words(part, NOT_SPACE)
        single = word_hashes(part, found)
        joined = runs(single, width)
        for k in range(len(part)):
            a, e = int(found.bounds[k]), int(found.bounds[k + 1])
            yield part.first + k, np.unique(joined[a:e - width + 1]) if e - a >= width else runs(single[a:e], e - a)[:1] if e > a else joined[:0]


def set_hash(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values))


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([x.flatten().to_numpy(zero_copy_only=False) for x in column.chunks] or [np.zeros(0, np.int64)])


def _describe(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        for k, shingles in shingle_sets(batch.column(1), width):
            sizes[k], ids[k] = len(shingles), set_hash(shingles) if len(shingles) else 0
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(ids, mask=sizes == 0)], ["doc_id", "n_shingles", "set_id"])


def _deal(columns: dict[str, np.ndarray], owners: np.ndarray, ids: np.ndarray, sizes: np.ndarray, parts: np.ndarray, key: str) -> pa.RecordBatch:
    """One row for each part: its values, and the owners they belong to with how many each has.

    Values are sorted by part, and by owner within a part.
    """
    new = np.flatnonzero(np.r_[True, (parts[1:] != parts[:-1]) | (owners[1:] != owners[:-1])])
    of = parts[new]
    first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
    each = np.diff(np.r_[first, len(new)])
    values = np.diff(np.r_[new[first], len(parts)])
    arrays = [pa.array(of[first].astype(np.int32)), *(_lists(v, values) for v in columns.values()), _lists(ids[owners[new]], each), _lists(sizes[owners[new]].astype(np.int32), each),
              _lists(np.diff(np.r_[new, len(parts)]).astype(np.int32), each)]
    return pa.RecordBatch.from_arrays(arrays, [key, *columns, "sets", "sizes", "counts"])


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _post(width: int, buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle hashes by bucket; a set that a task meets again is not sent again."""
    seen: set[int] = set()
    held: list[np.ndarray] = []
    ids: list[int] = []

    def flush() -> pa.RecordBatch:
        sizes = np.array([len(x) for x in held])
        hashes, owners = np.concatenate(held), np.repeat(np.arange(len(held)), sizes)
        parts = _bucket(hashes, buckets)
        order = np.argsort(parts, kind="stable")
        out = _deal({"hashes": hashes[order].view(np.int64)}, owners[order], np.array(ids), sizes, parts[order], "bucket")
        held.clear(), ids.clear()
        return out

    n = 0
    for batch in batches:
        for _, shingles in shingle_sets(batch.column(0), width):
            if len(shingles) and (key := set_hash(shingles)) not in seen:
                seen.add(key), held.append(shingles), ids.append(key)
                n += len(shingles)
                if n >= _FLUSH:
                    yield flush()
                    n = 0
    if held:
        yield flush()


def _shared(parts: int, table: pa.Table) -> pa.Table:
    """Of one bucket's inverted lists, those of two or more sets, dealt out by set."""
    hashes, counts = _numbers(table["hashes"]), _numbers(table["counts"])
    owners = np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    same = hashes[1:] == hashes[:-1]
    several = np.r_[same, False] | np.r_[False, same]
    hashes, owners = hashes[several], owners[several]
    ids, sizes = _numbers(table["sets"]), _numbers(table["sizes"])
    order = np.lexsort((ids[owners], hashes))
    hashes, owners = hashes[order], owners[order]
    once = np.r_[True, (hashes[1:] != hashes[:-1]) | (ids[owners[1:]] != ids[owners[:-1]])][:len(hashes)]
    hashes, owners = hashes[once], owners[once]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
    each = np.diff(np.r_[first, len(hashes)])
    lengths = np.repeat(each, each)
    hashes, owners, lengths = hashes[lengths > 1], owners[lengths > 1], lengths[lengths > 1]
    if not len(hashes):
        return pa.table({f: pa.array([], t) for f, t in (("part", pa.int32()), ("hashes", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("sets", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())))})
    to = _bucket(mix(ids[owners].view(np.uint64)), parts)
    order = np.lexsort((ids[owners], to))
    hashes, lengths, owners = hashes[order], lengths[order].astype(np.int32), owners[order]
    # The same set may have come from several tasks: number its rows alike.
    distinct, at, inverse = np.unique(ids[owners], return_index=True, return_inverse=True)
    return pa.Table.from_batches([_deal({"hashes": hashes, "lengths": lengths}, inverse, distinct, sizes[owners][at], to[order], "part")])


def _partnered(percent: int, table: pa.Table) -> pa.Table:
    """Sets in enough shared lists to have a partner, with the lists where one must show up."""
    hashes, lengths, counts = _numbers(table["hashes"]), _numbers(table["lengths"]), _numbers(table["counts"])
    ids, sizes = np.repeat(_numbers(table["sets"]), counts), np.repeat(_numbers(table["sizes"]), counts)
    order = np.lexsort((hashes, lengths, ids))
    hashes, ids, sizes = hashes[order], ids[order], sizes[order].astype(np.int64)
    first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]][:len(ids)])
    shared = np.diff(np.r_[first, len(ids)])
    needed = -(-percent * sizes[first] // 100)
    kept = shared >= needed
    inside = np.repeat(kept, shared)
    scanned = np.arange(len(ids)) - np.repeat(first, shared) <= np.repeat(shared - needed, shared)
    return pa.table({"set_id": ids[first][kept], "size": sizes[first][kept].astype(np.int32), "shingles": _lists(hashes[inside], shared[kept]),
                     "scanned": _lists(hashes[inside & scanned], (shared - needed + 1)[kept])})


class _Cell:
    """Documents that may link, their inverted lists, and what is connected so far."""

    def __init__(self, sizes: np.ndarray, shingles: np.ndarray, counts: np.ndarray, percent: int):
        self.sizes, self.percent, self.n = sizes, percent, len(sizes)
        members = np.repeat(np.arange(self.n), counts)
        _, lists, lengths = np.unique(shingles, return_inverse=True, return_counts=True)
        order = np.lexsort((members, lists))
        self.members = members[order]
        self.keys = lists[order] * self.n + self.members
        self.lengths, self.begins = lengths, np.append(0, np.cumsum(lengths))
        self.lists, self.bounds = lists, np.append(0, np.cumsum(counts))
        self.root = np.arange(self.n)

    def connect(self, a: int, b: int) -> None:
        low, high = sorted((self.root[a], self.root[b]))
        self.root[self.root == high] = low

    def search(self, q: int) -> None:
        """Connect ``q`` with every document that links to it and isn't connected yet."""
        own = self.lists[self.bounds[q]:self.bounds[q + 1]]
        own = own[self.lengths[own] > 1]
        needed = -(-self.percent * int(self.sizes[q]) // 100)
        if len(own) < needed or (self.root == self.root[q]).all():
            return
        own = own[np.argsort(self.lengths[own], kind="stable")]
        # The paper's balance between merging and probing: more long lists when they are longer.
        aside = min(needed - 1, int(needed / (0.01 * np.log2(self.lengths[own[-1]]) + 1)))
        short, long = own[:len(own) - aside], own[len(own) - aside:]
        merged = np.concatenate([self.members[self.begins[x]:self.begins[x + 1]] for x in short])
        counts = np.bincount(merged, minlength=self.n)
        least = np.maximum(needed, -(-self.percent * (self.sizes + self.sizes[q]) // (100 + self.percent)))
        found = np.flatnonzero((counts + aside >= least) & (self.root != self.root[q]))
        found = found[np.argsort(-counts[found], kind="stable")]
        while len(found):
            probed, found = found[:32], found[32:]
            wanted = long[None, :] * self.n + probed[:, None]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            overlap = counts[probed] + (self.keys[at] == wanted).sum(axis=1)
            for other in probed[overlap >= least[probed]]:
                self.connect(q, other)
            found = found[self.root[found] != self.root[q]]


def _link(percent: int, table: pa.Table) -> pa.Table:
    """The links of one cell, as an edge from each document to the first one it is connected with."""
    ids, known = table["set_id"].to_numpy(), table["known"].to_numpy()
    order = np.argsort(ids)
    table, ids, known = table.take(pa.array(order)), ids[order], known[order]
    counts = np.concatenate([np.diff(x.offsets.to_numpy()) for x in table["shingles"].chunks])
    cell = _Cell(table["size"].to_numpy().astype(np.int64), _numbers(table["shingles"]), counts, percent)
    _, first, inverse = np.unique(known, return_index=True, return_inverse=True)
    cell.root = first[inverse]
    for q in range(cell.n):
        cell.search(q)
    linked = cell.root != np.arange(cell.n)
    return pa.table({"a": ids[linked], "b": ids[cell.root[linked]]})


def _search(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    return (cells.join(sets.select("set_id", "size", "shingles"), "set_id").select("leader", "row", "block", "set_id", "known", "size", "shingles")
            .groupBy("leader", "row", "block").applyInArrow(lambda t: _link(percent, t), "a long, b long"))


def _links(sets: DataFrame, percent: int, cell_shingles: int) -> DataFrame:
    """Edges between sets that leave every two linked sets connected."""
    scanned = sets.select("set_id", F.size("shingles").alias("weight"), F.explode("scanned").alias("shingle"))
    leaders = scanned.groupBy("shingle").agg(F.min("set_id").alias("leader"), F.count("*").alias("n")).where("n > 1").select("shingle", "leader")
    members = scanned.join(leaders, "shingle").select("leader", "set_id", "weight").distinct().checkpoint()
    cells = members.groupBy("leader").agg(F.ceil(F.sum("weight") / cell_shingles).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    members = members.join(cells, "leader").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    pivot = (F.col("blocks") > 1) & ((F.col("set_id") == F.col("leader")) | (F.pmod(F.xxhash64("set_id", F.lit(1)), F.ceil(F.col("n") / PIVOTS)) == 0))
    first = members.withColumn("block", F.explode(F.when(pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))))
    edges = _search(first.select("leader", F.lit(0).alias("row"), "block", "set_id", F.col("set_id").alias("known")), sets, percent).checkpoint()
    large = members.where("blocks > 1")
    if large.isEmpty():
        return edges
    # What a split cell's blocks left apart is compared with all of the cell; its largest component needs no search among itself.
    large = large.join(component_roots(edges).withColumnRenamed("a", "set_id"), "set_id", "left").withColumn("known", F.coalesce("root", "set_id")).checkpoint()
    main = large.groupBy("leader", "known").count().groupBy("leader").agg(F.max_by("known", F.struct("count", "known")).alias("main"))
    large = large.join(main, "leader")
    rest = large.where("known <> main")
    rows = rest.groupBy("leader").agg(F.ceil(F.sum("weight") / cell_shingles).cast("int").alias("rows"))
    row = F.pmod(F.xxhash64("set_id", F.lit(2)), "rows").cast("int")
    grid = large.join(rows, "leader").withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))).select("leader", "row", "block", "set_id", "known")
    across = rest.join(rows, "leader").withColumn("row", row).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select("leader", "row", "block", "set_id", "known")
    return edges.union(_search(grid.union(across).distinct(), sets, percent).checkpoint())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, percent: int = PERCENT,
                    cell_shingles: int = CELL_SHINGLES) -> DataFrame:
    """doc_id, n_shingles, component_id: the near-duplicate group of every document.

    Words are runs of non-blank characters, A-Z lower-cased. Documents link when
    100 * |A and B| >= ``percent`` * |A or B| over their sets of ``width``-word
    shingles, and ``component_id`` is the smallest id reachable by links.

    One row is returned for each input row, repeated rows included. A null,
    empty or blank text has no shingles and links with nothing, so its
    component is its own id. A null id stays null and never names a group of
    other documents. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    described = docs.mapInArrow(partial(_describe, width), "doc_id long, n_shingles long, set_id long").checkpoint()
    sets = (docs.select("text").mapInArrow(partial(_post, width, buckets), _POSTINGS)
            .groupBy("bucket").applyInArrow(lambda t: _shared(buckets, t), _SHARED)
            .groupBy("part").applyInArrow(lambda t: _partnered(percent, t), _PARTNERED).checkpoint())
    roots = component_roots(_links(sets, percent, cell_shingles)).withColumnRenamed("a", "set_id")
    smallest = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("low"))
    smallest = smallest.join(roots, "set_id", "left").select("set_id", "low", F.coalesce("root", "set_id").alias("root"))
    groups = smallest.join(smallest.groupBy("root").agg(F.min("low").alias("component_id")), "root").select("set_id", "component_id")
    return described.join(groups, "set_id", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
