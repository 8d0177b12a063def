"""Benchmark passages inside training documents.

Every batch of documents is a shard with its own FM-index, and all benchmark
phrases are searched for in it at once. A phrase is a run of 13 words of one
item, or a whole shorter item. Only text that could hold a phrase is indexed:
words that no phrase has, and neighbours that never stand together in a
phrase, end a stretch, and stretches shorter than the shortest phrase are left
out. This loses no occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairfold.llm.fm_index import FMIndex
from pairfold.llm.textarrays import ALNUM, mix, slices, word_hashes, words
from pairfold.session import run_dir

WINDOW = 13
SHARE = 20
"""A document is contaminated when one word in so many, or more, is hit."""
PART_BYTES = 8 << 20
"""Bytes of benchmark texts that driver and tasks hold at a time; a larger benchmark is searched for in parts."""

_FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<first: int, after: int, word: int, words: int>>"
_SPANS = pa.list_(pa.struct([(c, pa.int32()) for c in ("first", "after", "word", "words")]))


@dataclass
class Phrases:
    """All distinct phrases of a benchmark, as numbers of its sorted word hashes from 1."""

    vocabulary: np.ndarray
    pairs: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    items: list[str]
    of_phrase: np.ndarray
    """(phrase, item) rows, sorted by phrase."""

    @classmethod
    def build(cls, items: list[str], texts: list[str], window: int) -> Phrases:
        singles = []
        for part in slices(pa.array(texts, pa.string())):
            found = words(part, ALNUM)
            singles += np.split(word_hashes(part, found), found.bounds[1:-1])
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *singles]))
        rows, owners, pairs = [np.zeros((0, window), np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k, single in enumerate(singles):
            numbers = np.searchsorted(vocabulary, single) + 1
            if len(numbers) >= window:
                rows.append(np.lib.stride_tricks.sliding_window_view(numbers, window))
            elif len(numbers):
                rows.append(np.pad(numbers, (window - len(numbers), 0))[None, :])
            else:
                continue
            owners.append(np.full(len(rows[-1]), k))
            pairs.append(numbers[:-1] * (len(vocabulary) + 1) + numbers[1:])
        symbols = np.concatenate(rows)
        hashes = sum(mix(column.astype(np.uint64) + np.uint64(k << 40)) for k, column in enumerate(symbols.T))
        _, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        symbols = symbols[first]
        of_phrase = np.unique(inverse * max(1, len(items)) + np.concatenate(owners))
        return cls(vocabulary, np.unique(np.concatenate(pairs)), symbols.astype(np.int32), (symbols > 0).sum(axis=1), items, np.stack(np.divmod(of_phrase, max(1, len(items))), axis=1))


def _member(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Place of each value in the sorted table from 1, and 0 where it is absent."""
    if not len(table):
        return np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at + 1, 0)


@dataclass
class _Stretch:
    """The words of a slice that may belong to a phrase."""

    symbols: np.ndarray
    docs: np.ndarray
    first: np.ndarray
    after: np.ndarray
    word: np.ndarray
    """Number of the word in its document."""


def _stretches(part, found, phrases: Phrases, shortest: int) -> _Stretch:
    numbers = _member(word_hashes(part, found), phrases.vocabulary)
    joined = np.zeros(max(0, len(numbers) - 1), bool)
    both = np.flatnonzero((numbers[1:] > 0) & (numbers[:-1] > 0))
    joined[both] = _member(numbers[both] * (len(phrases.vocabulary) + 1) + numbers[both + 1], phrases.pairs) > 0
    inner = found.bounds[1:-1]
    joined[inner[(inner > 0) & (inner < len(numbers))] - 1] = False
    begins = np.flatnonzero(np.append(True, ~joined)[:len(numbers)])
    sizes = np.diff(np.append(begins, len(numbers)))
    kept = np.repeat((sizes >= shortest), sizes) & (numbers > 0)
    at = np.flatnonzero(kept)
    # A 0 before each stretch keeps phrases from crossing into the next one.
    new = np.flatnonzero(np.isin(at, begins, assume_unique=True))
    docs = np.searchsorted(found.bounds, at, "right") - 1 + part.first
    chars = np.append(0, np.cumsum((part.data & 0xC0) != 0x80))
    base = chars[part.offsets][docs - part.first]
    columns = (numbers[at], docs, chars[found.starts[at]] - base, chars[found.ends[at]] - base, at - found.bounds[docs - part.first])
    return _Stretch(*(np.insert(x, new, 0) for x in columns))


def _search(phrases: Phrases, batch: pa.RecordBatch) -> list[pa.Array]:
    n = batch.num_rows
    n_words, n_hit = np.zeros(n, np.int64), np.zeros(n, np.int64)
    items: list[list[str]] = [[] for _ in range(n)]
    spans: list[list[dict]] = [[] for _ in range(n)]
    parts, shortest = [], int(phrases.lengths.min(initial=1 << 30))
    for part in slices(batch.column(1)):
        found = words(part, ALNUM)
        n_words[part.first:part.first + len(part)] = np.diff(found.bounds)
        parts.append(_stretches(part, found, phrases, shortest))
    text = np.concatenate([p.symbols for p in parts]) if parts else np.zeros(0, np.int64)
    if len(text):
        docs, first, after, word = (np.concatenate([getattr(p, c) for p in parts]) for c in ("docs", "first", "after", "word"))
        index = FMIndex(text)
        low, high = index.search(phrases.symbols, phrases.lengths)
        counts = np.maximum(high - low, 0)
        of = np.repeat(np.arange(len(counts)), counts)
        at = index.locate(np.repeat(low, counts) + np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts))
        cover = np.zeros(len(text) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + phrases.lengths[of], -1)
        hit = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
        n_hit += np.bincount(docs[hit], minlength=n)
        begins = np.flatnonzero(np.append(True, (np.diff(word[hit]) != 1) | (np.diff(docs[hit]) != 0))[:len(hit)])
        lengths = np.diff(np.append(begins, len(hit)))
        rows = (docs[hit[begins]], first[hit[begins]], after[hit[begins + lengths - 1]], word[hit[begins]], lengths)
        for d, *span in zip(*(x.tolist() for x in rows), strict=True):
            spans[d].append(dict(zip(("first", "after", "word", "words"), span, strict=True)))
        seen = np.unique(np.stack([docs[at], of], axis=1), axis=0)
        begin = np.searchsorted(phrases.of_phrase[:, 0], np.arange(len(counts) + 1))
        each = (begin[1:] - begin[:-1])[seen[:, 1]]
        rows = np.repeat(begin[seen[:, 1]], each) + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        for d, k in np.unique(np.stack([np.repeat(seen[:, 0], each), phrases.of_phrase[rows, 1]], axis=1), axis=0).tolist():
            items[d].append(phrases.items[k])
    return [pa.array(n_words), pa.array(n_hit), pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
            pa.array(spans, _SPANS)]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What all parts of a benchmark found in each document, with spans that touch as one."""
    for batch in batches:
        rows = []
        for found in batch.column(1).to_pylist():
            spans = []
            for span in sorted((s for part in found for s in part["spans"]), key=lambda s: s["word"]):
                if spans and span["word"] <= spans[-1]["word"] + spans[-1]["words"]:
                    last = spans[-1]
                    last["words"] = max(last["words"], span["word"] + span["words"] - last["word"])
                    last["after"] = max(last["after"], span["after"])
                else:
                    spans.append(span)
            rows.append((sum(s["words"] for s in spans), sorted({i for part in found for i in part["items"]}), spans))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.string())), pa.array([r[2] for r in rows], _SPANS)], ["number", "n_hit", "items", "spans"])


def _parts(wanted: DataFrame, part_bytes: int) -> Iterator[list[Row]]:
    """The items in order, as many at a time as ``part_bytes`` hold, or a single larger one."""
    part, size = [], 0
    for row in wanted.orderBy("item", "text").toLocalIterator():
        if part and size + len(row.text) > part_bytes:
            yield part
            part, size = [], 0
        part.append(row)
        size += len(row.text)
    yield part


def _find(packed: DataFrame, items: list[Row], window: int) -> DataFrame:
    """The first column of ``packed`` with what some benchmark items have in common with the text in the second."""
    phrases = packed.sparkSession.sparkContext.broadcast(Phrases.build([r.item for r in items], [r.text for r in items], window))
    columns = [packed.columns[0], "n_words", "n_hit", "items", "spans"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *_search(phrases.value, batch)], columns)

    return packed.mapInArrow(search, StructType([packed.schema[0], *StructType.fromDDL(_FOUND)]))


def _find_in_parts(packed: DataFrame, parts: Iterable[list[Row]], window: int) -> DataFrame:
    """Like _find, with one pass over the texts for each part, whose finds are written before the next one begins."""
    spark = packed.sparkSession
    folder = run_dir(spark, "passages")
    packed.withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    numbered = spark.read.parquet(f"{folder}/texts")
    for k, items in enumerate(parts):
        found = _find(numbered.select("number", "text"), items, window)
        (found if k == 0 else found.where("n_hit > 0")).write.parquet(f"{folder}/found/part={k}")
    found = spark.read.parquet(f"{folder}/found")
    together = found.where("n_hit > 0").groupBy("number").agg(F.collect_list(F.struct("items", "spans")).alias("found"))
    together = together.mapInArrow(_joined, "number long, " + _FOUND.removeprefix("n_words long, "))
    return (numbered.select("number", "row").join(found.where("part = 0").select("number", "n_words"), "number").join(together, "number", "left")
            .select("row", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), *[F.coalesce(c, F.array().cast(together.schema[c].dataType)).alias(c) for c in ("items", "spans")]))


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  window: int = WINDOW, carry: list[str] | None = None, part_bytes: int = PART_BYTES) -> DataFrame:
    """The columns ``carry`` of ``docs`` (all by default), then n_words, n_hit, items, spans, contaminated.

    Words are runs of ASCII letters and digits and of all non-ASCII characters,
    with A-Z lower-cased. ``n_hit`` counts the words that lie in an occurrence
    of a phrase, ``items`` lists the benchmark items found as sorted strings,
    and ``spans`` holds the merged character ranges [first, after) to remove.
    A document is contaminated when at least one word in 20 is hit.

    Null and empty texts have no words and are clean. Null and wordless
    benchmark texts have no phrases; items that share an id count as one, and
    items without an id as the item ''. Repeated rows of ``docs`` are judged one by
    one. Result columns replace columns of the same name. A benchmark of more than
    ``part_bytes`` is searched for in parts, with one pass over the texts for each.
    """
    wanted = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    made = ["n_words", "n_hit", "items", "spans", "contaminated"]
    kept = [c for c in (carry if carry is not None else docs.columns) if c not in made]
    packed = docs.select(F.struct(*([F.col(c) for c in kept] or [F.lit(True).alias("_")])).alias("row"), F.col(text_col).cast("string").alias("text"))
    parts = _parts(wanted, part_bytes)
    first, second = next(parts), next(parts, None)
    found = _find(packed, first, window) if second is None else _find_in_parts(packed, chain([first, second], parts), window)
    spans = F.transform("spans", lambda s: F.struct(s["first"].alias("first"), s["after"].alias("after"))).alias("spans")
    return found.select(*[F.col("row").getField(c).alias(c) for c in kept], "n_words", "n_hit", "items", spans,
                        ((F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
