"""Short codes for vectors: product quantisation in whole numbers.

Every vector is cut into equal parts, and each part is replaced by the number of
the nearest entry of its position's codebook. The nearest entry is found by
equal-average search: entries lie sorted by the sum of their components, and a part
looks at those with the closest sums first, outwards in both directions. The squared gap
between two sums, divided by the number of components, is never more than the
squared distance. Once it exceeds the best distance, nothing further out is nearer.

All arithmetic is in whole numbers, so the result doesn't depend on how the table
is split into tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairfold.session import run_dir

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 20
"""Whole components beyond this, or below its negative, count as this; so all distances are exact."""
_STEP = 16


class Codebook:
    """The entries of one part position, sorted by component sum."""

    def __init__(self, entries: np.ndarray):
        self.order = np.argsort(entries.sum(axis=1), kind="stable")
        self.entries = entries[self.order].astype(float)
        self.sums = self.entries.sum(axis=1)
        self.squares = (self.entries**2).sum(axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each part's nearest entry; of equally near ones the smallest number.

        Entries are looked at in steps of a few neighbours, together with all parts that start at the same step.
        """
        parts = parts.astype(float)
        sums, squares = parts.sum(axis=1), (parts**2).sum(axis=1)
        best, number = np.full(len(parts), np.inf), np.full(len(parts), len(self.order))
        homes = np.minimum(np.searchsorted(self.sums, sums), len(self.sums) - 1) // _STEP
        order = np.argsort(homes, kind="stable")
        for home in np.unique(homes):
            own = order[np.searchsorted(homes[order], home):np.searchsorted(homes[order], home, "right")]
            for direction in 1, -1:
                live, at = own, home * _STEP if direction == 1 else (home - 1) * _STEP
                while 0 <= at < len(self.sums):
                    block = slice(at, at + _STEP)
                    edge = self.sums[block][0 if direction == 1 else -1]
                    gap = np.maximum(0, direction * (edge - sums[live]))
                    live = live[gap * gap <= best[live] * parts.shape[1]]
                    if not len(live):
                        break
                    distance = squares[live][:, None] - 2 * (parts[live] @ self.entries[block].T) + self.squares[block]
                    least = distance.min(axis=1)
                    first = np.where(distance == least[:, None], self.order[block], len(self.order)).min(axis=1)
                    nearer = (least < best[live]) | (least == best[live]) & (first < number[live])
                    best[live[nearer]], number[live[nearer]] = least[nearer], first[nearer]
                    at += direction * _STEP
        return number, best.astype(np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _whole(vectors: DataFrame, vector_col: str, parts: int, scale: int, carry: list[str]) -> tuple[DataFrame, int]:
    """The usable rows with floor(scale * x) as ``whole``, padded to one width, and that width."""
    vector = F.col(vector_col).cast("array<double>")
    usable = vectors.where(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    longest = usable.agg(F.max(F.size(vector_col))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("int"))
    padded = F.concat(whole, F.array_repeat(F.lit(0), F.lit(width) - F.size(vector_col)))
    folder = run_dir(vectors.sparkSession, "vector_codes")
    usable.select(F.struct(*([F.col(c) for c in carry] or [F.lit(True).alias("_")])).alias("row"), padded.alias("whole")).write.parquet(folder)
    return vectors.sparkSession.read.parquet(folder), width


def _improved(whole: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean, rounded down, of the parts that are nearest to it."""
    parts, entries, each = books.shape
    shared = whole.sparkSession.sparkContext.broadcast(books)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(b) for b in shared.value]
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, each), np.int64)
        for batch in batches:
            values = _matrix(batch.column(0), parts * each)
            for k, codebook in enumerate(codebooks):
                own = values[:, k * each:(k + 1) * each]
                number, _ = codebook.nearest(own)
                counts[k] += np.bincount(number, minlength=entries)
                np.add.at(sums[k], number, own)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    totals = (whole.select("whole").mapInArrow(add_up, "part long, entry long, n long, sums array<long>").groupBy("part", "entry")
              .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[k]) for k in range(each)]).alias("sums")).collect())
    shared.unpersist()
    books = books.copy()
    for r in totals:
        books[r["part"], r["entry"]] = np.array(r["sums"], np.int64) // r["n"]
    return books


def quantize(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS, scale: int = SCALE, carry: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """The columns ``carry`` of ``vectors`` (all by default) with code and error, and the codebooks.

    Components become floor(``scale`` * x). The codebooks start as the parts of
    the ``entries`` (up to 256) vectors with the smallest ids. In each of ``rounds`` rounds every
    part goes to its nearest entry, and every entry that was used moves to the mean of its
    parts, rounded down. ``code`` has two hexadecimal digits for each part, and
    ``error`` is the squared distance between the vector and what its code stands for.
    The codebooks are an array by part, entry and component.

    Rows whose vector is null or holds a null or non-finite component are left
    out. Vectors shorter than the longest one, or than a multiple of ``parts``, count as
    padded with zeros. Null ids come last. Repeated rows count each time they occur.
    With fewer usable rows than ``entries`` the codebooks are that much smaller.
    Columns named code or error are replaced.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    kept = [c for c in (carry if carry is not None else vectors.columns) if c not in ("code", "error")]
    whole, width = _whole(vectors.withColumn("_id", F.col(id_col)), vector_col, parts, scale, ["_id", *kept])
    first = whole.orderBy(F.col("row._id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    books = np.array([r["whole"] for r in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    if len(first):
        for _ in range(rounds):
            books = _improved(whole, books)
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(b) for b in shared.value]
        for batch in batches:
            values = _matrix(batch.column(1), width)
            numbers, errors = zip(*(c.nearest(own) for c, own in zip(codebooks, np.split(values, parts, axis=1), strict=True)), strict=True)
            digits = np.stack(numbers, axis=1).astype(np.uint8).tobytes().hex()
            codes = [digits[k:k + 2 * parts] for k in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.string()), pa.array(np.sum(errors, axis=0, dtype=np.int64))], ["row", "code", "error"])

    coded = whole.mapInArrow(encode, StructType([whole.schema["row"], *StructType.fromDDL("code string, error long")]))
    return coded.select(*[F.col("row").getField(c).alias(c) for c in kept], "code", "error"), books
