"""Word sequences that repeat back to back, as in looping or padded texts.

A square is a sequence of words that stands twice in a row. Squares are caught
while words are appended: whenever a block of 1, 2, 4, ... words is complete, a
catcher waits for the block to come again. A repeat after ``period`` words that
holds in both directions for ``period`` words is a square, and overlapping
squares of one period merge into a run. Periods are divided among the block sizes
so that each new word meets only two live catchers of each size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairfold.llm.textarrays import NOT_SPACE, Slice, WindowHashes, Words, mix, slices, word_hashes, words

LEAST_WORDS = 6
LEAST_TURNS = 4

_FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class SquareCatcher:
    """Finds the runs of a growing sequence of word hashes.

    Blocks of ``size`` words, a power of two, catch squares with periods from
    2 * size - 1 to 4 * size - 2: the first half of such a square holds a whole
    block, and its second half holds the same words again.
    """

    def __init__(self, longest: int):
        """``longest`` is the largest period that matters."""
        self.windows = WindowHashes()
        self.caught: dict[int, list[np.ndarray]] = {1 << k: [] for k in range((longest + 1).bit_length() - 1)}

    def append(self, hashes: np.ndarray) -> None:
        """Add words; each one completes a window of every size, which its live catchers compare with their blocks."""
        before = len(self.windows)
        self.windows.append(hashes)
        for size, caught in self.caught.items():
            first, after = max(0, before - size + 1), len(self.windows) - size + 1
            if after <= first:
                break
            new = self.windows.of(np.arange(first, after), size)
            blocks = self.windows.of(np.arange(0, after, size), size)
            newest = np.arange(first + 1, after + 1) // size - 2
            for block in (newest, newest - 1):
                live = int(np.searchsorted(block, 0))
                at = live + np.flatnonzero(new[live:] == blocks[block[live:]])
                caught.append(np.stack([at + first - block[at] * size, block[at] * size]))

    def runs(self, turns: int) -> np.ndarray:
        """(start, end, period) of all maximal runs of ``turns`` periods or more, each with its smallest period."""
        found = [np.zeros((3, 0), np.int64), *(self._merged(size, np.concatenate(c, axis=1), turns) for size, c in self.caught.items() if c)]
        start, end, period = np.concatenate(found, axis=1)
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        # Whatever repeats every q words also does so every 2 q, 3 q, ...
        smallest = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[:len(start)]
        return np.stack([start[smallest], end[smallest], period[smallest]], axis=1)

    def _merged(self, size: int, caught: np.ndarray, turns: int) -> np.ndarray:
        """Runs from the blocks that came again: neighbours with one period belong together."""
        period, block = caught[:, np.lexsort((caught[1], caught[0]))]
        begins = np.flatnonzero(np.append(True, (np.diff(period) != 0) | (np.diff(block) != size))[:len(block)])
        period, start, same = period[begins], block[begins], block[np.append(begins[1:], len(block)) - 1] + size if len(block) else block
        # Less than a block is missing on either side, or the next block would have been caught.
        long_enough = same - start + 2 * (size - 1) >= (turns - 1) * period
        period, start, same = period[long_enough], start[long_enough], same[long_enough]
        step = size // 2
        while step:
            left, right = start >= step, same + period + step <= len(self.windows)
            left[left] = self.windows.of(start[left] - step, step) == self.windows.of((start + period)[left] - step, step)
            right[right] = self.windows.of(same[right], step) == self.windows.of((same + period)[right], step)
            start, same = start - step * left, same + step * right
            step //= 2
        kept = same - start >= (turns - 1) * period
        return np.stack([start, same + period, period])[:, kept]


def _collapsed(part: Slice, found: Words, kept: np.ndarray) -> list[bytes]:
    """Each document's kept words, joined by one blank."""
    at = np.flatnonzero(kept)
    bounds = np.searchsorted(at, found.bounds)
    # A word brings the blank that follows it, but for a document's last one.
    ends = found.ends[at] + 1
    last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    ends[last] -= 1
    edges = np.zeros(len(part.data) + 2, np.int8)
    edges[found.starts[at]] += 1
    np.subtract.at(edges, ends, 1)
    inside = np.cumsum(edges, dtype=np.int8)[:len(part.data)].astype(bool)
    sizes = np.append(0, np.cumsum(inside))[part.offsets]
    joined = np.where(NOT_SPACE[part.data], part.data, np.uint8(0x20))[inside].tobytes()
    return [joined[a:b] for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist(), strict=True)]


def _search(texts: pa.Array, least: int, turns: int) -> list[pa.Array]:
    counts, all_runs, collapsed = [np.zeros(0, np.int64)], [], []
    for part in slices(texts):
        found = words(part, NOT_SPACE)
        sizes = np.diff(found.bounds)
        counts.append(sizes)
        # A word of its own after each document keeps runs inside it.
        hashes = np.insert(word_hashes(part, found, fold_case=False), found.bounds[1:], mix(np.arange(1, len(part) + 1, dtype=np.uint64)))
        catcher = SquareCatcher(int(sizes.max(initial=0)) // turns)
        catcher.append(hashes)
        runs = catcher.runs(turns)
        runs = runs[runs[:, 1] - runs[:, 0] >= least]
        docs = np.searchsorted(found.bounds[1:] + np.arange(len(part)), runs[:, 0], "right")
        runs[:, :2] -= docs[:, None]
        dropped = np.zeros(len(found.starts) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 1], -1)
        own: list[list[dict]] = [[] for _ in range(len(part))]
        for doc, (start, end, period) in zip(docs.tolist(), runs.tolist(), strict=True):
            own[doc].append({"start": start - int(found.bounds[doc]), "length": end - start, "period": period})
        all_runs += [sorted(x, key=lambda r: (r["start"], r["period"])) for x in own]
        collapsed += _collapsed(part, found, np.cumsum(dropped)[:-1] == 0)
    return [pa.array(np.concatenate(counts)), pa.array(all_runs, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string(), safe=False)]


def find_runs(docs: DataFrame, text_col: str = "text", least: int = LEAST_WORDS, turns: int = LEAST_TURNS, carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``docs`` (all by default), then n_words, runs, collapsed.

    Words are runs of non-blank characters and must match exactly. A run is a
    stretch of ``least`` words or more that repeats its first ``period`` words at
    least ``turns`` times (2 or more) and can't be extended; the last turn may be cut off
    when ``turns`` whole ones are there. ``runs`` has the first word's number from 0,
    the length in words and the smallest period of each, by start and period.
    ``collapsed`` is the text with only the first turn of each run, all its words
    joined by one blank.

    Null, empty and blank texts have no words, no runs and an empty ``collapsed``.
    Repeated rows are searched one by one. Result columns replace columns of the
    same name.
    """
    if turns < 2:
        raise ValueError("a run has at least two turns")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *_search(batch.column(1), least, turns)], ["row", "n_words", "runs", "collapsed"])

    made = ["n_words", "runs", "collapsed"]
    kept = [c for c in (carry if carry is not None else docs.columns) if c not in made]
    packed = docs.select(F.struct(*([F.col(c) for c in kept] or [F.lit(True).alias("_")])).alias("row"), F.col(text_col).cast("string").alias("text"))
    found = packed.mapInArrow(search, StructType([packed.schema["row"], *StructType.fromDDL(_FOUND)]))
    return found.select(*[F.col("row").getField(c).alias(c) for c in kept], *made)
