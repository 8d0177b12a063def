"""Large tables shuffled one part after the other, so that the disk needn't hold all their shuffled rows at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 8
"""Most parts of a table. Each part reads the stored table anew, so their number has a bound."""
SLICE_ROWS = 1_000_000


def slice_count(rows: DataFrame) -> int:
    """How many parts to shuffle ``rows`` in: one for small tables."""
    return min(SLICES, 1 + rows.count() // SLICE_ROWS)


def slices(rows: DataFrame, key: str | Column, n: int) -> list[DataFrame]:
    """``rows`` in ``n`` parts; all rows with one value of ``key`` are in the same part."""
    return [rows.where(F.pmod(F.xxhash64(key), F.lit(n)) == k) for k in range(n)] if n > 1 else [rows]
