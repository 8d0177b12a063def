"""Merge repeated measurements of one key into a single median label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nan_to_null(c) -> F.Column:
    """NaN labels become null so that medians and means skip them."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def merge_repeats(df: DataFrame, keys: list[str], label: str | None = "y",
                  label_out: str = "affinity_label", any_of: tuple[str, ...] = (),
                  count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: exact median of the non-null, non-NaN labels.

    The median is the mean of the two middle values for an even count and
    null when no label is left. ``any_of`` columns get some non-null value of
    the group (the smallest, so reruns are deterministic). ``median`` is a
    partial aggregate whose buffer holds one count per distinct label, so the
    map side already folds ties and a hot key ships one small buffer per task.
    Without a ``label`` the rows are merged only.
    """
    aggs = [F.median(nan_to_null(label)).alias(label_out)] if label else []
    aggs += [F.min(c).alias(c) for c in any_of]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs) if aggs else df.select(*keys).distinct()
