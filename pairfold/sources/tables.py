"""Named tables stored as Parquet under one root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = ["dataset", "drug_id", "drug", "target_id", "target", "y",
               "assay_note", "source_file", "measured_on", "loaded_at"]
WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64",
              "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; fail clearly when it has not been written."""
    path = table_path(root, name)
    if "://" not in path and not os.path.exists(path):
        raise FileNotFoundError(f"input table {name!r} is missing: {path}")
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by=(), mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, one folder per value of ``partition_by``.

    Each file keeps a dictionary of its texts, also of thousands of long ones, and
    each task has up to 64 folders open, so that wide rows needn't be sorted by folder.
    What was shuffled for the table is removed from disk once it is written.
    """
    conf = df.sparkSession.conf
    before = {name: conf.get(name, None) for name in WRITE_CONF}
    for name, value in WRITE_CONF.items():
        conf.set(name, value)
    try:
        df.write.mode(mode).option("compression", "zstd").option("parquet.dictionary.page.size", 32 << 20).partitionBy(*partition_by).parquet(path)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Raise when any of ``columns`` is absent from ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
