"""Rows that carry a long text, moved between tasks without it.

A protein sequence has hundreds of letters and stands in thousands of rows.
Joins and groupings only need to know which sequence a row has, so the rows
carry a key of 16 bytes, and every distinct text is sent once per task and
joined back at the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key(c) -> Column:
    """The first 128 bits of the text's SHA-256, which stand for the text; null stays null."""
    return F.substring(F.unhex(F.sha2(c, 256)), 1, 16)


def with_texts(rows: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """``rows`` with the keys in ``column`` replaced by their texts, the only column of ``texts``.

    The merge join leaves the rows of a text side by side, so files written
    from them hold the text once.
    """
    text = texts.columns[0]
    known = texts.distinct().select(text_key(text).alias("_text_key"), F.col(text).alias("_text"))
    return (rows.withColumnRenamed(column, "_text_key").join(known.hint("merge"), "_text_key", "left")
            .withColumnRenamed("_text", column).select(*rows.columns))


def with_keys(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with keys in place of the texts in ``column``; keys stay as they are."""
    return rows if dict(rows.dtypes)[column] == "binary" else rows.withColumn(column, text_key(column))


def on_short_texts(rows: DataFrame, column: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(rows)``, carried out with keys in place of the texts in ``column``; rows that have keys there keep them."""
    short = with_keys(rows, column)
    return step(rows) if short is rows else with_texts(step(short), rows.select(column), column)


def row_key(df: DataFrame) -> list[Column]:
    """Columns that are equal for equal rows of ``df`` only: one key for all texts, and the other columns."""
    texts = [c for c, kind in df.dtypes if kind == "string"]
    null = F.unhex(F.lit("00" * 16))
    key = text_key(F.concat(*[F.coalesce(text_key(c), null) for c in texts])) if texts else F.lit(None).cast("binary")
    return [key.alias("_row_key"), *[F.col(c) for c in df.columns if c not in texts]]
