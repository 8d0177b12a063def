"""Raw-table profiles: missing values, shape, approximate distinct counts and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from pairfold.operators.dedupe import nan_to_null
from pairfold.operators.long_texts import row_key


def _missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_summary(df: DataFrame, by: str = "dataset") -> DataFrame:
    """Null (or NaN, for float columns) count per column per ``by``; only columns with any."""
    cols = [c for c in df.columns]
    agg = df.groupBy(by).agg(*[F.count_if(_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    long = agg.select(by, F.explode(F.array(*[
        F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"m{i}").alias("missing"))
        for i, c in enumerate(cols)])).alias("x"))
    return long.select(by, "x.column_name", "x.missing").where(F.col("missing") > 0)


def raw_shape(df: DataFrame, by: str = "dataset") -> DataFrame:
    """Rows, columns and distinct whole rows per ``by`` (nulls equal, NaN equal)."""
    ncols = len(df.columns)
    rows = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))
    distinct = df.select(F.col(by).alias("_by"), *row_key(df)).distinct().groupBy(F.col("_by").alias(by)).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return rows.join(distinct, by).select(by, "rows", F.lit(ncols).alias("columns"), "distinct_rows")


def approx_distinct_counts(df: DataFrame, by: str, columns: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct estimates of non-null values, one pass."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                              *[F.approx_count_distinct(c, rsd).alias(out) for out, c in columns.items()])


def approx_quantiles(df: DataFrame, by: str, col: str, probs=(0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """Exact n and approximate quantiles (rank error about n / accuracy) of non-null, non-NaN values."""
    v = nan_to_null(col)
    agg = df.groupBy(by).agg(F.count(v).alias("n"),
                             F.percentile_approx(v, list(probs), accuracy).alias("_q"))
    names = [f"q{int(round(p * 100))}" for p in probs]
    return agg.where(F.col("n") > 0).select(by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


# ---- reference SQL (DuckDB) -----------------------------------------------

MISSING_SUMMARY_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT dataset, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{' OR isnan(y)' if c == 'y' else ''}) AS missing "
    f"FROM affinity_raw GROUP BY dataset"
    for c in ["dataset", "drug_id", "drug", "target_id", "target", "y", "assay_note", "source_file",
              "measured_on", "loaded_at"]) + ") WHERE missing > 0"

RAW_SHAPE_SQL = """
SELECT r.dataset, r.rows, 10 AS columns, d.distinct_rows
FROM (SELECT dataset, count(*) AS rows FROM affinity_raw GROUP BY dataset) r
JOIN (SELECT dataset, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM affinity_raw) GROUP BY dataset) d
USING (dataset)
"""
