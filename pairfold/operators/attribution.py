"""Feature attribution summaries over a long (run, row, feature, value) table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_features(attr: DataFrame, run_cols: list[str], k: int = 20, value: str = "value",
                 out: str = "mean_abs_value") -> DataFrame:
    """The k features with the largest mean |value| per run; ties by feature name."""
    means = attr.groupBy(*run_cols, "feature").agg(F.avg(F.abs(F.col(value))).alias(out))
    w = Window.partitionBy(*run_cols).orderBy(F.col(out).desc(), F.col("feature"))
    return (means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*run_cols, "rank", "feature", out))


def feature_block(feature) -> F.Column:
    f = F.col(feature) if isinstance(feature, str) else feature
    return (F.when(f.startswith("morgan_b"), "morgan").when(f.startswith("aac_"), "aac").otherwise("other"))


def attribution_blocks(attr: DataFrame) -> DataFrame:
    """Share of each run's total |attribution| held by fingerprint bits and composition."""
    blocks = attr.withColumn("block", feature_block("feature")).groupBy("explain_id", "block").agg(
        F.count_distinct("feature").alias("features"), F.count_distinct("row_id").alias("rows"),
        F.sum(F.abs("value")).alias("sum_abs"))
    total = F.sum("sum_abs").over(Window.partitionBy("explain_id"))
    return blocks.withColumn("share", F.try_divide(F.col("sum_abs"), F.nullif(total, F.lit(0.0)))).select(
        "explain_id", "block", "features", "rows", "sum_abs", "share")


# ---- reference SQL (DuckDB) -----------------------------------------------

ATTRIBUTION_SUMMARY_SQL = """
SELECT explain_id, CAST(rank AS INTEGER) AS rank, feature, mean_abs_value FROM (
  SELECT explain_id, feature, avg(abs(value)) AS mean_abs_value,
         row_number() OVER (PARTITION BY explain_id ORDER BY avg(abs(value)) DESC, feature) AS rank
  FROM attributions GROUP BY explain_id, feature
) WHERE rank <= 20
"""

ATTRIBUTION_BLOCKS_SQL = """
WITH b AS (
  SELECT explain_id, CASE WHEN starts_with(feature, 'morgan_b') THEN 'morgan'
                          WHEN starts_with(feature, 'aac_') THEN 'aac' ELSE 'other' END AS block,
         count(DISTINCT feature) AS features, count(DISTINCT row_id) AS rows, sum(abs(value)) AS sum_abs
  FROM attributions GROUP BY 1, 2
)
SELECT explain_id, block, features, rows, sum_abs,
       sum_abs / nullif(sum(sum_abs) OVER (PARTITION BY explain_id), 0) AS share
FROM b
"""
