"""Compare the concordance of two models with its standard error.

The error comes from leaving out one row at a time. What a row takes part in is
known from counts: its comparable pairs, tied pairs and concordant pairs. So
every leave-one-out value is a subtraction, and no group is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairfold.operators.concordance import TARGET_CELLS, ci_of, concordant_per_row
from pairfold.session import shared_dir

NO_DIFFERENCE = 1e-12
"""Standard errors below this count as none, and the difference gets no z value."""


def leave_one_out(df: DataFrame, group_cols: list[str], y: str = "y", p: str = "prediction", target_cells: int = TARGET_CELLS) -> DataFrame:
    """n, ci and its standard error ``se`` per group; ``se`` is null for a single row."""
    shared_dir(df.sparkSession)
    cells = concordant_per_row(df, group_cols, y, p, target_cells).checkpoint()
    by_y = cells.groupBy(*group_cols, "y").agg(F.sum("c").alias("_ny"))
    by_p = cells.groupBy(*group_cols, "p").agg(F.sum("c").alias("_np"))
    n = cells.groupBy(*group_cols).agg(F.sum("c").alias("n"))
    cells = (cells.join(by_y, [*group_cols, "y"]).join(by_p, [*group_cols, "p"]).join(n, group_cols)
             .select(*group_cols, "n", "c", "concordant", (F.col("n") - F.col("_ny")).alias("comparable"), (F.col("_np") - F.col("c")).alias("tied")))
    kinds = ["comparable", "concordant", "tied"]
    # Every pair has been counted from both of its rows.
    totals = cells.groupBy(*group_cols).agg(*[F.shiftright(F.sum(F.col("c") * F.col(k)), 1).alias(f"_{k}") for k in kinds])
    rows = cells.join(totals, group_cols).select(
        *group_cols, "n", "c", ci_of(*[F.col(f"_{k}") for k in kinds]).alias("ci"), ci_of(*[F.col(f"_{k}") - F.col(k) for k in kinds]).alias("_without"))
    rows = rows.groupBy(*group_cols, "n", "ci", "_without").agg(F.sum("c").alias("c"))
    mean = rows.groupBy(*group_cols).agg((F.sum(F.col("c") * F.col("_without")) / F.sum("c")).alias("_mean"))
    squares = F.sum(F.col("c") * (F.col("_without") - F.col("_mean")) ** 2)
    return rows.join(mean, group_cols).groupBy(*group_cols, "n", "ci").agg(squares.alias("_squares")).select(
        *group_cols, "n", "ci", F.when(F.col("n") > 1, F.sqrt((F.col("n") - 1) / F.col("n") * F.col("_squares"))).alias("se"))


def model_comparison(scored: DataFrame, target_cells: int = TARGET_CELLS) -> DataFrame:
    """Every two models of a dataset and strategy, with the difference of their concordance in standard errors (``z``).

    ``z`` is null when a model has a single row or when neither varies.
    """
    cell = ["dataset", "strategy"]
    one = leave_one_out(scored, [*cell, "model"], target_cells=target_cells).drop("n").checkpoint()
    side = lambda s: one.select(*cell, *[F.col(c).alias(f"{c}_{s}") for c in ("model", "ci", "se")])
    error = F.sqrt(F.col("se_a") ** 2 + F.col("se_b") ** 2)
    return (side("a").join(side("b"), cell).where("model_a < model_b").withColumn("ci_diff", F.col("ci_a") - F.col("ci_b"))
            .select(*cell, "model_a", "model_b", "ci_a", "ci_b", "se_a", "se_b", "ci_diff", F.when(error >= NO_DIFFERENCE, F.col("ci_diff") / error).alias("z")))
