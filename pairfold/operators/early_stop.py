"""Best boosting round of a validation error curve under a patience rule.

Per run, in iteration order: an iteration improves when its error is strictly
below every earlier one (the first always improves). Training stops at the
first iteration ``patience`` rounds after the last improvement with none in
between; the best iteration is the last improvement before the stop (or the
last improvement overall when the curve never stops).

With improvements i_1 < i_2 < ..., the stop follows the first gap
i_(k+1) - i_k > patience (stop = i_k + patience), or the curve ends first,
in which case a stop still happens when the last improvement lies at least
``patience`` rounds before the final logged iteration. All steps are window
functions partitioned by run, so each run's curve is one sorted partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PATIENCE = 50


def best_rounds(curves: DataFrame, key: list[str] | None = None, patience: int = DEFAULT_PATIENCE,
                carry: list[str] | None = None) -> DataFrame:
    """One row per run: rounds, best_iteration, best_val_error, stop_iteration.

    ``curves`` holds (key..., iteration, val_error); repeated (key, iteration)
    rows count once. Iterations are assumed consecutive from the first logged.
    """
    key = key or ["run_id"]
    carry = carry or []
    pts = curves.groupBy(*key, "iteration").agg(F.min("val_error").alias("val_error"),
                                                *[F.first(c).alias(c) for c in carry])
    w = Window.partitionBy(*key).orderBy("iteration")
    prior_best = F.min("val_error").over(w.rowsBetween(Window.unboundedPreceding, -1))
    pts = pts.withColumn("_improves", prior_best.isNull() | (F.col("val_error") < prior_best))
    last_it = pts.groupBy(*key).agg(F.max("iteration").alias("_last"),
                                    F.count(F.lit(1)).cast("int").alias("rounds"),
                                    *[F.first(c).alias(c) for c in carry])
    imp = pts.where("_improves").withColumn("_next", F.lead("iteration").over(w))
    imp = imp.join(last_it.select(*key, "_last"), key)
    gap_end = F.coalesce(F.col("_next"), F.col("_last") + F.lit(patience + 1))
    imp = imp.withColumn("_stops", gap_end - F.col("iteration") > patience)
    stop = imp.where("_stops").groupBy(*key).agg(
        F.min_by(F.struct("iteration", "val_error"), "iteration").alias("_s"))
    final = imp.groupBy(*key).agg(F.max_by(F.struct("iteration", "val_error"), "iteration").alias("_f"))
    out = last_it.join(final, key).join(stop, key, "left")
    best = F.coalesce(F.col("_s"), F.col("_f"))
    stop_it = F.when(F.col("_s").isNotNull() & (F.col("_s.iteration") + patience <= F.col("_last")),
                     F.col("_s.iteration") + patience)
    return out.select(*key, *carry, "rounds", best["iteration"].cast("int").alias("best_iteration"),
                      best["val_error"].alias("best_val_error"), stop_it.cast("int").alias("stop_iteration"))


# Reference SQL (DuckDB) of the patience-50 rule over error_curves, used by the tests.
EARLY_STOPPING_SQL = """
WITH pts AS (
  SELECT run_id, iteration, min(val_error) AS e, min(dataset) AS dataset, min(strategy) AS strategy
  FROM error_curves GROUP BY run_id, iteration
),
marked AS (
  SELECT *, e < coalesce(min(e) OVER (PARTITION BY run_id ORDER BY iteration
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf'::DOUBLE) AS improves
  FROM pts
),
runs AS (SELECT run_id, min(dataset) AS dataset, min(strategy) AS strategy, count(*) AS rounds,
                max(iteration) AS last_it FROM pts GROUP BY run_id),
imp AS (
  SELECT m.run_id, m.iteration, m.e, lead(m.iteration) OVER (PARTITION BY m.run_id ORDER BY m.iteration) AS nxt
  FROM marked m WHERE improves
),
stops AS (
  SELECT i.run_id, min(i.iteration) AS best FROM imp i JOIN runs r USING (run_id)
  WHERE coalesce(i.nxt, r.last_it + 51) - i.iteration > 50 GROUP BY i.run_id
)
SELECT r.run_id, r.dataset, r.strategy, CAST(r.rounds AS INTEGER) AS rounds,
       CAST(s.best AS INTEGER) AS best_iteration, i.e AS best_val_error,
       CAST(CASE WHEN s.best + 50 <= r.last_it THEN s.best + 50 END AS INTEGER) AS stop_iteration
FROM runs r JOIN stops s USING (run_id) JOIN imp i ON i.run_id = s.run_id AND i.iteration = s.best
"""
