"""pairfold: leakage-aware evaluation of entity-pair interaction tables on Spark.

The package turns raw compound x protein affinity measurements into clean,
merged pairs, assigns them to train / validation / test folds (random or with
whole entities held out), measures how much entities leak between folds,
builds hashed substructure and composition features, trains Spark ML tree
regressors, and computes exact error, correlation and concordance metrics.

Every operator is a DataFrame -> DataFrame function; ``pairfold.jobs`` wires
them to tables stored as Parquet under one directory.
"""

__all__ = ["session"]
