"""DataFrame -> DataFrame operators: merge, seeded folds, leakage, metrics."""
