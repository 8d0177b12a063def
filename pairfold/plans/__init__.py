"""Multi-step plans: standardization, splits, experiments, reports."""
