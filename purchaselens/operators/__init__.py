"""Reusable DataFrame operators: joins, global ordering, event-log reductions,
ROC and AUC, fold assignment, design matrices, model fits and graph grouping."""
