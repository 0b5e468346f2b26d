"""Domain-independent utilities for timestamps, joins, ranking, medians and model fitting."""
