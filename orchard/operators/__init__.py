"""DataFrame operators: statistics, splits, scaling, merges, models and metrics."""
