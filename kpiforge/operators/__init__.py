"""DataFrame operators: filters, grouping, ordering, checks, charts, series, models and recovery."""
