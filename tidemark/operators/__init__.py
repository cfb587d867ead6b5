"""DataFrame operators: change application, incremental reads, time series,
relations, reports and data-quality checks."""
