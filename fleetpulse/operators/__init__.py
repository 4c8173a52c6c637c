"""DataFrame-to-DataFrame operators: marts, queries, anomaly detectors,
data-quality checks, report tables and row enrichment."""
