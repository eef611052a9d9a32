"""DataFrame operators: decoding, enrichment, correlation, feed quality, analytics,
per-sensor time series, de-duplication and merges, and message export."""
