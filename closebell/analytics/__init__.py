"""Price history analytics: time series, risk, market aggregates and co-movement."""
