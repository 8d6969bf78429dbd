"""Models trained on price history for forecasting, clustering and anomaly scoring."""
