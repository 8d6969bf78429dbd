"""Data quality checks for the feed, the snapshots and the stored prices."""
