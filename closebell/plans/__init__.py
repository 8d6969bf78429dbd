"""ETL jobs that move prices from the feed through the snapshots into the warehouse."""
