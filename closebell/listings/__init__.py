"""Changes to the company list: notices, effective-dated history and ticker lineage."""
