"""Sources and sinks: landed inputs, CSV snapshots, stored tables and relational databases."""
