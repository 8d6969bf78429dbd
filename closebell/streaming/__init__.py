"""Tables maintained incrementally by Structured Streaming.

The provider corrects bars days later and late rows must not be dropped, so there is no watermark
to bound a state store. State is kept in warehouse tables instead: each micro-batch is reduced by
key and merged into the affected partitions. Every merge is idempotent, so a restart neither
loses nor duplicates data, and results do not depend on arrival order or batch boundaries.
"""
