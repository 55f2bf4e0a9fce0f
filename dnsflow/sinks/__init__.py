"""Where jobs write: keyed tables with per-batch upserts, counters, exports."""
