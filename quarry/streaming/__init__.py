"""Structured Streaming jobs: running word counts, event-time windows,
sessionization with per-key state, and online learners updated per
micro-batch. Results land in Parquet sinks written by ``foreachBatch`` so a
replayed batch overwrites itself instead of duplicating rows."""
