"""Structured Streaming jobs: incremental ingest, counters and current state.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off. Sinks are written per micro-batch into a log
partitioned by batch id, and a replayed batch replaces its own partition,
so a restart never counts a batch twice; the current result is the log
merged on read.
"""
