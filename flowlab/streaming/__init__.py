"""Structured Streaming jobs: running label counts, flow scoring, capture ingest.

All sinks are written from ``foreachBatch`` into a folder per batch id (or, for
running totals, overwritten whole), so a batch replayed after a failure replaces
its own output: with the checkpointed source offsets this gives exactly-once
results across stops and restarts.
"""
