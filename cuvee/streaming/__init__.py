"""Structured Streaming jobs: continuous ingest, scoring and running accuracy.

Each job takes a streaming DataFrame and output and checkpoint paths, and
returns the started ``StreamingQuery``.  Progress (and aggregation state) is
kept in the checkpoint, so a restarted query resumes where it stopped.
Outputs written by ``foreachBatch`` go to one folder per batch id and are
overwritten when a batch is replayed after a failure, which makes every batch
land exactly once.
"""
