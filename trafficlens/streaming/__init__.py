"""Structured Streaming jobs: ingest, matching, model upkeep, scoring and daily activity.

Both feeds are read as one stream of arriving files; every micro-batch runs as a set of
batch DataFrame jobs (``foreachBatch``) whose outputs and state are batch-partitioned
tables, so a restart resumes from the checkpointed offsets and a replayed batch replaces
its own output.
"""
