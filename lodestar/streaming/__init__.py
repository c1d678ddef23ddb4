"""Structured Streaming forms of the jobs.

Every stream runs through ``foreachBatch`` or a stateful operator with a
checkpoint folder, so a restart resumes from the last committed micro-batch.
Batch outputs are written idempotently (see ``microbatch``), which turns
Spark's at-least-once ``foreachBatch`` into exactly-once tables.
"""
