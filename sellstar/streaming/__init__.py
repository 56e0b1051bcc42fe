"""Structured Streaming versions of landing, cleansing and the fact merge.

All three keep a checkpoint, so a restarted query resumes where it stopped,
and write each micro-batch exactly once: either through Spark's file sink
(which commits batches in its own log) or through ``foreachBatch`` into the
table store under a token derived from the batch id, which a replayed batch
finds already published.
"""
