"""Standing queries of the lake, on Structured Streaming.

Each function takes a streaming DataFrame (any source: a queue connector, a
file or table stream) and starts one query with its own checkpoint. The
transforms are the batch operators of ``msglake.operators``; what the
stream adds is where state lives (watermarks, de-duplication,
per-message state) and how results land (file sinks and ``foreachBatch``
writers, replayed from the checkpoint after a restart).
"""
