"""Structured Streaming jobs over the request log.

Sinks are written per micro-batch, and every write is keyed by the batch id
(dynamic partition overwrite of ``batch_id=<id>``).  A batch that runs again
after a failure replaces its own output, so a restart from the checkpoint
neither loses nor repeats a row.
"""
