"""Structured Streaming jobs with checkpointed, replay-safe outputs.

Outputs are written per micro-batch with ``foreachBatch`` into a folder named
after the batch id, overwriting it.  A batch that is replayed after a failure
therefore replaces its earlier partial output instead of adding to it, and
together with the checkpoint of read positions every record ends up in the
output exactly once.
"""
