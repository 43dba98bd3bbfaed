"""Structured Streaming jobs over landed files.

Every job reads its landing folder as a stream with a declared schema and
handles each micro-batch in ``foreachBatch``. Outputs are tables partitioned
by ``batch_id``: a batch writes only its own partition and skips it when the
partition is already complete, so a batch replayed after a restart changes
nothing. Jobs that must exclude their own earlier output (insert-only checks)
exclude the current ``batch_id`` from the stored side.
"""
