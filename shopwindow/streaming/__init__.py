"""Structured Streaming versions of the incremental jobs.

All three read table files as a stream with the declared schema, keep their progress in a
checkpoint folder, and write through ``foreachBatch`` with idempotent upserts, so a micro-batch
that is replayed after a stop changes nothing the second time.
"""
