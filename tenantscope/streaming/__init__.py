"""Structured Streaming jobs: restricted copies, rollups and tenant upserts.

Every job reads files as a stream with a declared schema, keeps its progress
and state in a checkpoint folder, and writes through a sink that is safe to
replay: the file sink's commit log, or ``foreachBatch`` upserts into the
versioned store that skip batches already committed.
"""
