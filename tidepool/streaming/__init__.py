"""Structured Streaming versions of the jobs.

Each stream reads a replayable file source with a declared schema, keeps its
state in the checkpoint location it is given, and writes every micro-batch
idempotently (a batch rerun after a failure replaces its own output), so a
restart after a stop neither loses nor repeats rows.
"""
