"""Structured Streaming twins of the batch jobs.

Each stream reads its table as a file stream, keeps exactly-once progress in a
checkpoint, and writes every micro-batch's results into per-batch folders (written
once, so a replayed batch after a restart reuses what it already wrote). Results
that late rows can change are kept as change logs keyed by the result key; the
current result is the latest change per key.
"""
