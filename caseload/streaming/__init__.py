"""Structured Streaming jobs over arriving observation files and recorded
fetch replies.

Every job keeps its progress in a checkpoint folder given by the caller, so
a stopped job restarts where it left off: file sinks commit each batch
exactly once, and table merges are idempotent, so a batch replayed after a
failure neither loses nor doubles rows.
"""
