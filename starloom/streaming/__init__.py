"""Structured Streaming jobs that incrementally update warehouse tables.

Each job takes a streaming DataFrame and a warehouse, and returns the started query. Checkpoints are
stored in the warehouse, so a restarted job resumes where it stopped. Writes are keyed by batch ID and
are idempotent: a replayed batch overwrites its earlier output. No job uses a watermark, so late data
is never dropped.
"""
