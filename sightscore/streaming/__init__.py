"""Structured Streaming versions of the cleaning and scoring jobs.

Each job reads a table folder as a stream of appended Parquet files, keeps its
progress in a checkpoint folder, and writes to a sink that tolerates a
restart: file sinks commit each micro-batch exactly once, and the keyed
targets are rewritten as numbered versions, so a replayed batch rewrites the
same version instead of applying twice.
"""
