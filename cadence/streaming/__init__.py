"""Streaming jobs that keep sales tables current as order lines arrive.

Each job is a Structured Streaming query that resumes after its last committed micro-batch, so
no line counts twice. Sums per key live in the query's state, which is kept on disk. Updated
rows are written per micro-batch and merged into a base table from time to time
(:mod:`cadence.streaming.common`).
"""
