"""Structured Streaming jobs.

Each job takes a streaming DataFrame (see `sources.tables.read_parquet_stream`) and a `Store`, and returns
the started query. Progress and state are checkpointed in the store, so restarting a job with the same
store resumes it. No job uses a watermark, so late-arriving rows are never dropped.
"""
