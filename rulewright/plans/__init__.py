"""End-to-end batch jobs. Each takes DataFrames, writes its results to a `Store` and is safe to rerun."""
