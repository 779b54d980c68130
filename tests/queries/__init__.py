"""Test the built-in queries on the sample tables against DuckDB and pure-Python reference implementations."""
