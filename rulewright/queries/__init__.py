"""Predefined queries over a parcel data warehouse and its landing data lake (see `dataset`).

Each function takes a SparkSession and the directory containing the tables, and returns a DataFrame.
Any tables a query writes go to a new scratch store.
"""

from importlib.resources import files


def load_duckdb_statements() -> dict[str, str]:
    """Load the DuckDB statements in `sql/` that define each query's expected output, keyed by query name."""
    sql_files = (
        path
        for path in (files(__name__) / "sql").iterdir()
        if path.name.endswith(".sql")
    )
    return dict(
        sorted((path.name.removesuffix(".sql"), path.read_text()) for path in sql_files)
    )
