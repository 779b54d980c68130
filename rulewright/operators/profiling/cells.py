"""The long format used by profiling, rule fitting and most checks.

Typed tables and string-only lakes are both converted to *cells*: rows with key columns that identify
the source column, such as `table_name` and `column_name`, followed by

    kind     the storage type: string, bigint, double, decimal, boolean, timestamp or other
    text     a string, or the string representation of a decimal or nested value
    whole    an exact integer: a bigint, a boolean as 0 or 1, a timestamp in microseconds
    measure  a number or boolean as a double, a string's length, a timestamp in epoch seconds; null if missing
    n        the number of occurrences

*Counts* are cells aggregated to one row per column and distinct value. In this format one query plan
handles any number of columns, and data is partitioned by value, so a large column does not become a hot key.
"""

from collections.abc import Callable, Sequence
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.functions import text, times
from rulewright.functions.columns import SourceColumn, source_columns
from rulewright.functions.sql import array_expr, quote_text, struct_expr, switch
from rulewright.operators.common.lookup import Lookup, lookup_join
from rulewright.sources.scratch import materialize, materialize_to_parquet
from rulewright.sources.tables import repartition_if_needed
from rulewright.vocabulary import COLUMN_KEY

VALUE_COLUMNS = ("kind", "text", "whole", "measure")
IS_PRESENT = "measure IS NOT NULL"

# A string-only lake: any number of landing tables, stored as one row per cell.
LAKE_SCHEMA = "row_id bigint, table_name string, column_name string, load_date date, cell_text string"

_DOUBLE_PRECISION_DIGITS = 15
_RESERVED_COLUMNS = (
    *VALUE_COLUMNS,
    "n",
    "column_name",
    "position",
    "fraction",
    "texts",
    "wholes",
    "fractions",
)
_text_form = attrgetter("text_form")


def to_cells(
    df: DataFrame,
    table_name: str | None = None,
    *,
    by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot a typed table or stream into cells keyed by `table_name` (if given), `by` and `column_name`.

    Each `by` group is treated as a separate table. `columns` defaults to all columns not in `by`.
    """
    return _unpivot(df, table_name, by, columns, _text_form, None, counted=False)


def count_table_values(
    df: DataFrame,
    table_name: str | None = None,
    *,
    by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    text_of: Callable[[SourceColumn], str] = _text_form,
    tasks: int | None = None,
) -> DataFrame:
    """Compute `count_values(to_cells(...))` at half the cost by shuffling column indices instead of names.

    `text_of` returns the SQL for the `text` of a column's cells. If all `by` groups are small, set `tasks` to
    repartition by group into that many partitions. This shuffles rows instead of cells, and later per-group
    steps need no shuffle.
    """
    return _unpivot(df, table_name, by, columns, text_of, tasks, counted=True)


def _unpivot(
    df: DataFrame,
    table_name: str | None,
    by: Sequence[str],
    columns: Sequence[str] | None,
    text_of: Callable[[SourceColumn], str],
    tasks: int | None,
    counted: bool,
) -> DataFrame:
    if invalid_names := [
        name for name in by if not name.isidentifier() or name in _RESERVED_COLUMNS
    ]:
        raise ValueError(
            f"rename {invalid_names} to slice by them: the names are reserved or need quoting"
        )
    schema = source_columns(df.schema)
    selected_columns = [
        schema[name]
        for name in (schema if columns is None else columns)
        if name not in by
    ]

    def build_array_sql(to_sql: Callable[[SourceColumn], str], sql_type: str) -> str:
        return f"CAST({array_expr(map(to_sql, selected_columns))} AS ARRAY<{sql_type}>)"

    def text_slot_sql(column: SourceColumn) -> str:
        return (
            text_of(column) if column.kind in ("string", "decimal", "other") else "NULL"
        )

    # Three flat arrays per row keep the generated code small, even with hundreds of columns.
    long_df = (
        (df.repartition(tasks, *by) if tasks else repartition_if_needed(df))
        .selectExpr(
            *by,
            f"{build_array_sql(text_slot_sql, 'STRING')} AS texts",
            f"{build_array_sql(_whole_slot_sql, 'BIGINT')} AS wholes",
            f"{build_array_sql(_fraction_slot_sql, 'DOUBLE')} AS fractions",
        )
        .selectExpr(
            *by, "wholes", "fractions", "posexplode_outer(texts) AS (position, text)"
        )
        .filter("position IS NOT NULL")
        .selectExpr(
            *by,
            "position",
            "text",
            "wholes[position] AS whole",
            "fractions[position] AS fraction",
        )
    )
    long_df = (
        long_df.groupBy(*long_df.columns).agg(F.count("*").alias("n"))
        if counted
        else long_df.selectExpr("*", "1L AS n")
    )
    if not by and not df.isStreaming:
        # Add a null cell with a zero count per column so an empty table's columns still appear in the output.
        placeholders = df.sparkSession.range(0, len(selected_columns), 1, 1).selectExpr(
            "int(id) AS position", "0L AS n"
        )
        long_df = long_df.unionByName(placeholders, allowMissingColumns=True)
    kind_sql = (
        build_array_sql(lambda column: quote_text(column.kind), "STRING") + "[position]"
    )
    seconds_sql = times.epoch_units("whole", times.MICROS_PER_SECOND)
    return long_df.selectExpr(
        *([] if table_name is None else [f"{quote_text(table_name)} AS table_name"]),
        *by,
        build_array_sql(lambda column: quote_text(column.name), "STRING")
        + "[position] AS column_name",
        f"{kind_sql} AS kind",
        "text",
        "whole",
        f"coalesce(fraction, length(text), IF({kind_sql} = 'timestamp', {seconds_sql}, whole)) AS measure",
        "n",
    )


def _whole_slot_sql(column: SourceColumn) -> str:
    if column.kind in ("bigint", "boolean"):
        return f"bigint({column.quoted})"
    if (
        column.kind == "decimal"
        and column.data_type.precision > _DOUBLE_PRECISION_DIGITS
    ):
        # The unscaled value breaks ties between decimals that are equal when cast to double.
        return f"try_cast(replace({column.text_form}, '.', '') AS BIGINT)"
    return column.micros if column.kind == "timestamp" else "NULL"


def _fraction_slot_sql(column: SourceColumn) -> str:
    return column.measure if column.kind in ("double", "decimal") else "NULL"


def lake_cells(lake: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert a lake (`LAKE_SCHEMA`) to cells keyed by `table_name`, `column_name` and `by`."""
    return lake.selectExpr(
        *COLUMN_KEY,
        *by,
        "'string' AS kind",
        "cell_text AS text",
        "bigint(NULL) AS whole",
        "double(length(cell_text)) AS measure",
        "1L AS n",
    )


def get_min_max_cells(df: DataFrame) -> DataFrame:
    """Return each column's 'min' and 'max' as cells keyed by `extreme`, compared in the column's native type."""
    columns = source_columns(df.schema).values()
    min_sql, max_sql = (
        ", ".join(f"{agg}({c.value}) AS {c.quoted}" for c in columns)
        for agg in ("min", "max")
    )
    min_max_df = (
        df.selectExpr(
            f"map('min', struct({min_sql}), 'max', struct({max_sql})) AS rows"
        )
        .selectExpr("explode(rows) AS (_extreme, row)")
        .select("_extreme", "row.*")
    )
    return to_cells(min_max_df, by=["_extreme"]).withColumnRenamed(
        "_extreme", "extreme"
    )


def get_key_columns(cells: DataFrame) -> list[str]:
    """Return the key columns that identify a cell's source column."""
    return [name for name in cells.columns if name not in (*VALUE_COLUMNS, "n")]


def count_values(cells: DataFrame) -> DataFrame:
    """Count occurrences of each distinct value per column, treating all missing values as one value."""
    return cells.groupBy(*get_key_columns(cells), *VALUE_COLUMNS).agg(
        F.sum("n").alias("n")
    )


def compact_counts(
    counts: DataFrame, representative_sql: str = text.shape_example("text")
) -> DataFrame:
    """Merge the counts of a column's strings that have the same length and `representative_sql` value.

    The default keeps one string per shape, which is all that rules other than set rules need. Each row
    represents `distinct_count` non-null values and `repeated_count` values that occur more than once.
    """
    grouped = counts.withColumn("text", F.expr(representative_sql)).groupBy(
        *get_key_columns(counts), *VALUE_COLUMNS
    )
    return grouped.agg(
        F.sum("n").alias("n"),
        F.count("measure").alias("distinct_count"),
        F.count_if(F.col("n") > 1).alias("repeated_count"),
    )


def join_to_cells(cells: DataFrame, lookup: Lookup) -> DataFrame:
    """Join a per-column lookup to unaggregated cells.

    For a shuffle join, aggregate the cells first: salting could not spread duplicates of a frequent value.
    """
    return lookup.attach_to(
        cells if lookup.is_broadcast else materialize_to_parquet(count_values(cells))
    )


def count_shapes(cells: DataFrame) -> DataFrame:
    """Return the count `n` of non-null values per column and `shape`."""
    shape = F.expr(SHAPE).alias("shape")
    return (
        cells.filter(IS_PRESENT)
        .groupBy(*get_key_columns(cells), shape)
        .agg(F.sum("n").alias("n"))
    )


def compute_shape_histogram(cells: DataFrame) -> DataFrame:
    """Return each column's shapes with their `value_count` and `share` of its non-null values."""
    keys = get_key_columns(cells)
    shapes = materialize(count_shapes(cells))
    totals = shapes.groupBy(*keys).agg(F.sum("n").alias("present"))
    return lookup_join(shapes, totals, keys).selectExpr(
        *keys, "shape", "n AS value_count", "n / present AS share"
    )


def text_form(struct_name: str = "") -> str:
    """Return SQL that formats a cell as a string. Pass `struct_name` if the cell is in a `SORT_KEY` struct."""
    prefix = f"{struct_name}." if struct_name else ""
    return f"coalesce({prefix}text, {switch('kind', _text_sql_by_kind(prefix))})"


def _text_sql_by_kind(prefix: str = "") -> dict[str, str]:
    return {
        "bigint": f"string({prefix}whole)",
        "double": text.double_text(f"{prefix}measure"),
        "boolean": text.boolean_text(f"{prefix}whole = 1"),
        "timestamp": text.time_text(times.from_micros(f"{prefix}whole")),
    }


# The shape of a non-null cell. All timestamps have the same shape, so a constant can represent them.
_SHAPE_WITHOUT_TEXT = text.ascii_shape(
    switch("kind", _text_sql_by_kind() | {"timestamp": "'1970-01-01 00:00:00.000000'"})
)
SHAPE = f"coalesce({text.shape('text')}, {_SHAPE_WITHOUT_TEXT})"

# Sorts a column's cells by their native type, nulls first: numbers by value, strings by code point.
SORT_KEY = struct_expr(
    measure="IF(kind IN ('string', 'other'), NULL, measure)", whole="whole", text="text"
)
