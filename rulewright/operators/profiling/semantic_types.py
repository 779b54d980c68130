"""Semantic type inference and conversion.

A column's semantic type is the first that matches all of its non-missing values: boolean, the physical type
class if that is not string, numeric text, datetime text in a single format, and otherwise string. A column
with no values is inferred as boolean.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rulewright.functions import parsing, times
from rulewright.functions.columns import SourceColumn, source_columns
from rulewright.functions.moments import count_where
from rulewright.functions.parsing import (
    BLANK,
    FLAG,
    INTEGER,
    LAYOUT_BITS,
    NUMBER,
    has_flag,
)
from rulewright.functions.sql import array_expr, quote_text, struct_expr, switch
from rulewright.operators.common.lookup import Lookup, null_safe_join
from rulewright.operators.common.ranking import top_per_group
from rulewright.operators.profiling.cells import (
    IS_PRESENT,
    VALUE_COLUMNS,
    join_to_cells,
    get_key_columns,
)
from rulewright.vocabulary import TYPE_CLASS_BY_KIND

# Bitmask of the type tests a cell passes. Null for missing cells, so they do not affect type inference.
CELL_TYPE_TESTS = f"""
    CASE WHEN measure IS NULL THEN NULL
         WHEN kind = 'string' THEN {parsing.parse_test_flags("text")}
         WHEN kind IN ('bigint', 'boolean') AND whole IN (0, 1) THEN {FLAG}
         WHEN kind = 'decimal' AND text IN ('0', '1') THEN {FLAG}
         ELSE 0 END"""

# Candidate types for a text column with a few non-conforming values, in order of preference.
_CANDIDATE_TYPE_BITS = {
    "boolean": FLAG,
    "numeric": NUMBER,
    **{f"layout_{layout}": bit for layout, bit in LAYOUT_BITS.items()},
}


def aggregate_type_tests(tests_sql: str = CELL_TYPE_TESTS) -> Column:
    """Return the aggregate `tests`: a bitmask of the type tests that every cell in a group passes."""
    return F.bit_and(F.expr(tests_sql)).alias("tests")


def type_class_sql(kind_sql: str) -> str:
    """Build SQL that maps a kind to its type class (numeric, string, datetime, boolean or other)."""
    return switch(
        kind_sql,
        {
            kind: quote_text(type_class)
            for kind, type_class in TYPE_CLASS_BY_KIND.items()
        },
    )


def resolve_types(df: DataFrame) -> DataFrame:
    """Derive `dtype`, `semantic_dtype`, `target_type` and `layout` from `kind` and the aggregated `tests`."""
    layout_cases = " ".join(
        f"WHEN {has_flag('tests', bit)} THEN {layout}"
        for layout, bit in LAYOUT_BITS.items()
    )
    target_type_sql = f"""
        CASE WHEN tests IS NULL OR {has_flag("tests", FLAG)} THEN 'boolean'
             WHEN {has_flag("tests", BLANK)} THEN 'string'
             WHEN {has_flag("tests", INTEGER)} THEN 'bigint'
             WHEN {has_flag("tests", NUMBER)} THEN 'double'
             WHEN tests != 0 THEN 'timestamp'
             ELSE kind END"""
    return (
        df.selectExpr(
            "*",
            f"{target_type_sql} AS target_type",
            f"CASE {layout_cases} END AS layout",
        )
        .selectExpr(
            "*",
            f"{type_class_sql('kind')} AS dtype",
            f"{type_class_sql('target_type')} AS semantic_dtype",
        )
        .drop("tests")
    )


def infer_types(cells: DataFrame) -> DataFrame:
    """Return one row per column with its types and non-missing count (`present`), without shuffling values."""
    keys = get_key_columns(cells)
    test_results = cells.groupBy(*keys, "kind").agg(
        aggregate_type_tests(), F.expr(count_where(IS_PRESENT)).alias("present")
    )
    return resolve_types(test_results).select(
        *keys, "dtype", "semantic_dtype", "target_type", "layout", "present"
    )


def convert_cells(cells: DataFrame) -> DataFrame:
    """Convert cells using their column's `target_type` and `layout`, which must already be attached.

    Blank numeric text and invalid dates become missing. Distinct strings may convert to the same value.
    """
    needs_parsing = "kind = 'string' AND target_type != 'string'"
    whole_by_type = {
        "boolean": f"bigint({parsing.parse_flag('text')})",
        "bigint": parsing.parse_integer("text"),
        "timestamp": parsing.parse_micros("text", "layout"),
    }
    measure_by_type = {
        "double": parsing.parse_double("text"),
        "timestamp": times.epoch_units("whole", times.MICROS_PER_SECOND),
    }
    cells = cells.withColumn(
        "whole",
        F.expr(f"IF({needs_parsing}, {switch('target_type', whole_by_type)}, whole)"),
    )
    cells = cells.withColumn(
        "measure",
        F.expr(
            f"IF({needs_parsing}, {switch('target_type', measure_by_type, 'whole')}, measure)"
        ),
    )
    return retype_cells(cells)


def retype_cells(cells: DataFrame) -> DataFrame:
    """Convert cells that need no parsing: values are either left unchanged or cast from numeric to boolean."""
    updated_columns = {
        "text": F.expr("IF(kind = target_type, text, NULL)"),
        "whole": F.expr(
            "IF(kind = 'decimal' AND target_type = 'boolean', bigint(measure), whole)"
        ),
        "kind": F.col("target_type"),
    }
    return cells.withColumns(updated_columns).drop("target_type")


def coerce_cells(cells: DataFrame, types: DataFrame) -> DataFrame:
    """Return the converted cells, with their `layout`, for the columns listed in `types` (from `infer_types`)."""
    join_keys = [key for key in get_key_columns(cells) if key in types.columns]
    typed = join_to_cells(
        cells, Lookup(types.select(*join_keys, "target_type", "layout"), join_keys)
    )
    return convert_cells(typed).select(
        *get_key_columns(cells), *VALUE_COLUMNS, "n", "layout"
    )


def coerce_table(table: DataFrame, types: DataFrame) -> DataFrame:
    """Cast every column to its inferred type in `types` (from `infer_types`). NaN becomes null."""
    schema = source_columns(table.schema)
    types_by_column = {row.column_name: row for row in types.take(len(schema))}
    return table.selectExpr(
        *(
            f"{_conversion_sql(column, types_by_column[name])} AS {column.quoted}"
            for name, column in schema.items()
        )
    )


def _conversion_sql(column: SourceColumn, type_info: Row) -> str:
    value = column.quoted
    if type_info.target_type == column.kind:
        return (
            f"IF(isnan({value}), NULL, {value})" if column.kind == "double" else value
        )
    if not type_info.present:
        return "boolean(NULL)"
    if column.kind != "string":
        return f"{value} = 1"
    if type_info.target_type == "timestamp":
        return times.from_micros(parsing.parse_micros(value, str(type_info.layout)))
    parsers = {
        "boolean": parsing.parse_flag,
        "bigint": parsing.parse_integer,
        "double": parsing.parse_double,
    }
    return parsers[type_info.target_type](value)


def find_type_blockers(cells: DataFrame, min_pass_rate: float = 0.8) -> DataFrame:
    """Find text columns where at least `min_pass_rate` of the values, but not all, match one other type.

    Returns the `candidate` type, its `pass_share`, the number of non-conforming values as `blocker_count` and
    the most frequent of them as `top_blocker`. Only non-conforming values are shuffled.
    """
    keys = get_key_columns(cells)
    text_cells = cells.filter(f"kind = 'string' AND {IS_PRESENT}")
    has_number = (
        f"bool_or({has_flag('tests', NUMBER)} AND NOT {has_flag('tests', BLANK)})"
    )

    def build_score_sql(preference: int, name: str, bit: int) -> str:
        pass_count = count_where(has_flag("tests", bit))
        pass_count = (
            f"IF({has_number}, {pass_count}, 0)" if bit == NUMBER else pass_count
        )
        return struct_expr(
            passed=pass_count,
            earlier=str(-preference),
            candidate=quote_text(name),
            bit=str(bit),
        )

    scores_sql = array_expr(
        build_score_sql(index, *candidate)
        for index, candidate in enumerate(_CANDIDATE_TYPE_BITS.items())
    )
    candidate_lookup = Lookup(
        text_cells.selectExpr("*", f"{CELL_TYPE_TESTS} AS tests")
        .groupBy(*keys)
        .agg(
            F.expr(f"array_max({scores_sql})").alias("best"), F.sum("n").alias("total")
        )
        .selectExpr(
            *keys,
            "best.candidate",
            "best.bit",
            "best.passed / total AS pass_share",
            "total - best.passed AS blocker_count",
        )
        .filter((F.col("pass_share") >= min_pass_rate) & (F.col("blocker_count") > 0)),
        keys,
    )
    failing_cells = join_to_cells(text_cells, candidate_lookup).filter(
        f"({CELL_TYPE_TESTS}) & bit = 0"
    )
    blocker_counts = failing_cells.groupBy(
        *keys, F.col("text").alias("top_blocker")
    ).agg(F.sum("n").alias("n"))
    top_blockers = top_per_group(
        blocker_counts, keys, [F.desc("n"), "top_blocker"], 1
    ).select(*keys, "top_blocker")
    return null_safe_join(candidate_lookup.facts.drop("bit"), top_blockers, keys)


def compute_type_history(
    period_stats: DataFrame, keys: list[str], period_column: str
) -> DataFrame:
    """Track each column's type drift from its `kind`, aggregated `tests` and `cell_count` per period.

    Returns its `first_type`, its current `semantic_dtype`, the first period in which the cumulative type
    differed from `first_type` (`changed_on`) and its total `cell_count`.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(period_column)
    cumulative_types = resolve_types(
        period_stats.withColumn("tests", F.bit_and("tests").over(cumulative_window))
    )
    return (
        cumulative_types.withColumn(
            "first_type", F.first("semantic_dtype").over(cumulative_window)
        )
        .groupBy(*keys, "first_type")
        .agg(
            F.max_by("semantic_dtype", period_column).alias("semantic_dtype"),
            F.expr(
                f"min(IF(semantic_dtype != first_type, {period_column}, NULL))"
            ).alias("changed_on"),
            F.sum("cell_count").alias("cell_count"),
        )
    )
