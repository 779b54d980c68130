"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame

from rulewright.operators.learning.recommender import Recommender
from rulewright.operators.learning.trees import Tree
from rulewright.operators.profiling.cells import LAKE_SCHEMA
from rulewright.sources.tables import create_local_df
from rulewright.vocabulary import RULE_TYPES

RULE_SCHEMA = (
    "rule_id bigint, table_name string, column_name string, rule_type string, confidence double, "
    "rho_num double, rho_text string, rho_set array<string>"
)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def group_rows(rows: Iterable[Mapping], *keys: str) -> dict:
    """Group rows by a single key's value, or by a tuple of values for a composite key."""
    groups = {}
    for row in rows:
        groups.setdefault(
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys), []
        ).append(row)
    return groups


def index(rows: Iterable[Mapping], *keys: str) -> dict:
    """Index rows by key, asserting that the key is unique."""
    groups = group_rows(rows, *keys)
    assert all(len(group) == 1 for group in groups.values()), f"{keys} is not a key"
    return {key: group[0] for key, group in groups.items()}


def create_rules_df(spark, rules: Sequence[tuple], table_name: str = "t") -> DataFrame:
    """Create rules with IDs from 1 from (column, rule type, parameter); the parameter's type selects its rho column."""
    rho_types = (float, str, list)
    rows = [
        (
            rule_id,
            table_name,
            column,
            rule_type,
            None,
            *(rho if isinstance(rho, rho_type) else None for rho_type in rho_types),
        )
        for rule_id, (column, rule_type, rho) in enumerate(rules, 1)
    ]
    return create_local_df(spark, rows, RULE_SCHEMA)


def create_lake_df(spark, loads: Sequence[tuple]) -> DataFrame:
    """Create a lake DataFrame from (table, column, load date, texts) tuples, with a unique row ID per cell."""
    cells = [
        (table, column, day, text)
        for table, column, day, texts in loads
        for text in texts
    ]
    return create_local_df(
        spark, [(row_id, *cell) for row_id, cell in enumerate(cells)], LAKE_SCHEMA
    )


def create_stub_recommender(*rule_types: str) -> Recommender:
    """Create a model that recommends the given rule types for every column and scores all others exactly 0.5."""
    return Recommender(
        [[Tree.leaf(float(rule_type in rule_types))] for rule_type in RULE_TYPES]
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def record_plans(spark, monkeypatch) -> list[str]:
    """Return a list that accumulates the plan of every DataFrame checkpointed or written after this call."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_recording(method):
        def wrapper(df):
            plans.append(get_query_plan(df))
            return method(df)

        return wrapper

    monkeypatch.setattr(
        df_class, "checkpoint", with_plan_recording(df_class.checkpoint)
    )
    monkeypatch.setattr(
        df_class, "write", property(with_plan_recording(df_class.write.fget))
    )
    return plans


@contextmanager
def session_setting(spark, name: str, value: str):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def is_same(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(is_same, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict], expected: Iterable[Mapping], *keys: str
) -> None:
    """Assert that the rows match, ignoring row order and any extra columns in `expected`."""

    def sort_rows(rows):
        return sorted(rows, key=lambda row: [repr(row[key]) for key in keys])

    actual = sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected = sort_rows(expected)
    actual_keys, expected_keys = (
        {repr([row[key] for key in keys]) for row in rows}
        for rows in (actual, expected)
    )
    assert sorted(actual_keys - expected_keys)[:5] == [], "unexpected rows"
    assert sorted(expected_keys - actual_keys)[:5] == [], "missing rows"
    assert len(actual) == len(expected)
    differences = [
        ([actual_row[key] for key in keys], name, value, expected_row[name])
        for actual_row, expected_row in zip(actual, expected)
        for name, value in actual_row.items()
        if not is_same(value, expected_row[name])
    ]
    assert (
        not differences
    ), f"{len(differences)} values differ, such as {differences[:5]}"
