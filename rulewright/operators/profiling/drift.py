"""Detect drift by comparing column profiles across two periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.operators.profiling.cells import get_key_columns
from rulewright.operators.profiling.metrics import get_metrics_by_name
from rulewright.operators.profiling.profiler import profile_cells

DRIFT_METRICS = (
    "value_absent",
    "unique_values",
    "unique_pattern_count",
    "discrete_entropy",
    "median",
    "average_string_length",
)


def compute_profile_drift(
    cells: DataFrame, is_later_col: str, metrics: Sequence[str] = DRIFT_METRICS
) -> DataFrame:
    """Profile the two periods defined by the boolean key `is_later_col` and compare their metrics.

    Returns one row per column and metric. `column_status` is 'new' if the early period has no cells, 'silent'
    if the later period has none, 'retyped' if the semantic type changed, and otherwise 'same_type'.
    """
    keys = [key for key in get_key_columns(cells) if key != is_later_col]
    profile_struct = f"struct(semantic_dtype, {', '.join(metrics)})"
    status_sql = """
        CASE WHEN early IS NULL THEN 'new'
             WHEN later IS NULL THEN 'silent'
             WHEN early.semantic_dtype != later.semantic_dtype THEN 'retyped'
             ELSE 'same_type' END"""
    stack_args = ", ".join(
        f"'{metric}', early.{metric}, later.{metric}" for metric in metrics
    )
    return (
        profile_cells(cells, get_metrics_by_name(*metrics))
        .groupBy(*keys)
        .agg(
            F.expr(f"max({profile_struct}) FILTER (WHERE NOT {is_later_col})").alias(
                "early"
            ),
            F.expr(f"max({profile_struct}) FILTER (WHERE {is_later_col})").alias(
                "later"
            ),
        )
        .selectExpr(
            "*",
            f"stack({len(metrics)}, {stack_args}) AS (metric, early_value, later_value)",
        )
        .selectExpr(
            *keys,
            "metric",
            f"{status_sql} AS column_status",
            "early.semantic_dtype AS early_type",
            "later.semantic_dtype AS later_type",
            "early_value",
            "later_value",
        )
    )
