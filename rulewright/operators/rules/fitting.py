"""Fit rule parameters to the non-missing values of each column."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.functions import moments, times
from rulewright.functions.columns import SourceColumn, source_columns
from rulewright.functions.sql import (
    array_expr,
    finite_or_null,
    quote_text,
    struct_expr,
    switch,
    string_array_expr,
)
from rulewright.functions.text import time_text
from rulewright.operators.common.anchors import with_anchors
from rulewright.operators.common.lookup import lookup_join, null_safe_join
from rulewright.operators.common.ranking import top_per_group
from rulewright.operators.profiling.cells import (
    IS_PRESENT,
    SORT_KEY,
    count_shapes,
    get_min_max_cells,
    get_key_columns,
    text_form,
)
from rulewright.operators.rules.catalog import MAX_LISTED_VALUES
from rulewright.vocabulary import RULE_TYPES

TOP_N = 5

# SQL used to fit and check each aggregate rule. Those in `ANCHORED_RULES` require `with_anchors` first.
RULE_AGGREGATES = {
    "avg_in_range": moments.mean("measure"),
    "sum_in_range": moments.total("measure"),
    "median_in_range": moments.median("measure"),
    "std_dev_in_range": f"sqrt({moments.variance('measure', sample=True)})",
}
ANCHORED_RULES = {"median_in_range", "std_dev_in_range"}

_TOP_RULES = {"top_N_values_in_set": TOP_N, "most_frequent_value_in_set": 1}
_TWO_PASS_RULES = {*ANCHORED_RULES, "values_in_set"}

# Rule types fitted from a single aggregate per column.
SUMMARY_RULES = [
    rule for rule in RULE_TYPES if rule not in (*_TOP_RULES, "matches_pattern")
]

# These need only one scan, so they can use raw cells instead of materialized value counts.
ONE_PASS_RULES = set(RULE_TYPES) - {*_TOP_RULES, *_TWO_PASS_RULES, "matches_pattern"}


def fit_rules(counts: DataFrame, rule_types: Sequence[str] = RULE_TYPES) -> DataFrame:
    """Fit `rule_types` to every column in the materialized value counts.

    Returns the column keys, `rule_type`, `rho_num`, `rho_text`, `rho_set` and `set_size`. Sets larger
    than `MAX_LISTED_VALUES` have a size but no value list. A rule is omitted if the column lacks the
    values it needs, if it is an aggregate rule on timestamps, or if its parameter is not finite.
    """
    rule_dfs = [
        fitter(counts, requested_types)
        for fitter, supported_types in _FITTERS.items()
        if (
            requested_types := [
                rule_type for rule_type in rule_types if rule_type in supported_types
            ]
        )
    ]
    return reduce(DataFrame.unionByName, rule_dfs)


def fit_selected_rules(
    counts: DataFrame, selected: DataFrame, summary: DataFrame | None = None
) -> DataFrame:
    """Fit only the (column, `rule_type`) pairs in `selected`, preserving its other columns.

    `fitted` is false for pairs that cannot be fitted. Top values and shapes are computed only for columns
    whose rules need them. Passing a `summary` from `summarize_columns` for all rule types saves two passes.
    If `counts` already lists the requested rule types in a `wanted` column, the lookup join is skipped.
    """
    keys = get_key_columns(counts.drop("wanted"))
    requested_types = selected.groupBy(*keys).agg(
        F.collect_set("rule_type").alias("wanted")
    )
    selected_counts = (
        counts
        if "wanted" in counts.columns
        else lookup_join(counts, requested_types, keys)
    )
    rule_dfs = []
    for fitter, supported_types in _FITTERS.items():
        fitter_counts = selected_counts.filter(
            f"arrays_overlap(wanted, {string_array_expr(supported_types)})"
        ).drop("wanted")
        rule_dfs.append(
            fitter(fitter_counts, supported_types, summary)
            if fitter is _fit_summaries
            else fitter(fitter_counts, supported_types)
        )
    fitted = reduce(DataFrame.unionByName, rule_dfs).withColumn("fitted", F.lit(True))
    return null_safe_join(selected, fitted, [*keys, "rule_type"], "left").fillna(
        False, ["fitted"]
    )


def _unpivot_rules(
    column_stats: DataFrame, keys: list[str], parameters: dict[str, dict[str, str]]
) -> DataFrame:
    """Unpivot to one row per column and rule type, dropping rules without a parameter."""
    rule_structs = [
        struct_expr(
            rule_type=quote_text(rule_type),
            rho_num=finite_or_null(param_exprs.get("rho_num", "double(NULL)")),
            rho_text=param_exprs.get("rho_text", "string(NULL)"),
            rho_set=param_exprs.get("rho_set", "CAST(NULL AS ARRAY<STRING>)"),
            set_size=f"bigint({param_exprs.get('set_size', 'NULL')})",
        )
        for rule_type, param_exprs in parameters.items()
    ]
    fitted = column_stats.selectExpr(*keys, f"inline({array_expr(rule_structs)})")
    return fitted.filter("rho_num IS NOT NULL OR rho_text IS NOT NULL OR set_size > 0")


def summarize_columns(
    counts: DataFrame,
    keys: list[str],
    rule_types: Sequence[str],
    **extra_aggregates: str,
) -> DataFrame:
    """Return one row per column with the aggregates needed to fit `rule_types`, plus any extra SQL aggregates.

    Medians and standard deviations require `with_anchors` to be applied to `counts` first. Set members
    are collected only when `distinct_values` is at most `MAX_LISTED_VALUES`.
    """
    aggregates = extra_aggregates | {
        "least": "min(measure)",
        "greatest": "max(measure)",
        "earliest": "min(whole)",
        "latest": "max(whole)",
        **{
            rule_type: sql
            for rule_type, sql in RULE_AGGREGATES.items()
            if rule_type in rule_types
        },
    }
    if "values_in_set" in rule_types:
        is_listed = f"{IS_PRESENT} AND distinct_values <= {MAX_LISTED_VALUES}"
        aggregates |= {
            "set_size": "count(measure)",
            "members": f"collect_list(IF({is_listed}, {SORT_KEY}, NULL))",
        }
    return counts.groupBy(*keys, "kind").agg(
        *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )


def _fit_summaries(
    counts: DataFrame, rule_types: list[str], summary: DataFrame | None = None
) -> DataFrame:
    """Fit the rules whose parameter is a single aggregate per column."""
    keys = get_key_columns(counts)
    if summary is None:
        if _TWO_PASS_RULES.intersection(rule_types):
            counts = with_anchors(
                counts, keys, F.count("measure").alias("distinct_values")
            )
        summary = summarize_columns(counts, keys, rule_types)

    def build_numeric_param(aggregate: str) -> dict[str, str]:
        return {"rho_num": f"IF(kind = 'timestamp', NULL, {aggregate})"}

    def build_timestamp_param(micros: str) -> dict[str, str]:
        return {
            "rho_text": f"IF(kind = 'timestamp', {time_text(times.from_micros(micros))}, NULL)"
        }

    members_sql = f"transform(sort_array(members), member -> {text_form('member')})"
    parameters = {
        "min_in_range": build_numeric_param("least")
        | build_timestamp_param("earliest"),
        "max_in_range": build_numeric_param("greatest")
        | build_timestamp_param("latest"),
        **{rule_type: build_numeric_param(rule_type) for rule_type in RULE_AGGREGATES},
        "values_are_not_empty": {"rho_num": "1D"},
        "values_are_empty": {"rho_num": "0D"},
        "values_are_unique": {"rho_num": "1D"},
        "values_in_set": {
            "rho_set": f"IF(size(members) > 0, {members_sql}, NULL)",
            "set_size": "set_size",
        },
    }
    return _unpivot_rules(
        summary, keys, {rule_type: parameters[rule_type] for rule_type in rule_types}
    )


def _fit_top_values(counts: DataFrame, rule_types: list[str]) -> DataFrame:
    keys = get_key_columns(counts)
    ranked_values = F.expr(
        "sort_array(collect_list(struct(place, value_text))).value_text"
    ).alias("commonest")
    top_value_exprs = {
        rule_type: f"slice(commonest, 1, {_TOP_RULES[rule_type]})"
        for rule_type in rule_types
    }
    return _unpivot_rules(
        get_top_values(counts.filter(IS_PRESENT)).groupBy(*keys).agg(ranked_values),
        keys,
        {
            rule_type: {"rho_set": values, "set_size": f"size({values})"}
            for rule_type, values in top_value_exprs.items()
        },
    )


def _fit_pattern(counts: DataFrame, rule_types: list[str]) -> DataFrame:
    shapes = get_dominant_shapes(count_shapes(counts))
    return _unpivot_rules(
        shapes,
        get_key_columns(counts),
        dict.fromkeys(rule_types, {"rho_text": "shape"}),
    )


_FITTERS = {
    _fit_summaries: SUMMARY_RULES,
    _fit_top_values: list(_TOP_RULES),
    _fit_pattern: ["matches_pattern"],
}


def get_top_values(counts: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return each column's most frequent values as `place`, `value_text` and `n`. Ties go to the smaller value."""
    keys = get_key_columns(counts)
    top_values = top_per_group(counts, keys, [F.desc("n"), F.expr(SORT_KEY)], limit)
    return top_values.selectExpr(*keys, "place", f"{text_form()} AS value_text", "n")


def get_dominant_shapes(shape_counts: DataFrame) -> DataFrame:
    """Return each column's most frequent `shape` and its count `n` from `count_shapes`. Ties go to the smaller shape."""
    keys = [name for name in shape_counts.columns if name not in ("shape", "n")]
    return top_per_group(shape_counts, keys, [F.desc("n"), "shape"], 1).drop("place")


def compute_pattern_coverage(cells: DataFrame) -> DataFrame:
    """Return each column's pattern rule (`rho_text`) with its `match_count` and `error_rate` on `cells`."""
    keys = get_key_columns(cells)
    totals = cells.groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.expr(moments.count_where(IS_PRESENT)).alias("present"),
    )
    return null_safe_join(
        get_dominant_shapes(count_shapes(cells)), totals, keys
    ).selectExpr(
        *keys,
        "shape AS rho_text",
        "n AS match_count",
        "(present - n) / rows AS error_rate",
    )


def get_value_domains(counts: DataFrame) -> DataFrame:
    """Return each column's distinct non-missing values as `allowed_value` rows, with no limit on set size."""
    return counts.filter(IS_PRESENT).selectExpr(
        *get_key_columns(counts), f"{text_form()} AS allowed_value"
    )


def with_set_size(domains: DataFrame) -> DataFrame:
    """Add each column's `set_size` to the rows returned by `get_value_domains`."""
    keys = [name for name in domains.columns if name != "allowed_value"]
    return lookup_join(
        domains, domains.groupBy(*keys).agg(F.count("*").alias("set_size")), keys
    )


def fit_exact_bounds(table: DataFrame) -> DataFrame:
    """Fit min and max rules for every column in one scan without a shuffle, keeping full precision in `rho_text`.

    `measure` indicates what the bound applies to: 'value', 'length' (of a string) or 'time'.
    """
    schema = source_columns(table.schema)
    measures = table.selectExpr(
        *(f"{_exact_measure_sql(c)} AS {c.quoted}" for c in schema.values())
    )
    measure_by_kind = {"string": "'length'", "other": "'length'", "timestamp": "'time'"}
    measure = switch(
        "column_name",
        {name: measure_by_kind.get(c.kind, "'value'") for name, c in schema.items()},
    )
    return (
        get_min_max_cells(measures)
        .filter(f"{finite_or_null('measure')} IS NOT NULL")
        .selectExpr(
            "column_name",
            "concat(extreme, '_in_range') AS rule_type",
            f"{measure} AS measure",
            "IF(kind = 'timestamp', NULL, measure) AS rho_num",
            f"{text_form()} AS rho_text",
        )
    )


def _exact_measure_sql(column: SourceColumn) -> str:
    if column.kind in ("string", "other"):
        return f"length({column.value})"
    return f"int({column.value})" if column.kind == "boolean" else column.value
