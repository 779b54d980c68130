"""Validate value counts against any number of rules. Rules stay in a DataFrame and are joined to the values."""

from collections.abc import Set
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulewright.functions import moments
from rulewright.functions.sql import is_one_of, switch
from rulewright.functions.text import shape_example
from rulewright.operators.common.anchors import with_anchors
from rulewright.operators.common.lookup import Lookup, lookup_join, null_safe_join
from rulewright.operators.profiling.cells import (
    IS_PRESENT,
    SHAPE,
    VALUE_COLUMNS,
    join_to_cells,
    compact_counts,
    count_values,
    get_key_columns,
    text_form,
)
from rulewright.operators.rules.catalog import (
    DEFAULT_BAND,
    band_error_sql,
    validate_rule_definitions,
)
from rulewright.operators.rules.fitting import (
    ANCHORED_RULES,
    RULE_AGGREGATES,
    SUMMARY_RULES,
    summarize_columns,
    get_top_values,
)
from rulewright.sources.scratch import materialize
from rulewright.vocabulary import (
    AGGREGATE_RULES,
    COLUMN_KEY,
    ROW_RULES,
    RULE_TYPES,
    SET_RULES,
    VALUE_RULES,
)

EVIDENCE_ROWS = 10

_DUPLICATE_RATE = "try_divide(present_count - distinct_count, present_count)"
_IS_ROW_RULE = is_one_of("rule_type", ROW_RULES)
_IS_SET_RULE = is_one_of("rule_type", SET_RULES)
_COUNT_AGGREGATES = {
    "row_count": "sum(n)",
    "present_count": moments.count_where(IS_PRESENT),
    "distinct_count": "count(measure)",
}
_CHECK_AGGREGATES = _COUNT_AGGREGATES | {"repeated_count": "count_if(n > 1)"}
_COMPACTED_CHECK_AGGREGATES = _COUNT_AGGREGATES | {
    "distinct_count": "sum(distinct_count)",
    "repeated_count": "sum(repeated_count)",
}
_SCALAR_PARAMETERS = ("rho_num", "rho_micros", "rho_text")


def _shared_column_keys(cells: DataFrame, rules: DataFrame) -> list[str]:
    return [key for key in COLUMN_KEY if key in cells.columns and key in rules.columns]


def count_values_for_rules(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Count values for the columns that have rules, keeping only string lengths where no rule needs the text."""
    keys = _shared_column_keys(cells, rules)
    requirements = rules.groupBy(*keys).agg(
        F.bool_or(F.col("rule_type").isin(*VALUE_RULES)).alias("reads_text")
    )
    required_cells = join_to_cells(cells, Lookup(requirements, keys)).withColumn(
        "text", F.expr("IF(reads_text, text, NULL)")
    )
    return count_values(required_cells.drop("reads_text"))


def compact_counts_for_rules(counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Compact each column's counts to what its rules need: values for sets, shapes for patterns, otherwise lengths.

    Columns without rules are dropped. `wanted` lists the column's rule types that are fitted to these rows.
    The others are fitted from `summarize_rule_columns`.
    """
    keys = _shared_column_keys(counts, rules)
    rule_type = F.col("rule_type")
    requirements = rules.groupBy(*keys).agg(
        F.bool_or(rule_type.isin(*SET_RULES)).alias("reads_text"),
        F.bool_or(rule_type.isin(*SUMMARY_RULES)).alias("needs_summary"),
        F.collect_set(F.when(~rule_type.isin(*SUMMARY_RULES), rule_type)).alias(
            "wanted"
        ),
    )
    surrogate_sql = f"""
        CASE WHEN reads_text THEN text
             WHEN array_contains(wanted, 'matches_pattern') THEN {shape_example("text")} END"""
    return compact_counts(lookup_join(counts, requirements, keys), surrogate_sql)


def summarize_rule_columns(
    counts: DataFrame, condensed: DataFrame, *, for_checks: bool
) -> DataFrame:
    """Compute the aggregates used to fit rules, for each column from `compact_counts_for_rules` that needs them.

    With `for_checks`, the result is materialized and also includes count statistics for the other columns.
    Deviations are summed over the uncompacted counts, because with compacted counts their floating-point
    rounding would depend on the column's other rules.
    """
    keys = get_key_columns(counts)
    set_size = F.expr("sum(IF(reads_text, distinct_count, NULL))").alias(
        "distinct_values"
    )
    values = with_anchors(
        counts, keys, set_size, source=condensed.filter("needs_summary")
    )
    summary = summarize_columns(values, keys, SUMMARY_RULES, **_CHECK_AGGREGATES)
    if not for_checks:
        return summary
    count_aggregates = (
        F.expr(sql).alias(name) for name, sql in _COMPACTED_CHECK_AGGREGATES.items()
    )
    other_column_stats = (
        condensed.filter("NOT needs_summary")
        .groupBy(*keys, "kind")
        .agg(*count_aggregates)
    )
    return materialize(
        summary.unionByName(other_column_stats, allowMissingColumns=True)
    )


def check_counts(
    counts: DataFrame,
    rules: DataFrame,
    band: float = DEFAULT_BAND,
    rule_types: Set[str] = frozenset(RULE_TYPES),
    *,
    sets: DataFrame | None = None,
    condensed: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Evaluate rules against materialized value counts, separately for each slice the counts are keyed by.

    Adds `problem` (see `validate_rule_definitions`), `row_count`, `repeated_count`, `violation_count` for row rules,
    `actual_value` for aggregate rules, and `error_rate`. Pass the `rule_types` in use to skip work for the others.

    If `sets` is given, set members are read from it. It holds the same rules and avoids copying each set per slice.
    If `condensed` (the materialized result of `compact_counts`) is given, only set rules read the full counts.
    If `summary` (from `summarize_rule_columns`) is given, its aggregates are reused instead of recomputed.
    """
    keys = get_key_columns(counts)
    column_stats = _compute_column_stats(counts, rule_types, condensed, summary)
    actual_sql = switch(
        "rule_type", {rule_type: rule_type for rule_type in AGGREGATE_RULES}
    )
    column_rate_sql = f"""
        CASE WHEN rule_type = 'values_are_unique' THEN {_DUPLICATE_RATE}
             WHEN {is_one_of("rule_type", AGGREGATE_RULES)} THEN {band_error_sql("actual_value", "rho_num", band)} END"""
    # Use and drop the statistics here to avoid carrying them all through the next join on every rule.
    results = (
        validate_rule_definitions(
            null_safe_join(
                rules, column_stats, _shared_column_keys(counts, rules), "left"
            )
        )
        .selectExpr(
            "*",
            f"IF(problem IS NULL, nanvl({actual_sql}, NULL) + 0D, NULL) AS actual_value",
        )
        .selectExpr("*", f"{column_rate_sql} AS _column_rate")
        .drop(*AGGREGATE_RULES, "kind", "present_count", "distinct_count")
    )
    if rule_types.isdisjoint(ROW_RULES):
        results = results.withColumn("violation_count", F.lit(0))
    else:
        results = materialize(results)
        violations = count_violations(
            counts, results.filter("problem IS NULL"), sets=sets, condensed=condensed
        )
        results = null_safe_join(
            results,
            violations.drop("row_count", "error_rate"),
            [*keys, "rule_id"],
            "left",
        )
    error_rate_sql = (
        f"IF({_IS_ROW_RULE}, try_divide(violation_count, row_count), _column_rate)"
    )
    return results.selectExpr(
        "* EXCEPT (_column_rate, rho_micros, actual_value)",
        "actual_value",
        f"IF(problem IS NULL, {error_rate_sql}, NULL) AS error_rate",
    )


def _compute_column_stats(
    counts: DataFrame,
    rule_types: Set[str],
    condensed: DataFrame | None,
    summary: DataFrame | None,
) -> DataFrame:
    """Return each column's kind, count statistics and the aggregates for `rule_types`, named by rule type."""
    keys = get_key_columns(counts)
    if summary is not None:
        return summary.select(*keys, "kind", *_CHECK_AGGREGATES, *RULE_AGGREGATES)
    rule_aggregates = {
        name: sql if name in rule_types else "double(NULL)"
        for name, sql in RULE_AGGREGATES.items()
    }
    values, count_aggregates = (
        (counts, _CHECK_AGGREGATES)
        if condensed is None
        else (condensed, _COMPACTED_CHECK_AGGREGATES)
    )
    if rule_types & ANCHORED_RULES:
        values = with_anchors(values, keys)
    return values.groupBy(*keys, "kind").agg(
        *(
            F.expr(sql).alias(name)
            for name, sql in (count_aggregates | rule_aggregates).items()
        )
    )


def count_violations(
    counts: DataFrame,
    rules: DataFrame,
    *,
    sets: DataFrame | None = None,
    condensed: DataFrame | None = None,
) -> DataFrame:
    """Compute `row_count`, `violation_count` and `error_rate` for each slice and row rule.

    `counts` must be materialized and `rules` must have passed `validate_rule_definitions`.
    For `sets` and `condensed`, see `check_counts`.
    """
    keys = get_key_columns(counts)
    sets = rules if sets is None else sets
    # Rules that share an ID are summed, so a set's members must be counted once per occurrence of its ID.
    id_count = F.count("*").over(
        Window.partitionBy(*_get_join_keys(counts, rules), "rule_id")
    )
    set_rules = rules.filter(_IS_SET_RULE).withColumn("_copies", id_count)
    row_rules = set_rules.unionByName(
        rules.filter(f"NOT {_IS_SET_RULE}"), allowMissingColumns=True
    )
    rule_lookup = _build_row_rule_lookup(counts, row_rules, "_copies")
    evaluated = _with_violations(
        counts if condensed is None else condensed.select(*counts.columns), rule_lookup
    )
    if rule_lookup.is_broadcast:
        # Filtering out columns without a set rule is only worthwhile if it needs no shuffle.
        counts = rule_lookup.derive(lambda df: df.filter(_IS_SET_RULE)).attach_to(
            counts, "left_semi"
        )
    allowed_counts = _count_allowed_values(
        counts, get_set_members(sets, _get_join_keys(counts, sets))
    )
    violation_count = F.expr(
        "sum(violations) - coalesce(max(_copies) * sum(_allowed), 0)"
    )
    return (
        evaluated.unionByName(allowed_counts, allowMissingColumns=True)
        .groupBy(*keys, "rule_id")
        .agg(F.sum("n").alias("row_count"), violation_count.alias("violation_count"))
        .selectExpr("*", "try_divide(violation_count, row_count) AS error_rate")
    )


def get_top_violating_values(
    counts: DataFrame, rules: DataFrame, limit: int = EVIDENCE_ROWS
) -> DataFrame:
    """Return the most frequent violating values for each row rule, with their count as `cnt`.

    `counts` must be materialized and `rules` must have passed `validate_rule_definitions`.
    """
    rule_lookup = _build_row_rule_lookup(counts, rules)
    flagged = _with_violations(counts, rule_lookup).filter("violations > 0")
    # Check set membership with an anti join on the value.
    candidates = flagged.filter(_IS_SET_RULE).selectExpr(
        "*", f"{text_form()} AS allowed_value"
    )
    members = get_set_members(rules, rule_lookup.keys)
    set_violations = null_safe_join(candidates, members, members.columns, "left_anti")
    violations = flagged.filter(f"NOT {_IS_SET_RULE}").unionByName(
        set_violations.drop("allowed_value")
    )
    top_values = get_top_values(violations.drop("rule_type", "violations"), limit)
    return top_values.selectExpr("rule_id", "place", "value_text", "n AS cnt")


def _get_join_keys(counts: DataFrame, rules: DataFrame) -> list[str]:
    return [key for key in get_key_columns(counts) if key in rules.columns]


def _build_row_rule_lookup(
    counts: DataFrame, rules: DataFrame, *extra_columns: str
) -> Lookup:
    """Build a lookup of the row rules, without their set parameters, to join to the counts."""
    join_keys = _get_join_keys(counts, rules)
    return Lookup(
        rules.filter(_IS_ROW_RULE).select(
            *join_keys, "rule_id", "rule_type", *_SCALAR_PARAMETERS, *extra_columns
        ),
        join_keys,
    )


def _with_violations(counts: DataFrame, rule_lookup: Lookup) -> DataFrame:
    """Join each value to its column's row rules and add `violations`: `n` if it violates the rule, otherwise 0.

    Set rules flag every non-missing value here. The caller must exclude the set's members.
    """
    violation_conditions = {
        "min_in_range": "IF(kind = 'timestamp', whole < rho_micros, measure < rho_num)",
        "max_in_range": "IF(kind = 'timestamp', whole > rho_micros, measure > rho_num)",
        "values_are_not_empty": f"NOT {IS_PRESENT}",
        **dict.fromkeys(("values_are_empty", *SET_RULES), IS_PRESENT),
        "matches_pattern": f"{IS_PRESENT} AND {SHAPE} != rho_text",
    }
    violations_sql = (
        f"IF({switch('rule_type', violation_conditions)}, n, 0) AS violations"
    )
    return (
        rule_lookup.attach_to(counts)
        .selectExpr("*", violations_sql)
        .drop(*_SCALAR_PARAMETERS)
    )


def _count_allowed_values(counts: DataFrame, members: DataFrame) -> DataFrame:
    """Return each value's count, as `_allowed`, for every `rule_id` whose set contains it (see `get_set_members`).

    Each value is shuffled once, regardless of how many set rules its column has.
    """
    # A struct join key is null-safe and, unlike `null_safe_join`, lets the join reuse the window's shuffle and sort.
    column_key_sql = f"struct({', '.join(_get_join_keys(counts, members))}) AS _column"
    join_keys = ["allowed_value", "_column"]
    dedup_window = Window.partitionBy(*join_keys).orderBy("rule_id")
    distinct_members = (
        members.selectExpr(column_key_sql, "allowed_value", "rule_id")
        .withColumn(
            "is_repeat", F.row_number().over(dedup_window) > F.rank().over(dedup_window)
        )
        .filter("NOT is_repeat")
        .drop("is_repeat")
    )
    slice_keys = [key for key in get_key_columns(counts) if key not in members.columns]
    values = counts.filter(IS_PRESENT).selectExpr(
        column_key_sql, *slice_keys, f"{text_form()} AS allowed_value", "n AS _allowed"
    )
    # Force a sort-merge join: both sides grow with the data and are far larger in memory than Spark's
    # estimates, which are based on file size.
    return values.join(distinct_members.hint("merge"), join_keys).select(
        "_column.*", *slice_keys, "rule_id", "_allowed"
    )


def get_set_members(rules: DataFrame, keys: list[str]) -> DataFrame:
    """Return `keys`, `rule_id` and each `allowed_value` of the set rules, whether inline or in a domain table."""
    rules = rules.filter(_IS_SET_RULE)
    member_dfs = [
        rules.selectExpr(*keys, "rule_id", "explode(rho_set) AS allowed_value")
    ]
    # This collect is small: there is one domain table per suggestion run, regardless of the number of rules.
    for (domain_path,) in rules.select("rho_domain").dropna().distinct().collect():
        domain = rules.sparkSession.read.parquet(domain_path)
        domain_rules = rules.filter(F.col("rho_domain") == domain_path)
        join_keys = _shared_column_keys(domain, domain_rules)
        rule_ids = domain_rules.select(*dict.fromkeys([*keys, *join_keys]), "rule_id")
        member_dfs.append(
            lookup_join(domain, rule_ids, join_keys).select(
                *keys, "rule_id", "allowed_value"
            )
        )
    return reduce(DataFrame.unionByName, member_dfs).filter("allowed_value IS NOT NULL")


def compute_duplicate_rates(counts: DataFrame) -> DataFrame:
    """Compute each column's `present_count`, `distinct_count` and duplicate rate (`error_rate`)."""
    totals = counts.groupBy(*get_key_columns(counts)).agg(
        *(F.expr(sql).alias(name) for name, sql in _COUNT_AGGREGATES.items())
    )
    return totals.selectExpr("*", f"{_DUPLICATE_RATE} AS error_rate").drop("row_count")


def repeated_values(
    counts: DataFrame, rules: DataFrame, limit: int = EVIDENCE_ROWS
) -> DataFrame:
    """Return the most frequent duplicates for each uniqueness rule, treating all missing values as one value."""
    keys = _shared_column_keys(counts, rules)
    uniqueness_rules = rules.filter("rule_type = 'values_are_unique'").select(
        *keys, "rule_id"
    )
    top_duplicates = get_top_values(counts.filter("n > 1"), limit)
    return null_safe_join(uniqueness_rules, top_duplicates, keys).selectExpr(
        "rule_id", "place", "value_text", "n AS cnt"
    )


def with_evidence_size(results: DataFrame, limit: int = EVIDENCE_ROWS) -> DataFrame:
    """Add `sample_rows`, the number of evidence rows for each rule, to the results of `check_counts`."""
    evidence_count_sql = f"""
        CASE WHEN rule_type = 'values_are_unique' THEN repeated_count
             WHEN {is_one_of("rule_type", AGGREGATE_RULES)} THEN 1
             ELSE violation_count END"""
    return results.filter("row_count IS NOT NULL").selectExpr(
        "*", f"int(least({evidence_count_sql}, {limit})) AS sample_rows"
    )


def find_out_of_domain_values(counts: DataFrame, domains: DataFrame) -> DataFrame:
    """Find non-missing values outside their column's domain. Columns without a domain are not checked.

    Returns each `value_text`, its `violation_count` and the column-level `error_rate`.
    """
    keys = get_key_columns(counts)
    values = counts.filter(IS_PRESENT).selectExpr(
        *keys, f"{text_form()} AS allowed_value", "n"
    )
    out_of_domain = materialize(
        null_safe_join(values, domains, [*keys, "allowed_value"], "left_anti")
    )
    row_counts = null_safe_join(
        counts.groupBy(*keys).agg(F.sum("n").alias("rows")),
        domains.select(*keys).distinct(),
        keys,
    )
    totals = null_safe_join(
        row_counts, out_of_domain.groupBy(*keys).agg(F.sum("n").alias("bad")), keys
    )
    return lookup_join(out_of_domain, totals, keys).selectExpr(
        *keys,
        "allowed_value AS value_text",
        "n AS violation_count",
        "bad / rows AS error_rate",
    )
