"""Rule recommendation jobs: profile the data, score it with a model, then fit and store the selected rules."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.functions.sql import quote_name
from rulewright.operators.common.lookup import lookup_join
from rulewright.operators.learning.recommender import (
    CONFIDENCE_THRESHOLD,
    Recommender,
    select_rules,
)
from rulewright.operators.profiling.cells import (
    count_table_values,
    count_values,
    get_key_columns,
    lake_cells,
)
from rulewright.operators.profiling.metrics import METRICS, Metric
from rulewright.operators.profiling.profiler import profile_counts
from rulewright.operators.profiling.sampling import SAMPLE_ROWS, sample_rows
from rulewright.operators.rules.catalog import (
    MAX_LISTED_VALUES,
    PARAMETER_TYPES,
    RULE_KEY,
    normalize_rules,
    upsert_rules,
)
from rulewright.operators.rules.checking import (
    check_counts,
    compact_counts_for_rules,
    summarize_rule_columns,
    with_evidence_size,
)
from rulewright.operators.rules.fitting import (
    fit_selected_rules,
    get_value_domains,
    with_set_size,
)
from rulewright.operators.rules.rule_sql import SQL_COLUMNS, export_lake_sql, export_sql
from rulewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_to_parquet,
)
from rulewright.sources.store import Store, StoredTable
from rulewright.vocabulary import RULE_TYPES

log = logging.getLogger(__name__)

_IS_LARGE_SET = f"coalesce(set_size, 0) > {MAX_LISTED_VALUES}"


def select_rule_types(
    profiles: DataFrame, model: Recommender, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return the rule types with confidence above the threshold for each profiled column that has rows."""
    return materialize(select_rules(profiles.filter("row_count > 0"), model, threshold))


def recommend_fitted_rules(
    counts: DataFrame,
    model: Recommender,
    threshold: float = CONFIDENCE_THRESHOLD,
    metrics: Sequence[Metric] = METRICS,
    *,
    selected: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Return the rules with confidence above the threshold, fitted on materialized value counts.

    `metrics` must include the model's features. The model scores type-coerced values, but rules are fitted
    on raw values because that is what they will validate. Rules that cannot be fitted are logged and dropped.
    An empty table produces no rules.

    If `selected` is the output of `select_rule_types`, `counts` only needs the data those rules use.
    For `summary`, see `fit_selected_rules`.
    """
    if selected is None:
        selected = select_rule_types(profile_counts(counts, metrics), model, threshold)
    unfitted_exprs = {
        rule_type: f"IF(rule_type = '{rule_type}' AND NOT fitted, column_name, NULL)"
        for rule_type in RULE_TYPES
    }
    failure_aggs = {
        rule_type: f"struct(count({expr}), min({expr}))"
        for rule_type, expr in unfitted_exprs.items()
    }
    rules, failures = materialize_with_metrics(
        fit_selected_rules(counts, selected, summary), **failure_aggs
    )
    for rule_type, stats in failures.items():
        failure_count, example_column = stats.values()
        if failure_count:
            log.warning(
                "%s cannot be fitted to %d of its recommended columns, such as %s",
                rule_type,
                failure_count,
                example_column,
            )
    return rules.filter("fitted").drop("fitted")


def store_large_sets(rules: DataFrame, counts: DataFrame, store: Store) -> DataFrame:
    """Write value sets too large to inline to `domains`, and set their rules' `rho_domain` to its location."""
    join_keys = get_key_columns(counts)
    large_set_keys = rules.filter(_IS_LARGE_SET).select(*join_keys)
    if large_set_keys.isEmpty():
        return normalize_rules(rules)
    domains = store.table("domains")
    domains.replace(
        get_value_domains(lookup_join(counts, large_set_keys, join_keys, "left_semi"))
    )
    return normalize_rules(
        rules.withColumn(
            "rho_domain", F.when(F.expr(_IS_LARGE_SET), domains.location())
        )
    )


def to_rule_table(rules: DataFrame, counts: DataFrame, store: Store) -> DataFrame:
    """Convert fitted rules to the rule catalog schema."""
    return store_large_sets(rules, counts, store).select(
        "rule_id", *RULE_KEY, "confidence", *PARAMETER_TYPES
    )


def suggest_for_table(
    table: DataFrame,
    table_name: str,
    model: Recommender,
    store: Store,
    *,
    threshold: float = CONFIDENCE_THRESHOLD,
    relation: str | None = None,
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Write a table's `suggestions`, with validation SQL that runs on `relation` (the table name by default)."""
    counts = materialize_to_parquet(count_table_values(table, table_name))
    rules = to_rule_table(
        recommend_fitted_rules(counts, model, threshold, metrics), counts, store
    )
    return store.table("suggestions").replace(
        export_sql(rules, table.schema, relation or quote_name(table_name))
    )


def suggest_from_sample(
    table: DataFrame,
    table_name: str,
    model: Recommender,
    store: Store,
    *,
    limit: int = SAMPLE_ROWS,
    threshold: float = CONFIDENCE_THRESHOLD,
    relation: str | None = None,
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Suggest rules from a stored `sample` of at most `limit` rows, adding its row count as `sample_rows`."""
    sample = store.table("sample").replace(sample_rows(table, limit))
    options = {"threshold": threshold, "relation": relation, "metrics": metrics}
    suggestions = suggest_for_table(sample, table_name, model, store, **options)
    return suggestions.withColumn("sample_rows", F.lit(sample.count()).cast("bigint"))


def suggest_for_lake(
    lake: DataFrame,
    model: Recommender,
    store: Store,
    threshold: float = CONFIDENCE_THRESHOLD,
    *,
    relation: str = "lake_cells",
    metrics: Sequence[Metric] = METRICS,
    rehearse: bool = False,
) -> DataFrame:
    """Write `suggestions` for every column of every lake table, with validation SQL that runs on `relation`.

    If `rehearse` is set, the result also includes the `error_rate` and `sample_rows` count that each rule's SQL
    would return on the current data. Both come from the value counts, as one lake scan per rule is too expensive.
    """
    counts = materialize_to_parquet(count_values(lake_cells(lake)))
    selected = select_rule_types(
        profile_counts(counts, metrics, all_text=True), model, threshold
    )
    # Compact first: fitting and checking take several passes each, and most rules only need string lengths or shapes.
    compacted_counts = materialize_to_parquet(
        compact_counts_for_rules(counts, selected)
    )
    rule_value_counts = compacted_counts.select(*counts.columns)
    summary = summarize_rule_columns(counts, compacted_counts, for_checks=rehearse)
    fitted_rules = recommend_fitted_rules(
        compacted_counts.select(*counts.columns, "wanted"),
        model,
        selected=selected,
        summary=summary,
    )
    rules = to_rule_table(fitted_rules, rule_value_counts, store)
    suggestions = store.table("suggestions").replace(export_lake_sql(rules, relation))
    if not rehearse:
        return suggestions
    results = with_evidence_size(
        check_counts(rule_value_counts, rules, summary=summary)
    )
    return suggestions.join(
        results.select(*RULE_KEY, "error_rate", "sample_rows"), list(RULE_KEY)
    )


def store_domains(cells: DataFrame, store: Store) -> DataFrame:
    """Write each column's allowed values and `set_size` to `domains`."""
    return store.table("domains").replace(
        with_set_size(materialize(get_value_domains(count_values(cells))))
    )


def update_catalog(
    catalog: DataFrame,
    table: DataFrame,
    table_name: str,
    model: Recommender,
    target: StoredTable,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Upsert a table's newly recommended rules into the catalog and atomically replace `target` with the result.

    `catalog` may be `target.read()`. New rules with value sets too large to inline are excluded, as is exported
    SQL, which would go stale. Returns the merged catalog with each rule's `action` for this run and `old_rule_id`.
    """
    counts = materialize_to_parquet(count_table_values(table, table_name))
    new_rules = recommend_fitted_rules(counts, model, threshold).filter(
        f"NOT {_IS_LARGE_SET}"
    )
    catalog = catalog.drop(*SQL_COLUMNS)
    merged = materialize(upsert_rules(catalog, new_rules))
    target.replace(merged.select(*catalog.columns))
    return merged.selectExpr(
        *RULE_KEY,
        "rule_id",
        "IF(action = 'inserted', NULL, rule_id) AS old_rule_id",
        f"* EXCEPT ({', '.join(RULE_KEY)}, rule_id)",
    )
