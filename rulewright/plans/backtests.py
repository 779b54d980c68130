"""Jobs that fit rules on earlier data and validate them on later data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.operators.learning.recommender import CONFIDENCE_THRESHOLD, Recommender
from rulewright.operators.profiling.cells import (
    compact_counts,
    count_table_values,
    count_values,
    get_key_columns,
    to_cells,
)
from rulewright.operators.rules.catalog import with_status
from rulewright.operators.rules.checking import check_counts, find_out_of_domain_values
from rulewright.operators.rules.fitting import (
    ONE_PASS_RULES,
    fit_rules,
    get_value_domains,
)
from rulewright.operators.rules.rule_sql import SQL_COLUMNS
from rulewright.operators.rules.table_checks import check_table
from rulewright.plans.suggestion import store_large_sets, suggest_for_table
from rulewright.sources.scratch import materialize, materialize_to_parquet
from rulewright.sources.store import Store
from rulewright.vocabulary import RULE_TYPES


def fit_then_check(
    train_df: DataFrame,
    test_df: DataFrame,
    store: Store,
    rule_types: Sequence[str] = RULE_TYPES,
) -> DataFrame:
    """Fit `rule_types` to every column of `train_df` and check `test_df` against the fitted rules."""
    counts = (
        to_cells(train_df)
        if set(rule_types) <= ONE_PASS_RULES
        else materialize_to_parquet(count_table_values(train_df))
    )
    rules = store_large_sets(materialize(fit_rules(counts, rule_types)), counts, store)
    return with_status(check_table(test_df, rules))


def suggest_then_validate(
    train_df: DataFrame,
    test_df: DataFrame,
    table_name: str,
    model: Recommender,
    store: Store,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Store the model's `suggestions` for `train_df` and check `test_df` against the stored rules."""
    suggestions = suggest_for_table(
        train_df, table_name, model, store, threshold=threshold
    )
    return with_status(check_table(test_df, suggestions.drop(*SQL_COLUMNS)))


def backtest(cells: DataFrame, split_column: str, store: Store) -> DataFrame:
    """Fit all rule types on each column's earlier period and return their error rates for both periods.

    `split_column` is a boolean key column of `cells` that is true for the later period.
    Columns missing from either period are excluded.
    """
    counts = materialize_to_parquet(count_values(cells))
    compacted_counts = materialize_to_parquet(compact_counts(counts))
    train_counts = counts.filter(~F.col(split_column)).drop(split_column)
    pattern_rules = fit_rules(
        compacted_counts.filter(~F.col(split_column)).select(*train_counts.columns),
        ["matches_pattern"],
    )
    other_rules = fit_rules(
        train_counts,
        [rule_type for rule_type in RULE_TYPES if rule_type != "matches_pattern"],
    )
    rules = store_large_sets(
        materialize(other_rules.unionByName(pattern_rules)), train_counts, store
    )
    # One member is enough to validate a set rule's definition. Full sets are used only for membership checks.
    truncated_rules = rules.withColumn("rho_set", F.slice("rho_set", 1, 1))
    return (
        with_status(
            check_counts(
                counts, truncated_rules, sets=rules, condensed=compacted_counts
            )
        )
        .groupBy(*get_key_columns(train_counts), "rule_type")
        .agg(
            F.expr(f"max(error_rate) FILTER (WHERE NOT {split_column})").alias(
                "early_error_rate"
            ),
            F.expr(f"max(error_rate) FILTER (WHERE {split_column})").alias(
                "later_error_rate"
            ),
            F.bool_and("passed").alias("holds"),
            F.bool_or(split_column).alias("has_later_cells"),
        )
        .filter("has_later_cells")
        .drop("has_later_cells")
    )


def find_unseen_values(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str], store: Store
) -> DataFrame:
    """Store the distinct values of `columns` in `train_df` as `domains` and return the unseen values in `test_df`."""
    domains = store.table("domains").replace(
        get_value_domains(count_table_values(train_df, columns=columns))
    )
    return find_out_of_domain_values(
        materialize_to_parquet(count_table_values(test_df, columns=columns)), domains
    )
