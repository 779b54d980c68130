"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest

from rulewright.operators.common import lookup
from rulewright.operators.profiling.cells import count_values
from rulewright.operators.rules.table_checks import check_table
from rulewright.queries import (
    checks,
    column_types,
    estimates,
    labelling,
    profiles,
    suggestions,
)
from rulewright.queries.dataset import Dataset
from tests.support import (
    assert_same_rows,
    get_query_plan,
    record_plans,
    create_rules_df,
)


@pytest.fixture
def explain(spark, samples):
    return lambda query: get_query_plan(query(spark, str(samples.folder)))


@pytest.fixture
def explain_all(spark, explain, monkeypatch):
    """Return a function that lists a query's intermediate and final plans in execution order."""
    plans = record_plans(spark, monkeypatch)

    def get_plans(query):
        final_plan = explain(query)
        return [*plans, final_plan]

    return get_plans


def get_scanned_directories(plans):
    """Return the directory read by each file scan."""
    return [
        directory
        for plan in plans
        for directory in re.findall(r"Location: \w+ \[(.*)\]", plan)
    ]


def get_scanned_columns(plan):
    """Return the columns read by each file scan."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def get_shuffle_keys(plan):
    """Return the hash partitioning columns of each shuffle."""
    return [
        set(re.findall(r"(\w+)#\d+", keys))
        for keys in re.findall(r"Arguments: hashpartitioning\((.*)\)", plan)
    ]


def test_row_rules_and_moments_share_one_pruned_scan_without_a_shuffle(spark, samples):
    rules = [
        ("price", "max_in_range", 9.0),
        ("price", "std_dev_in_range", 1.0),
        ("status", "values_in_set", ["HELD"]),
    ]
    plan = get_query_plan(
        check_table(
            Dataset(spark, str(samples.folder)).table("shipments"),
            create_rules_df(spark, rules),
        )
    )
    assert get_scanned_columns(plan) == [{"price", "status"}]
    assert all(keys == {"rule_id"} for keys in get_shuffle_keys(plan))


@pytest.mark.parametrize(
    "query", [column_types.infer_types_lake, estimates.approx_distinct_counts]
)
def test_mergeable_metrics_do_not_shuffle_values(explain, query):
    plan = explain(query)
    assert get_scanned_columns(plan) == [{"table_name", "column_name", "cell_text"}]
    (keys,) = get_shuffle_keys(plan)
    assert keys >= {"table_name", "column_name"} and keys.isdisjoint(
        {"cell_text", "text", "measure"}
    )


def test_all_columns_are_counted_in_one_scan(explain):
    plan = explain(checks.duplicate_rate)
    assert len(get_scanned_columns(plan)) == 1 and "Expand" not in plan


def test_long_texts_are_shuffled_as_digests(explain):
    plan = explain(profiles.profile_long_text)
    assert set.union(*get_scanned_columns(plan)) == {"text", "html"}
    assert set.union(*get_shuffle_keys(plan)) <= {
        "table_name",
        "column_name",
        "semantic_dtype",
        "is_value",
        "digest",
    }


@pytest.mark.parametrize(
    "query",
    [suggestions.fit_top_values, checks.violation_samples, checks.duplicate_samples],
)
def test_top_n_limit_is_applied_before_shuffle(explain, query):
    assert re.search(r"row_number\(\), \d+, Partial", explain(query))


def test_vote_matrix_reads_only_profile_key_columns(explain):
    assert all(
        columns <= {"table_name", "column_name"}
        for columns in get_scanned_columns(explain(labelling.vote_matrix))[:4]
    )


def test_profiles_are_scored_once_with_vectorised_udf(explain):
    plan = explain(suggestions.select_rules)
    assert (
        len(re.findall(r"\) ArrowEvalPython", plan)) == 1
        and "BatchEvalPython" not in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        checks.validate_lake,
        checks.violation_rate,
        checks.violation_samples_lake,
        checks.aggregate_band_check,
        checks.duplicate_samples,
        column_types.type_blockers,
    ],
)
def test_lake_cells_are_aggregated_before_shuffle_joins(samples, monkeypatch, query):
    expected = samples.run(query)
    input_plans = []
    salted_join = lookup.Lookup._salted_join

    def spy_salted_join(self, df, how):
        input_plans.append(get_query_plan(df))
        return salted_join(self, df, how)

    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup.Lookup, "_salted_join", spy_salted_join)
    non_float_columns = [
        name
        for name in expected[0]
        if not any(isinstance(row[name], float) for row in expected)
    ]
    assert_same_rows(samples.run(query), expected, *non_float_columns)
    assert input_plans and not any(
        "cell_text" in columns
        for plan in input_plans
        for columns in get_scanned_columns(plan)
    )


def test_backtest_shuffles_values_once_for_all_sets_and_both_periods(
    explain, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    value_keys, member_keys = (
        keys
        for keys in get_shuffle_keys(explain(checks.backtest_all_rules))
        if "allowed_value" in keys
    )
    assert (value_keys | member_keys).isdisjoint({"rule_id", "is_later"})


def test_lake_rules_are_fitted_and_evaluated_from_two_scans_and_one_summary(
    explain_all,
):
    plans = explain_all(suggestions.lake_suggestion_sql)
    _, lake_dir, counts_dir, *remaining_dirs = get_scanned_directories(plans)
    (scoring_step,) = (
        step for step, plan in enumerate(plans) if "ArrowEvalPython" in plan
    )
    assert lake_dir.endswith("lake_cells.parquet") and lake_dir not in remaining_dirs
    assert get_scanned_directories(plans[scoring_step + 1 :]).count(counts_dir) == 2
    assert sum("percentile(" in plan for plan in plans[scoring_step + 1 :]) == 1


def test_lake_suggestions_avoid_redundant_scans_and_joins(explain_all):
    plans = explain_all(suggestions.suggest_rules_lake)
    _, _, counts_dir, *_ = get_scanned_directories(plans)
    (scoring_plan,) = (plan for plan in plans if "ArrowEvalPython" in plan)
    (fitting_plan,) = (plan for plan in plans if "WindowGroupLimit" in plan)
    assert get_scanned_directories([scoring_plan]) == [counts_dir, counts_dir]
    assert len(re.findall(r"\) BroadcastExchange", fitting_plan)) == 1
    assert get_scanned_directories(plans).count(counts_dir) == 6


def test_count_values_partially_aggregates_before_shuffle(spark, samples):
    plan = get_query_plan(
        count_values(Dataset(spark, str(samples.folder)).lake_cells())
    )
    assert plan.index("partial_sum") < plan.index("Arguments: hashpartitioning")
