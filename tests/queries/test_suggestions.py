from collections import Counter
from datetime import date

import pytest

from rulewright.operators.profiling.sampling import sample_rows
from rulewright.operators.rules.catalog import RULE_KEY
from rulewright.operators.rules.rule_sql import SQL_COLUMNS
from rulewright.queries import suggestions
from rulewright.vocabulary import AGGREGATE_RULES, COLUMN_KEY, ROW_RULES
from tests import brute_force
from tests.samples import column_key_to_dict
from tests.support import assert_same_rows, group_rows, index, collect_rows


def get_expected_suggestions(samples, table, rows=None):
    trees = samples.rows("model_trees")
    return samples.per_column(
        table, lambda values, dtype: brute_force.suggest(values, dtype, trees), rows
    )


def test_scores(samples):
    expected = [
        {**column_key_to_dict(key), "rule_type": rule_type, "confidence": confidence}
        for key, scores in samples.scores.items()
        for rule_type, confidence in scores.items()
    ]
    assert_same_rows(samples.run(suggestions.score_rules), expected, *RULE_KEY)


def test_selected_rule_types(samples):
    expected = []
    for key, scores in samples.scores.items():
        selected = [
            rule_type for rule_type, confidence in scores.items() if confidence > 0.5
        ]
        best = max(selected, key=scores.get, default=None)
        expected.append(
            {
                **column_key_to_dict(key),
                "rule_types": selected,
                "best_rule": best,
                "best_confidence": scores.get(best),
            }
        )
    assert_same_rows(samples.run(suggestions.select_rules), expected, *COLUMN_KEY)


def test_suggestions_for_a_table(samples):
    rules = samples.run(suggestions.suggest_rules)
    assert all(rule.pop(name) for rule in rules for name in SQL_COLUMNS)
    assert_same_rows(
        rules,
        get_expected_suggestions(samples, "shipments"),
        "column_name",
        "rule_type",
    )


def test_suggestions_are_exact_for_the_sample(spark, samples):
    sample = collect_rows(
        sample_rows(spark.read.parquet(str(samples.folder / "lineitem.parquet")))
    )
    assert len(sample) == min(100_000, samples.table("lineitem").num_rows)
    expected = [
        {**rule, "sample_rows": len(sample)}
        for rule in get_expected_suggestions(samples, "lineitem", sample)
    ]
    assert_same_rows(
        samples.run(suggestions.suggest_rules_from_sample),
        expected,
        "column_name",
        "rule_type",
    )


def test_suggestions_for_the_lake(samples):
    expected = samples.per_lake_column(
        lambda texts: brute_force.suggest(texts, "string", samples.rows("model_trees"))
    )
    assert_same_rows(samples.run(suggestions.suggest_rules_lake), expected, *RULE_KEY)


def test_lake_suggestions_come_with_sql_that_gives_what_they_say(spark, samples):
    def described(texts):
        repeated = sum(count > 1 for count in Counter(texts).values())
        rules = brute_force.suggest(texts, "string", samples.rows("model_trees"))
        for rule in rules:
            rule["error_rate"] = brute_force.check(rule, texts)["error_rate"]
            if rule["rule_type"] in ROW_RULES:
                rule["sample_rows"] = min(
                    sum(brute_force.violates(rule, text) for text in texts), 10
                )
            else:
                rule["sample_rows"] = (
                    1 if rule["rule_type"] in AGGREGATE_RULES else min(repeated, 10)
                )
        return rules

    rules = samples.run(suggestions.lake_suggestion_sql)
    for rule_type, own in group_rows(rules, "rule_type").items():
        rule = max(
            own,
            key=lambda rule: (
                rule["sample_rows"] > 0,
                not rule["column_name"].isidentifier(),
            ),
        )
        assert spark.sql(rule["validation_sql"]).collect() == [
            (pytest.approx(rule["error_rate"]),)
        ]
        assert spark.sql(rule["sample_sql"]).count() == rule["sample_rows"]
        if rule_type in ROW_RULES:
            cells = len(samples.lake[rule["table_name"], rule["column_name"]])
            violating = spark.table("lake_cells").filter(
                rule["violation_condition_sql"]
            )
            assert violating.count() == round(rule["error_rate"] * cells)
    assert all(rule.pop(name) for rule in rules for name in SQL_COLUMNS)
    assert_same_rows(rules, samples.per_lake_column(described), *RULE_KEY)


def test_fresh_rules_are_merged_into_the_catalog(samples):
    merged = index(samples.run(suggestions.upsert_rule_catalog), *RULE_KEY)
    stored = index(samples.rows("rule_catalog"), *RULE_KEY)
    expected = {
        key: {**rule, "old_rule_id": rule["rule_id"], "action": "kept"}
        for key, rule in stored.items()
    }
    for key, rule in index(
        get_expected_suggestions(samples, "shipments"), *RULE_KEY
    ).items():
        if (rule["set_size"] or 0) <= 1000:
            ids = expected.get(key) or {
                "rule_id": merged[key]["rule_id"],
                "old_rule_id": None,
            }
            expected[key] = {
                **ids,
                **rule,
                "action": "updated" if key in stored else "inserted",
            }
    assert_same_rows(list(merged.values()), expected.values(), *RULE_KEY)
    assert None not in index(merged.values(), "rule_id")


def test_bounds_keep_every_digit(samples):
    def describe(values, dtype):
        exact = {"string": len, "boolean": int}.get(dtype, lambda value: value)
        measures = list(map(exact, brute_force.present(values)))
        return [
            {
                "rule_type": f"{end.__name__}_in_range",
                "measure": {"string": "length", "datetime": "time"}.get(dtype, "value"),
                "rho_num": (
                    None if isinstance(measures[0], date) else float(end(measures))
                ),
                "rho_text": brute_force.text_form(end(measures)),
            }
            for end in (min, max)
            if measures
        ]

    expected = samples.per_column("shipments", describe)
    assert_same_rows(
        samples.run(suggestions.fit_range_rules), expected, "column_name", "rule_type"
    )


def test_aggregate_rules_and_their_bands(samples):
    expected = samples.per_column(
        "sensor_frames", lambda values, _: brute_force.fit_all(values, AGGREGATE_RULES)
    )
    for rule in expected:
        rule["lower_bound"], rule["upper_bound"] = sorted(
            [0.9 * rule["rho_num"], 1.1 * rule["rho_num"]]
        )
    assert_same_rows(
        samples.run(suggestions.fit_aggregate_rules),
        expected,
        "column_name",
        "rule_type",
    )


def test_rules_fitted_after_conversion(samples):
    def describe(values, dtype):
        types = brute_force.infer(values, dtype)
        return [{**types, **rule} for rule in brute_force.fit_all(types["converted"])]

    expected = samples.per_column("shipments", describe)
    assert_same_rows(
        samples.run(suggestions.fit_rules_after_coercion),
        expected,
        "column_name",
        "rule_type",
    )
