from datetime import datetime

import pytest

from rulewright.operators.rules.catalog import RULE_KEY
from rulewright.operators.rules.rule_sql import SQL_COLUMNS
from rulewright.queries import checks
from rulewright.vocabulary import AGGREGATE_RULES, ROW_RULES
from tests import brute_force
from tests.samples import LATER_LOADS_START_DATE, get_column_values, column_key_to_dict
from tests.support import assert_same_rows, group_rows


def compute_expected_results(rows, rules):
    return [
        brute_force.check(rule, get_column_values(rows, rule["column_name"]))
        for rule in rules
    ]


def get_expected_frequent_values(rule, values, min_count):
    """Return the top ten values with at least `min_count` occurrences. Missing values form one group that wins ties."""
    non_null = brute_force.present(values)
    value_counts = [
        (brute_force.text_form(value), count)
        for value, count in brute_force.most_common(non_null)
    ]
    ranked = sorted(
        [(None, len(values) - len(non_null)), *value_counts], key=lambda item: -item[1]
    )
    return [
        {**rule, "place": rank, "value_text": text, "cnt": count}
        for rank, (text, count) in enumerate(ranked[:10], 1)
        if count >= min_count
    ]


@pytest.mark.parametrize(
    ("query", "for_shipments"),
    [(checks.validate_table, True), (checks.validate_lake, False)],
)
def test_validation_reports_match_brute_force(samples, query, for_shipments):
    rules = [
        rule
        for rule in samples.rows("rule_catalog")
        if (rule["table_name"] == "shipments") == for_shipments
    ]
    expected = [brute_force.validate(rule, *samples.target_of(rule)) for rule in rules]
    assert_same_rows(samples.run(query), expected, "rule_id")


def test_backfill_validates_each_day_independently(samples):
    rules = samples.usable_rules()
    expected = [
        {**result, "load_day": day}
        for day, rows in samples.shipments_by_day.items()
        for result in compute_expected_results(rows, rules)
    ]
    assert_same_rows(
        samples.run(checks.backfill_daily_validation), expected, "load_day", "rule_id"
    )


def test_exported_sql_results_match_brute_force(samples):
    expected = compute_expected_results(
        samples.rows("shipments"), samples.usable_rules()
    )
    for rule in expected:
        is_uniqueness_rule = rule["rule_type"] == "values_are_unique"
        available_samples = (
            len(get_expected_frequent_values(rule, samples.target_of(rule)[0], 2))
            if is_uniqueness_rule
            else rule["violation_count"]
        )
        rule["sample_rows"] = (
            1 if rule["rule_type"] in AGGREGATE_RULES else min(10, available_samples)
        )
    exported = samples.run(checks.export_rule_sql)
    assert all(rule.pop(name) for rule in exported for name in SQL_COLUMNS)
    assert_same_rows(exported, expected, "rule_id")


def test_quarantines_rows_with_violations(samples):
    invalid_rows_by_id = group_rows(
        (row for row in samples.flagged_shipments if row["rule_ids"]), "shipment_id"
    )
    expected = [
        {**rows[0], "copies": len(rows)} for rows in invalid_rows_by_id.values()
    ]
    assert_same_rows(samples.run(checks.quarantine_rows), expected, "shipment_id")


def test_samples_violating_rows_per_rule(samples):
    rows = sorted(samples.flagged_shipments, key=lambda row: row["shipment_id"])
    expected = [
        {**row, "rule_id": rule["rule_id"], "place": rank}
        for rule in samples.usable_rules(ROW_RULES)
        for rank, row in enumerate(
            [row for row in rows if rule["rule_id"] in row["rule_ids"]][:10], 1
        )
    ]
    assert_same_rows(
        samples.run(checks.violation_samples), expected, "rule_id", "place"
    )


def test_violations_by_account(samples):
    expected = []
    for account_id, rows in group_rows(samples.flagged_shipments, "account_id").items():
        violated_rule_ids = [rule_id for row in rows for rule_id in row["rule_ids"]]
        bad_row_count = sum(bool(row["rule_ids"]) for row in rows)
        counts = {
            "row_count": len(rows),
            "bad_rows": bad_row_count,
            "violation_count": len(violated_rule_ids),
        }
        worst_rule_id = (
            brute_force.most_common(violated_rule_ids)[0][0]
            if violated_rule_ids
            else None
        )
        expected.append(
            {
                "account_id": account_id,
                **counts,
                "error_rate": bad_row_count / len(rows),
                "worst_rule_id": worst_rule_id,
            }
        )
    assert_same_rows(samples.run(checks.violations_by_account), expected, "account_id")


def test_violation_rate_per_load(samples):
    expected = [
        {**brute_force.check(rule, get_column_values(cells)), "load_date": day}
        for rule in samples.usable_rules(ROW_RULES, shipments=False, lake=True)
        for day, cells in group_rows(
            samples.lake[rule["table_name"], rule["column_name"]], "load_date"
        ).items()
    ]
    assert_same_rows(
        samples.run(checks.violation_rate), expected, "rule_id", "load_date"
    )


def test_checks_aggregates_against_tolerance_bounds(samples):
    expected = []
    for rule in samples.usable_rules(AGGREGATE_RULES, lake=True):
        bounds = dict(
            zip(
                ("lower_bound", "upper_bound"),
                sorted([0.9 * rule["rho_num"], 1.1 * rule["rho_num"]]),
            )
        )
        result = brute_force.check(rule, samples.target_of(rule)[0])
        expected.append(
            {
                **result,
                **bounds,
                "check_type": rule["rule_type"],
                "expected_value": rule["rho_num"],
            }
        )
    assert_same_rows(samples.run(checks.aggregate_band_check), expected, "rule_id")


def test_samples_duplicate_values_per_rule(samples):
    rules = samples.usable_rules(["values_are_unique"], lake=True)
    expected = [
        row
        for rule in rules
        for row in get_expected_frequent_values(rule, samples.target_of(rule)[0], 2)
    ]
    assert_same_rows(
        samples.run(checks.duplicate_samples), expected, "rule_id", "place"
    )


def test_samples_violating_lake_values_per_rule(samples):
    expected = []
    for rule in samples.usable_rules(ROW_RULES, shipments=False, lake=True):
        expected += get_expected_frequent_values(
            rule,
            [
                text
                for text in samples.target_of(rule)[0]
                if brute_force.violates(rule, text)
            ],
            1,
        )
    assert_same_rows(
        samples.run(checks.violation_samples_lake), expected, "rule_id", "place"
    )


def test_validates_newer_orders_with_rules_fitted_on_older_orders(samples):
    dated_orders = [order for order in samples.rows("orders") if order["o_orderdate"]]
    older, newer = (
        [
            o
            for o in dated_orders
            if (o["o_orderdate"] >= datetime(2000, 1, 1)) == is_newer
        ]
        for is_newer in (False, True)
    )
    rules = samples.per_column(
        "orders",
        lambda values, _: brute_force.fit_all(values, checks.ORDER_RULES),
        older,
    )
    assert_same_rows(
        samples.run(checks.orders_fit_then_check),
        compute_expected_results(newer, rules),
        "column_name",
        "rule_type",
    )


def test_validates_later_shipments_with_rules_suggested_from_early_loads(samples):
    early_rows = samples.shipments_loaded(lambda day: day < LATER_LOADS_START_DATE)
    later_rows = samples.shipments_loaded(lambda day: day >= LATER_LOADS_START_DATE)
    trees = samples.rows("model_trees")
    rules = samples.per_column(
        "shipments",
        lambda values, dtype: brute_force.suggest(values, dtype, trees),
        early_rows,
    )
    assert_same_rows(
        samples.run(checks.suggest_then_validate),
        compute_expected_results(later_rows, rules),
        "column_name",
        "rule_type",
    )


def test_backtest_matches_brute_force(samples):
    expected = []
    for key, cells in samples.lake.items():
        splits = [
            get_column_values(
                [
                    c
                    for c in cells
                    if (c["load_date"] >= LATER_LOADS_START_DATE) == is_later
                ]
            )
            for is_later in (False, True)
        ]
        for rule in brute_force.fit_all(splits[0]) if all(splits) else []:
            early_rate, later_rate = (
                brute_force.check(rule, split)["error_rate"] for split in splits
            )
            rates = {"early_error_rate": early_rate, "later_error_rate": later_rate}
            expected.append(
                {
                    **column_key_to_dict(key),
                    **rule,
                    **rates,
                    "holds": not early_rate and not later_rate,
                }
            )
    assert_same_rows(samples.run(checks.backtest_all_rules), expected, *RULE_KEY)


def test_validates_each_day_with_rules_fitted_on_previous_week(samples):
    def fit_rules(values, dtype):
        rule_types = (
            "min_in_range",
            "max_in_range",
            "avg_in_range",
            "std_dev_in_range",
        )
        return [] if dtype == "datetime" else brute_force.fit_all(values, rule_types)

    expected = []
    for load_day, rows in samples.shipments_by_day.items():
        window_rows = samples.shipments_loaded(
            lambda day: 1 <= (load_day - day).days <= 7
        )
        expected += [
            {**row, "load_day": load_day}
            for row in compute_expected_results(
                rows, samples.per_column("shipments", fit_rules, window_rows)
            )
        ]
    assert_same_rows(
        samples.run(checks.rolling_refit_check),
        expected,
        "load_day",
        "column_name",
        "rule_type",
    )
