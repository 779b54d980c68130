from collections import Counter
from datetime import date

import pytest

from rulewright.operators.common import lookup
from rulewright.operators.profiling.cells import (
    compact_counts,
    count_table_values,
    count_values,
    lake_cells,
)
from rulewright.operators.rules import table_checks
from rulewright.operators.rules.catalog import (
    upsert_rules,
    filter_valid_text_rules,
    with_status,
)
from rulewright.operators.rules.checking import (
    check_counts,
    count_violations,
    repeated_values,
    get_top_violating_values,
)
from rulewright.operators.rules.fitting import fit_exact_bounds, fit_rules
from rulewright.operators.rules.row_rules import RowRules
from rulewright.operators.rules.rule_sql import export_sql
from rulewright.operators.rules.table_checks import check_table
from rulewright.plans.backtests import backtest, fit_then_check
from rulewright.plans.suggestion import suggest_for_lake
from rulewright.plans.validation import export_and_run_sql
from rulewright.sources.scratch import materialize
from rulewright.sources.tables import create_local_df
from rulewright.vocabulary import ROW_RULES, RULE_TYPES, SET_RULES
from tests import brute_force
from tests.odd_table import COLUMNS, INF, NAN, create_edge_case_df, per_column
from tests.support import (
    RULE_SCHEMA,
    assert_same_rows,
    index,
    create_lake_df,
    create_stub_recommender,
    collect_rows,
    create_rules_df,
)

# Rules fitted on the first rows of the edge-case table, so that the remaining rows violate many of them.
EARLY_RULES = [
    {**rule, "rule_id": rule_id, "confidence": None}
    for rule_id, rule in enumerate(
        per_column(lambda values, _: brute_force.fit_all(values), slice(3))
    )
]


def rules_to_df(spark, rules):
    field_names = [field.split()[0] for field in RULE_SCHEMA.split(", ")]
    return create_local_df(
        spark, [[rule[name] for name in field_names] for rule in rules], RULE_SCHEMA
    )


def get_expected_check_results(rules, row_slice=slice(None)):
    return [
        brute_force.check(rule, COLUMNS[rule["column_name"]][2][row_slice])
        for rule in rules
    ]


def test_error_rates_match_hand_computed_values(spark, store):
    baseline_df = create_local_df(
        spark, zip([1.0, 2.0, 2.0, 4.0, 16.0, None]), "amount double"
    )
    current_df = create_local_df(
        spark, zip([0.0, 2.0, 2.0, 4.0, 18.0, None, None, NAN]), "amount double"
    )
    results = index(
        collect_rows(fit_then_check(baseline_df, current_df, store)), "rule_type"
    )
    expected_rates = [
        0.125,
        0.125,
        0,
        0,
        0,
        1,
        0.375,
        0.625,
        0.2,
        0.25,
        0.25,
        0.375,
        0.125,
    ]
    assert [
        results[rule_type]["error_rate"] for rule_type in RULE_TYPES
    ] == expected_rates
    assert results["top_N_values_in_set"]["rho_set"] == ["2.0", "1.0", "4.0", "16.0"]
    assert results["std_dev_in_range"]["actual_value"] == pytest.approx(7.293833)


def test_fits_rules_on_edge_case_columns(spark):
    expected = per_column(lambda values, _: brute_force.fit_all(values))
    assert_same_rows(
        fit_rules(materialize(count_table_values(create_edge_case_df(spark)))),
        expected,
        "column_name",
        "rule_type",
    )


def test_exact_bounds_avoid_floating_point_precision_loss(spark):
    bounds = {
        (row.column_name, row.rule_type[:3]): row.rho_text
        for row in fit_exact_bounds(create_edge_case_df(spark)).collect()
    }
    assert bounds["long", "max"] == str(2**63 - 1)
    assert (
        bounds["price", "max"],
        bounds["insured", "min"],
        bounds["unbounded", "min"],
    ) == ("100.00", "0", "1.0")
    assert bounds["time", "max"] == "2025-03-09 03:00:00.000001"
    assert ("unbounded", "max") not in bounds and ("blank", "min") not in bounds


@pytest.mark.parametrize(
    ("scan_rules", "rows"), [(400, slice(None)), (0, slice(None)), (400, slice(0))]
)
def test_scan_and_join_checks_match_brute_force(spark, monkeypatch, scan_rules, rows):
    monkeypatch.setattr(table_checks, "MAX_SCAN_RULES", scan_rules)
    results_df = check_table(
        create_edge_case_df(spark, rows), rules_to_df(spark, EARLY_RULES)
    )
    assert_same_rows(
        results_df.select("rule_id", "actual_value", "error_rate"),
        get_expected_check_results(EARLY_RULES, rows),
        "rule_id",
    )


def test_compacted_counts_preserve_error_rates(spark):
    counts_df = materialize(count_table_values(create_edge_case_df(spark)))
    results_df = check_counts(
        counts_df,
        rules_to_df(spark, EARLY_RULES),
        condensed=materialize(compact_counts(counts_df)),
    )
    assert_same_rows(
        results_df.select("rule_id", "actual_value", "error_rate"),
        get_expected_check_results(EARLY_RULES),
        "rule_id",
    )


@pytest.mark.parametrize("broadcast_bytes", [lookup.MAX_BROADCAST_BYTES, -1])
def test_set_rules_handle_null_keys_and_duplicate_members_and_ids(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    cells = [
        (table_name, "c", value)
        for table_name in ("t", None, "")
        for value in ("a", "a", "b", "", None)
    ]
    lake_df = create_local_df(
        spark, cells, "table_name string, column_name string, cell_text string"
    )
    counts_df = materialize(count_values(lake_cells(lake_df)))
    set_rules = [
        (1, None, ["a", "a", None]),
        (2, "t", ["a"]),
        (2, "t", ["a"]),
        (3, "t", ["a"]),
        (3, "t", ["b"]),
        (4, "", ["unseen"]),
        (None, "t", ["", "b"]),
    ]
    rows = [
        (rule_id, table_name, "c", "values_in_set", None, None, None, members)
        for rule_id, table_name, members in set_rules
    ]
    rules_df = filter_valid_text_rules(create_local_df(spark, rows, RULE_SCHEMA))
    actual = {
        row.rule_id: (row.violation_count, row.row_count)
        for row in count_violations(counts_df, rules_df).collect()
    }
    assert actual == {1: (2, 5), 2: (4, 10), 3: (2, 10), 4: (4, 5), None: (2, 5)}
    top_violations_df = get_top_violating_values(counts_df, rules_df, 1).select(
        "rule_id", "value_text", "cnt"
    )
    assert set(top_violations_df.collect()) == {
        (1, "", 1),
        (2, "", 1),
        (3, "", 1),
        (4, "a", 2),
        (None, "a", 2),
    }


@pytest.mark.parametrize("broadcast_bytes", [lookup.MAX_BROADCAST_BYTES, -1])
def test_backtest_handles_edge_case_columns(spark, store, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    periods_by_column = {
        "signs": (
            ["a;", "b!", "b!", "cP", "\u00e9\u0663", "", None],
            ["c?", "b!", "dP", "\U0001f600", None],
        ),
        "large": ([*map(str, range(1100))], ["5", "5", "1100", None]),
        "filled late": ([None], ["x"]),
        None: (["x", "y"], ["y", "z", ""]),
        "ended": (["x"], []),
        "new": ([], ["x"]),
    }
    cells = [
        ("t", name, bool(i), value)
        for name, periods in periods_by_column.items()
        for i in (0, 1)
        for value in periods[i]
    ]
    lake_df = create_local_df(
        spark,
        cells,
        "table_name string, column_name string, is_later boolean, cell_text string",
    )
    expected = []
    for name, periods in periods_by_column.items():
        for rule in brute_force.fit_all(periods[0]) if all(periods) else []:
            early_rate, later_rate = (
                brute_force.check(rule, values)["error_rate"] for values in periods
            )
            expected.append(
                {
                    **rule,
                    "column_name": name,
                    "early_error_rate": early_rate,
                    "later_error_rate": later_rate,
                }
            )
    results_df = backtest(lake_cells(lake_df, by=["is_later"]), "is_later", store).drop(
        "table_name", "holds"
    )
    assert_same_rows(results_df, expected, "column_name", "rule_type")


def test_exported_sql_handles_edge_case_names_and_values(spark, store):
    rules = [
        rule
        for rule in EARLY_RULES
        if rule["column_name"] in ("a.b `c`", "amount", "time")
    ]
    results_df = export_and_run_sql(
        create_edge_case_df(spark), "odd", rules_to_df(spark, rules), store
    )
    assert_same_rows(
        results_df.select("rule_id", "error_rate"),
        get_expected_check_results(rules),
        "rule_id",
    )


@pytest.mark.parametrize(
    "numbers",
    [
        [2.0**60 + 256 * step for step in range(10)],
        [
            -INF,
            -3.0,
            -1e-320,
            0.0,
            0.0,
            1e-300,
            5.0,
            5.0,
            7.9999999,
            8.0,
            1e300,
            INF,
            None,
            NAN,
        ],
        [-1 - 2.0**-bits for bits in range(5, 50, 2)],
        [-2.0, -2.0, 6.0, 9.0],
        [None],
    ],
)
def test_exported_median_is_exact(spark, numbers):
    df = create_local_df(spark, zip(numbers), "n double")
    df.createOrReplaceTempView("counts")
    statement = (
        export_sql(
            create_rules_df(spark, [("n", "median_in_range", 1.0)]), df.schema, "counts"
        )
        .first()
        .sample_sql
    )
    assert "median(" not in statement and "percentile" not in statement
    assert spark.sql(statement).first().actual_value == brute_force.aggregate(
        "median_in_range", numbers
    )


def test_lake_sql_handles_edge_case_names_and_large_sets(spark, store):
    names = ("it's", "a\\b\n")
    load_date = date(2025, 3, 1)
    lake_df = create_lake_df(
        spark,
        [
            (*names, load_date, [f"'{i}" for i in range(1100)]),
            ("other", names[1], load_date, ["x"]),
        ],
    )
    rule = (
        suggest_for_lake(
            lake_df, create_stub_recommender("values_in_set"), store, relation="grown"
        )
        .filter("rho_set IS NULL")
        .first()
    )
    lake_df.union(
        create_lake_df(spark, [(*names, load_date, ["x", None])])
    ).createOrReplaceTempView("grown")
    assert spark.sql(rule.validation_sql).collect() == [(1 / 1102,)]
    assert [
        (row.table_name, row.cell_text) for row in spark.sql(rule.sample_sql).collect()
    ] == [(names[0], "x")]
    assert spark.table("grown").filter(rule.violation_condition_sql).count() == 1


@pytest.mark.parametrize("left_out", [(), SET_RULES, (*SET_RULES, "matches_pattern")])
def test_lake_value_pattern_and_length_rules_match_brute_force(spark, store, left_out):
    columns = {
        "signs": [
            "a;",
            "b!",
            "b!",
            "cP",
            "dP",
            "dP",
            "\u00e9\u0663",
            "\U0001f600",
            "",
            None,
            None,
        ],
        "large": [*map(str, range(1100)), "7"],
        "empty": [None, None],
        None: ["x", "y"],
    }
    lake_df = create_lake_df(
        spark,
        [("t", name, date(2025, 3, 1), values) for name, values in columns.items()],
    )
    model = create_stub_recommender(*set(RULE_TYPES).difference(left_out))
    expected = []
    for name, values in columns.items():
        for rule in (
            rule
            for rule in brute_force.fit_all(values)
            if rule["rule_type"] not in left_out
        ):
            if rule["rule_type"] in ROW_RULES:
                sample_count = sum(
                    brute_force.violates(rule, value) for value in values
                )
            else:
                duplicate_count = sum(n > 1 for n in Counter(values).values())
                sample_count = (
                    duplicate_count if rule["rule_type"] == "values_are_unique" else 1
                )
            expected.append(
                {
                    **brute_force.check(rule, values),
                    "column_name": name,
                    "sample_rows": min(sample_count, 10),
                }
            )
    key_columns = ("column_name", "rule_type")
    dry_run_df = suggest_for_lake(lake_df, model, store, rehearse=True).select(
        *key_columns, "error_rate", "sample_rows"
    )
    assert_same_rows(
        dry_run_df,
        [rule for rule in expected if rule["column_name"] is not None],
        *key_columns,
    )
    assert_same_rows(
        store.table("suggestions")
        .read()
        .select(*key_columns, "rho_num", "rho_text", "rho_set"),
        expected,
        *key_columns,
    )


def test_applies_large_number_of_row_rules(spark):
    rules_df = create_rules_df(
        spark, [("id", "max_in_range", float(bound)) for bound in range(10_050)]
    )
    df = create_local_df(spark, [(0,), (700,), (20_000,)], "id bigint")
    flagged = dict(RowRules(rules_df, df.schema).flag(df.coalesce(1)).collect())
    assert flagged == {0: [], 700: list(range(1, 701)), 20_000: list(range(1, 10_051))}


def test_flags_rows_with_violated_rule_ids(spark):
    df = create_edge_case_df(spark)
    rules = [rule for rule in EARLY_RULES if rule["rule_type"] in ROW_RULES]
    for row in collect_rows(
        RowRules(rules_to_df(spark, EARLY_RULES), df.schema).flag(df)
    ):
        assert row["rule_ids"] == [
            r["rule_id"]
            for r in rules
            if brute_force.violates(r, row[r["column_name"]])
        ]


def test_all_rows_are_clean_without_row_rules(spark):
    df = create_edge_case_df(spark)
    row_rules = RowRules(create_rules_df(spark, []), df.schema)
    assert row_rules.route(df).select("route").distinct().collect() == [("clean",)]
    assert row_rules.samples(df).isEmpty() and row_rules.error_rates(df).isEmpty()
    assert row_rules.offenders(df, ["bit"]).select(
        "bad_rows", "worst_rule_id"
    ).distinct().collect() == [(0, None)]


def test_invalid_rules_are_skipped_with_reason(spark):
    cases = {
        ("ID", "values_are_not_empty", None): "no such column",
        ("id", "values_in_range", 1.0): "unknown rule type",
        ("time", "avg_in_range", 1.0): "aggregate of times",
        ("id", "min_in_range", NAN): "missing or malformed parameter",
        ("id", "matches_pattern", None): "missing or malformed parameter",
        ("id", "values_in_set", (None,)): "missing or malformed parameter",
        ("time", "min_in_range", 1.0): "missing or malformed parameter",
        ("time", "min_in_range", "2025-01-01"): "missing or malformed parameter",
        (
            "time",
            "min_in_range",
            "2025-02-30 00:00:00.000000",
        ): "missing or malformed parameter",
        ("id", "values_are_unique", None): None,
        ("id", "max_in_range", INF): None,
        ("bit", "values_in_set", ("1", None, "1")): None,
    }
    rules_df = create_rules_df(
        spark,
        [
            (name, rule_type, list(rho) if isinstance(rho, tuple) else rho)
            for name, rule_type, rho in cases
        ],
    )
    results = (
        with_status(check_table(create_edge_case_df(spark), rules_df), tolerance=0.125)
        .orderBy("rule_id")
        .collect()
    )
    assert [row.problem for row in results] == list(cases.values())
    outcomes = [(row.error_rate, row.status) for row in results]
    assert outcomes == [(None, "skipped")] * 9 + [
        (0.125, "passed"),
        (0, "passed"),
        (0.25, "failed"),
    ]


def test_sets_too_large_to_inline_are_checked_by_join(spark, store):
    current_df = spark.range(1400, 1600).selectExpr("nullif(id, 1599) AS id")
    (result,) = fit_then_check(
        spark.range(1500), current_df, store, ["values_in_set"]
    ).collect()
    assert (result.rho_set, result.set_size, result.error_rate) == (
        None,
        1500,
        99 / 200,
    )
    members = [*map(str, range(1500)), "1450", None]
    row_rules = RowRules(
        create_rules_df(spark, [("id", "values_in_set", members)]), current_df.schema
    )
    assert row_rules.error_rates(current_df).select(
        "row_count", "violation_count"
    ).collect() == [(200, 99)]


def test_top_duplicate_ties_sort_nulls_first_then_numerically(spark):
    df = create_local_df(
        spark, zip([10.0, 10.0, 9.0, 9.0, None, NAN, 0.0, -0.0, 0.0, 5.0]), "x double"
    )
    duplicates_df = repeated_values(
        count_table_values(df),
        create_rules_df(spark, [("x", "values_are_unique", 1.0)]),
    ).orderBy("place")
    assert duplicates_df.select("value_text", "cnt").collect() == [
        ("0.0", 3),
        (None, 2),
        ("9.0", 2),
        ("10.0", 2),
    ]


def test_upsert_rules_is_idempotent(spark):
    catalog_df = create_rules_df(
        spark, [("a", "min_in_range", "stale"), ("b", "no_such_type", 1.0)]
    )
    catalog_df = catalog_df.selectExpr("*", "'billing' AS owner")
    updates_df = create_rules_df(
        spark,
        [
            ("a", "min_in_range", 2.0),
            ("a", "max_in_range", 3.0),
            ("c", "values_in_set", ["x"]),
        ],
    )
    merged_df = upsert_rules(catalog_df, updates_df).orderBy("rule_id")
    assert [(row.rule_id, row.action) for row in merged_df.collect()] == list(
        enumerate(["updated", "kept", "inserted", "inserted"], 1)
    )
    assert merged_df.select("rho_num", "rho_text", "owner").first() == (
        2.0,
        None,
        "billing",
    )
    remerged_df = upsert_rules(merged_df.drop("action"), updates_df).orderBy("rule_id")
    assert remerged_df.drop("action").collect() == merged_df.drop("action").collect()
