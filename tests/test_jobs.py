"""Tests for batch job outputs and rerun behaviour."""

from datetime import date

from rulewright.operators.labelling.corpus import profile_schema
from rulewright.operators.rules.rule_sql import SQL_COLUMNS
from rulewright.plans import profiling, suggestion, validation
from rulewright.sources.tables import create_local_df
from rulewright.vocabulary import RULE_TYPES, SEMANTIC_TYPES
from tests.support import (
    index,
    create_lake_df,
    create_stub_recommender,
    collect_rows,
    create_rules_df,
)

LOAD_DATES = [date(2025, 3, day) for day in range(1, 5)]


def test_profiling_logs_inferred_type_mismatches(spark, store, caplog):
    with caplog.at_level("INFO", "rulewright"):
        profiling.store_profile(
            create_local_df(spark, [("12", "x")], "qty string, note string"),
            "orders",
            store,
        )
    assert caplog.messages == [
        "orders.qty is stored as string but holds numeric values"
    ]
    assert store.table("profile").read().count() == 2


def test_restart_skips_already_profiled_tables(spark, store):
    profiling.profile_warehouse({"first": spark.range(5)}, store)
    profiles_df = profiling.profile_warehouse(
        {"first": spark.range(99), "empty": spark.range(0)}, store
    )
    assert dict(profiles_df.select("table_name", "row_count").collect()) == {
        "first": 5,
        "empty": 0,
    }


def test_lake_profiles_are_stored_by_semantic_type(spark, store):
    texts = dict(zip(SEMANTIC_TYPES, ["1e999", "x", "2025-02-31", "t"]))
    profiling.profile_lake(
        create_lake_df(
            spark, [("t", name, LOAD_DATES[0], [text]) for name, text in texts.items()]
        ),
        store,
    )
    for semantic_type in SEMANTIC_TYPES:
        profiles_df = store.table(f"{semantic_type}_profiles").read()
        assert ", ".join(map(" ".join, profiles_df.dtypes)) == profile_schema(
            semantic_type
        )
        assert [row.column_name for row in profiles_df.collect()] == [semantic_type]


def test_refresh_detects_late_arriving_cells_and_is_idempotent(spark, store):
    def refresh(loads):
        rows = (
            profiling.refresh_profiles(create_lake_df(spark, loads), store)
            .orderBy("column_name")
            .collect()
        )
        return [row.action for row in rows], [
            (row.semantic_dtype, row.mean) for row in rows
        ]

    loads = [
        ("busy", "a", LOAD_DATES[0], ["4", "6"]),
        ("quiet", "b", LOAD_DATES[1], ["7"]),
    ]
    assert refresh(loads) == (
        ["inserted", "inserted"],
        [("numeric", 5), ("numeric", 7)],
    )
    loads += [
        ("busy", "a", LOAD_DATES[0], ["n/a"]),
        ("busy", "c", LOAD_DATES[0], [None]),
    ]
    expected_profiles = [("string", None), ("numeric", 7), ("boolean", None)]
    assert refresh(loads) == (["updated", "kept", "inserted"], expected_profiles)
    assert refresh(loads) == (["kept"] * 3, expected_profiles)


def test_suggestions_include_executable_sql(spark, store, caplog):
    df = spark.range(1200).selectExpr("id", "DATE '2025-03-01' AS day")
    rules_df = suggestion.suggest_for_table(
        df, "new load", create_stub_recommender("values_in_set", "avg_in_range"), store
    )
    assert (
        "avg_in_range cannot be fitted to 1 of its recommended columns, such as day"
        in caplog.text
    )
    df.union(df.selectExpr("id + 1100", "day").limit(300)).createOrReplaceTempView(
        "`new load`"
    )
    results = {
        (name, rule_type): (
            spark.sql(validation_sql).first()[0],
            spark.sql(sample_sql).count(),
        )
        for name, rule_type, _, validation_sql, sample_sql in rules_df.select(
            "column_name", "rule_type", *SQL_COLUMNS
        ).collect()
    }
    assert results == {
        ("id", "values_in_set"): (200 / 1500, 10),
        ("id", "avg_in_range"): (1, 1),
        ("day", "values_in_set"): (0, 0),
    }
    assert store.table("domains").read().count() == 1200
    _, quarantined_df = validation.quarantine(
        spark.table("`new load`"), rules_df, store
    )
    assert quarantined_df.count() == 200


def test_empty_table_produces_no_suggestions(spark, store):
    assert suggestion.suggest_for_table(
        spark.range(0), "t", create_stub_recommender(*RULE_TYPES), store
    ).isEmpty()


def test_sample_rules_are_fitted_to_stored_sample(spark, store):
    rule = suggestion.suggest_from_sample(
        spark.range(1000), "t", create_stub_recommender("sum_in_range"), store, limit=50
    ).first()
    assert (rule.sample_rows, rule.rho_num) == (
        50,
        sum(row.id for row in store.table("sample").read().collect()),
    )


def test_catalog_can_be_updated_in_place(spark, store):
    target = store.table("catalog")
    target.replace(create_rules_df(spark, [("other", "values_are_unique", 1.0)]))
    for num_rows in (5, 9):
        suggestion.update_catalog(
            target.read(),
            spark.range(num_rows),
            "t",
            create_stub_recommender("max_in_range"),
            target,
        )
    catalog_df = target.read().select("rule_id", "column_name", "rho_num")
    assert sorted(catalog_df.collect()) == [(1, "other", 1), (2, "id", 8)]


def test_violation_samples_are_stored_only_for_failed_rules(spark, store):
    df = spark.range(100).selectExpr("id", "id % 40 AS code")
    rule_specs = [
        ("id", "max_in_range", 79.0),
        ("id", "min_in_range", 3.0),
        ("code", "values_are_unique", 1.0),
    ]
    rules_df = create_rules_df(spark, [*rule_specs, ("gone", "values_are_unique", 1.0)])
    report_df = validation.validate_table(
        df, rules_df, store, tolerance=0.05, order_by=["id"]
    )
    assert [row.status for row in report_df.orderBy("rule_id").collect()] == [
        "failed",
        "passed",
        "failed",
        "skipped",
    ]
    violations_df = store.table("violating_rows").read().select("rule_id", "id")
    assert sorted(violations_df.collect()) == [(1, row_id) for row_id in range(80, 90)]
    assert sorted(store.table("repeated_values").read().collect()) == [
        (3, n + 1, str(n), 3) for n in range(10)
    ]


def test_lake_scorecard_counts_rules_by_status(spark, store):
    invalid_specs = [("a", "sum_in_range", None), ("b", "min_in_range", 1.0)]
    rule_specs = [
        ("a", "max_in_range", 1.0),
        ("a", "max_in_range", 2.0),
        *invalid_specs,
    ]
    validation.validate_lake(
        create_lake_df(spark, [("t", "a", LOAD_DATES[0], ["xy", None])]),
        create_rules_df(spark, rule_specs),
        store,
    )
    assert collect_rows(store.table("scorecard").read()) == [
        {"table_name": "t", "passed": 1, "failed": 1, "skipped": 2}
    ]


def test_quarantine_preserves_all_rows_and_is_idempotent(spark, store):
    df = create_local_df(
        spark, [(1, "a"), (2, None), (2, None), (3, "b")], "id int, note string"
    )
    rules_df = create_rules_df(spark, [("note", "values_are_not_empty", 1.0)])
    for _ in range(2):
        clean_df, quarantined_df = validation.quarantine(df, rules_df, store)
    assert sorted(clean_df.collect()) == [(1, "a"), (3, "b")]
    assert quarantined_df.collect() == [(2, None, [1])] * 2


def test_backfill_resumes_and_reprocesses_individual_days(spark, store):
    rules_df = create_rules_df(spark, [("size", "max_in_range", 5.0)])

    def backfill(size, **options):
        df = create_local_df(
            spark, [(day, size) for day in LOAD_DATES], "day date, size int"
        )
        history = index(
            collect_rows(
                validation.backfill_validation(df, rules_df, "day", store, **options)
            ),
            "day",
        )
        return [history[day]["passed"] for day in sorted(history)]

    assert backfill(1, first=date(2030, 1, 1)) == []
    assert backfill(1, last=LOAD_DATES[1], days_per_step=1) == [True, True]
    # Simulate an interrupted step that wrote rows for the third day but no commit marker.
    uncommitted_path = store.path(f"history/000000009-changes/day={LOAD_DATES[2]}")
    store.table("history").read().limit(1).drop("day").write.parquet(uncommitted_path)
    assert backfill(9) == [True, True, False, False]
    assert backfill(1, first=LOAD_DATES[3], redo=True) == [True, True, False, True]
