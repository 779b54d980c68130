"""Tests that input columns are preserved even when their names collide with the library's internal columns."""

import pytest

from rulewright.operators.profiling.sampling import sample_rows
from rulewright.operators.rules.row_rules import RowRules
from rulewright.plans.validation import quarantine, validate_table
from rulewright.sources.tables import read_parquet_stream
from rulewright.streaming.validation import read_clean_and_quarantine, route_rows
from tests.support import create_rules_df

EDGE_CASE_COLUMN_NAMES = (
    "place",
    "Route",
    "rule_id",
    "rule_ids",
    "group_size",
    "random_place",
    "row",
    "value_1",
    "a.b",
)


@pytest.fixture
def table(spark):
    return spark.range(1000, 1003).selectExpr(
        "id", *(f"'my {name}' AS `{name}`" for name in EDGE_CASE_COLUMN_NAMES)
    )


@pytest.fixture
def rules(spark):
    return create_rules_df(
        spark,
        [
            ("id", "max_in_range", 1001.0),
            ("id", "values_in_set", list(map(str, range(1002)))),
        ],
    )


@pytest.mark.parametrize("key", [None, ["id", "group_size"]])
def test_sampling_preserves_columns(table, key):
    sample_df = sample_rows(table, 2, key)
    assert sample_df.columns == table.columns and set(sample_df.collect()) < set(
        table.collect()
    )


def test_validation_preserves_columns(table, rules, store):
    validate_table(table, rules, store, order_by=["place"])
    violations_df = store.table("violating_rows").read()
    assert violations_df.columns == ["rule_id_", "place_", *table.columns]
    assert sorted(violations_df.collect()) == [
        (rule_id, 1, *table.tail(1)[0]) for rule_id in (1, 2)
    ]
    assert (
        RowRules(rules, table.schema).offenders(table, ["place"]).first().bad_rows == 1
    )


def test_batch_and_streaming_quarantine_preserve_columns(
    spark, table, rules, store, tmp_path
):
    table.write.parquet(str(tmp_path / "landing"))
    stream_store = type(store)(spark, str(tmp_path / "streamed"))
    route_rows(
        read_parquet_stream(spark, str(tmp_path / "landing"), table.schema),
        rules,
        stream_store,
    ).awaitTermination()
    *valid_rows, invalid_row = table.collect()
    for clean_df, quarantined_df in (
        quarantine(table, rules, store),
        read_clean_and_quarantine(stream_store, table.schema),
    ):
        assert (clean_df.columns, sorted(clean_df.collect())) == (
            table.columns,
            valid_rows,
        )
        assert (quarantined_df.columns, quarantined_df.collect()) == (
            [*table.columns, "rule_ids_"],
            [(*invalid_row, [1, 2])],
        )
