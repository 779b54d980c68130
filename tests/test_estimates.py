"""Tests for approximate metrics on columns that far exceed the sketch size."""

import pytest

from rulewright.operators.profiling import estimates
from rulewright.operators.profiling.cells import count_table_values, to_cells
from rulewright.operators.profiling.metrics import get_metrics_by_name
from rulewright.operators.profiling.profiler import compute_raw_metrics
from rulewright.plans.profiling import update_trailing_profiles
from tests.support import group_rows, index, collect_rows

NUM_ROWS = 200_000


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "string(id) AS unique",
        "IF(id % 3 = 0, '', string(id)) AS one_hot",
        "string(IF(id % 2 = 0, id % 4000, -id)) AS many_warm",
        f"string({NUM_ROWS} DIV (id + 1)) AS long_tail",
        "IF(id % 500 = 0, string(id), 'same') AS nearly_constant",
        "IF(id % 5000 = 0, string(id), NULL) AS sparse",
        "string(NULL) AS void",
    )


@pytest.fixture(scope="module")
def exact(table):
    metrics = get_metrics_by_name("unique_values_count", "discrete_entropy")
    return index(
        collect_rows(compute_raw_metrics(to_cells(table), metrics)), "column_name"
    )


def test_distinct_counts(table, exact):
    for row in collect_rows(estimates.estimate_distinct_counts(to_cells(table))):
        assert row["unique_values_count"] == pytest.approx(
            exact[row["column_name"]]["unique_values_count"], rel=0.03
        )


def test_entropy(table, exact):
    estimated = index(
        collect_rows(estimates.estimate_entropy(to_cells(table))), "column_name"
    )
    for name, expected in exact.items():
        assert estimated[name]["discrete_entropy"] == pytest.approx(
            expected["discrete_entropy"], rel=0.01, abs=0.02
        )


def test_top_values(table):
    top_values_df = estimates.estimate_top_values(to_cells(table))
    counts_df = count_table_values(table).selectExpr(
        "column_name", "text AS top_value", "n"
    )
    by_column = group_rows(
        collect_rows(
            top_values_df.join(counts_df, ["column_name", "top_value"]).orderBy("place")
        ),
        "column_name",
    )
    assert {name: len(rows) for name, rows in by_column.items()} == dict.fromkeys(
        table.columns[:-1], 5
    )
    assert all(
        abs(row["estimated_count"] - row["n"]) <= NUM_ROWS / 1000
        for rows in by_column.values()
        for row in rows
    )
    assert [row["top_value"] for row in by_column["long_tail"]] == [
        "1",
        "2",
        "3",
        "4",
        "5",
    ]
    assert by_column["one_hot"][0]["top_value"] == ""


def test_trailing_windows_include_previously_summarised_days(spark, store):
    def create_daily_df(day, start_id):
        return spark.range(start_id, start_id + 10_000).selectExpr(
            f"DATE '2025-03-{day}' AS day", "id", "int(NULL) AS void"
        )

    for day, start_id in (("01", 0), ("07", 5000), ("08", 20_000)):
        windows_df = update_trailing_profiles(
            create_daily_df(day, start_id), "day", ["id", "void"], store
        )
    by_column = group_rows(collect_rows(windows_df.orderBy("end_day")), "column_name")
    assert [row["row_count"] for row in by_column["id"]] == [10_000, 20_000, 20_000]
    assert [row["unique_values_count"] for row in by_column["id"]] == pytest.approx(
        [10_000, 15_000, 20_000], rel=0.03
    )
    assert by_column["id"][1]["measure_median"] == pytest.approx(7500, abs=200)
    assert {
        (row["unique_values_count"], row["measure_median"]) for row in by_column["void"]
    } == {(0, None)}
