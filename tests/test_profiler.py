import pytest

from rulewright.operators.profiling.cells import count_values, lake_cells, to_cells
from rulewright.operators.profiling.metrics import (
    BASE_GROUP,
    Metric,
    get_metrics_by_name,
    placeholder_share,
)
from rulewright.operators.profiling.profiler import (
    profile_counts,
    profile_long_text,
    profile_table,
)
from rulewright.sources.scratch import materialize
from rulewright.sources.tables import create_local_df
from tests import brute_force
from tests.odd_table import NAN, create_edge_case_df, per_column
from tests.support import (
    assert_same_rows,
    index,
    create_lake_df,
    collect_rows,
    session_setting,
)


def index_by_column_name(profile_df):
    return index(collect_rows(profile_df), "column_name")


def test_metrics_match_hand_computed_values(spark):
    rows = [
        (1.0, "ab-1", "10", "01.01.2024"),
        (2.0, "ab-1", "20", "02.01.2024"),
        (2.0, "CD-2", "007", "02.01.2024"),
        (4.0, "n/a", "20", "31.02.2024"),
        (16.0, "", "3", "05.01.2024"),
        (None, None, None, None),
    ]
    profile = index_by_column_name(
        profile_table(
            create_local_df(
                spark, rows, "amount double, code string, qty string, day string"
            )
        )
    )
    expected = {
        "amount": {
            "median": 2,
            "variance": 31.2,
            "pearson_skewness": 1.611258,
            "geometric_mean": 3.031433,
        },
        "code": {
            "discrete_entropy": 1.921928,
            "lower_case_strings": 0.6,
            "trivial_values": 0.2,
            "empty_property": 1,
        },
        "qty": {
            "sum": 60,
            "mode": 20,
            "std_dev": 6.899275,
            "top_pattern_counts": 3,
            "string_length_max": None,
        },
        "day": {
            "absent_property": 2,
            "min_timestamp": 1704067200,
            "unique_pattern_count": 1,
            "mean": None,
        },
    }
    for name, metrics in expected.items():
        assert {metric: profile[name][metric] for metric in metrics} == pytest.approx(
            metrics, abs=1e-6
        )


@pytest.mark.parametrize(("partitions", "ansi"), [(1, "true"), (7, "false")])
def test_edge_case_profile_is_independent_of_partitioning_and_ansi_mode(
    spark, partitions, ansi
):
    with session_setting(spark, "spark.sql.ansi.enabled", ansi):
        profile_df = profile_table(
            create_edge_case_df(spark).repartition(partitions), "t"
        )
        assert_same_rows(profile_df, per_column(brute_force.profile), "column_name")


def test_empty_table_profile_includes_all_columns(spark):
    expected = per_column(brute_force.profile, slice(0))
    assert_same_rows(
        profile_table(create_edge_case_df(spark, slice(0))), expected, "column_name"
    )


def test_drop_nulls_first_counts_only_failed_casts_as_absent(spark):
    metrics = get_metrics_by_name("row_count", "absent_property")
    profile = index_by_column_name(
        profile_table(
            create_edge_case_df(spark), metrics=metrics, drop_nulls_first=True
        )
    )
    counts = {
        name: (row["row_count"], row["absent_property"])
        for name, row in profile.items()
    }
    assert (counts["amount"], counts["day"], counts["blank"]) == (
        (6, 0),
        (4, 2),
        (0, 0),
    )


def test_infers_semantic_type_per_slice(spark):
    df = create_local_df(
        spark,
        [(1, "5"), (1, "6"), (2, "x"), (None, "t"), (3, None)],
        "shop int, code string",
    )
    profile = collect_rows(
        profile_table(df, by=["shop"], metrics=get_metrics_by_name("row_count"))
    )
    assert {
        row["shop"]: (row["semantic_dtype"], row["row_count"]) for row in profile
    } == {
        1: ("numeric", 2),
        2: ("string", 1),
        3: ("boolean", 1),
        None: ("boolean", 1),
    }


def test_rejects_slicing_by_reserved_column_name(spark):
    with pytest.raises(ValueError, match="rename"):
        profile_table(create_edge_case_df(spark), by=["text"])


def test_nested_values_use_deep_equality(spark):
    rows = [
        ([0.0, NAN], {"a": 1, "b": 2}, {"x": -0.0}, b"\x00"),
        ([-0.0, NAN], {"b": 2, "a": 1}, {"x": 0.0}, b"\xff"),
        ([None, 0.0], {}, {"x": None}, b"\xfe"),
        ([], None, None, b"\xfe"),
        (None, None, None, None),
    ]
    df = create_local_df(
        spark,
        rows,
        "list array<float>, tags map<string, int>, spot struct<x: double>, raw binary",
    )
    profile = index_by_column_name(
        profile_table(
            df, metrics=get_metrics_by_name("property_count", "unique_values_count")
        )
    )
    assert {name: tuple(row.values())[1:] for name, row in profile.items()} == {
        "list": ("other", "other", 4, 3),
        "tags": ("other", "other", 3, 2),
        "spot": ("other", "other", 3, 2),
        "raw": ("other", "other", 4, 3),
    }


def test_failing_metric_returns_null_without_affecting_other_metrics(spark, caplog):
    metrics = [
        Metric("misspelt", BASE_GROUP, "sum(no_such_column)"),
        Metric("divides_by_zero", "numeric", "sum(n DIV (n - n))"),
        Metric("dashes", "string", placeholder_share(["ab-1", "CD-2"])),
        *get_metrics_by_name("row_count"),
    ]
    profile = index_by_column_name(
        profile_table(create_edge_case_df(spark).select("id", "text"), metrics=metrics)
    )
    assert [profile["id"][metric.name] for metric in metrics] == [None, None, None, 8]
    assert profile["text"]["dashes"] == 2 / 7
    assert (
        "metric misspelt failed" in caplog.text
        and "metric divides_by_zero failed" in caplog.text
    )


def test_distinguishes_long_strings_by_last_character(spark):
    columns = {
        "long": ["x" * 50_000 + suffix for suffix in ("a", "b", "b", "1")] + ["", None],
        "void": [None] * 6,
    }
    df = create_local_df(spark, zip(*columns.values()), "long string, void string")
    expected = [
        {
            "column_name": name,
            **brute_force.base_metrics(values),
            **brute_force.string_metrics(values),
        }
        for name, values in columns.items()
    ]
    assert_same_rows(profile_long_text(to_cells(df)), expected, "column_name")


def test_nested_values_are_counted_by_digest_and_retain_patterns(spark):
    arrays = [
        [1, 2],
        [1, 2],
        [3, 4],
        [10, 2],
        [*range(5000)],
        [*range(4999), 4998],
        None,
    ]
    profile = profile_table(
        create_local_df(spark, zip(arrays), "numbers array<int>")
    ).first()
    assert (
        profile.property_count,
        profile.unique_values_count,
        profile.top_value_counts,
    ) == (6, 5, 2)
    assert (
        profile.unique_pattern_count,
        profile.top_pattern_counts,
        profile.bottom_pattern_counts,
    ) == (3, 3, 1)


def test_all_text_flag_does_not_change_profile_of_edge_case_strings(spark):
    columns = {
        "words": ["a", "7", "", None],
        "numbers": ["007", "7", " ", "2.5"],
        "blank": [""],
        None: ["t", None],
    }
    lake_df = create_lake_df(
        spark, [("t", name, None, values * 2) for name, values in columns.items()]
    )
    counts_df = materialize(count_values(lake_cells(lake_df)))
    assert_same_rows(
        profile_counts(counts_df, all_text=True),
        collect_rows(profile_counts(counts_df)),
        "column_name",
    )
