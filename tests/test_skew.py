"""Tests for handling skewed keys and large groups, with thresholds lowered to trigger those code paths on small data."""

import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulewright.functions import moments
from rulewright.operators.common import anchors, components, lookup
from rulewright.operators.common.ranking import random_order
from rulewright.operators.profiling import profiler
from rulewright.operators.profiling.profiler import profile_table
from rulewright.sources.scratch import materialize
from rulewright.sources.tables import create_local_df
from tests import brute_force
from tests.odd_table import INF, create_edge_case_df, per_column
from tests.support import (
    assert_same_rows,
    group_rows,
    get_query_plan,
    collect_rows,
    session_setting,
)


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 3)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_is_small, how):
    join_keys = ["hot"] * 40 + [None] * 10 + ["unmatched"] * 9 + ["cold"]
    skewed_df = create_local_df(spark, enumerate(join_keys), "id int, key string")
    lookup_df = create_local_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("cold", 4), ("unused", 5)],
        "key string, fact int",
    )
    salted_df = lookup.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_query_plan(salted_df) and "_salt" in get_query_plan(
        salted_df
    )
    assert Counter(salted_df.collect()) == Counter(
        lookup.null_safe_join(skewed_df, lookup_df, ["key"], how).collect()
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, nothing_is_small
):
    duplicates_df = materialize(
        spark.range(3200, numPartitions=32).selectExpr("'hot' AS key")
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = lookup.lookup_join(
            duplicates_df,
            create_local_df(spark, [("hot", 1)], "key string, fact int"),
            ["key"],
        )
        rows_per_partition = Counter(joined_df.select(F.spark_partition_id()).collect())
    assert (
        rows_per_partition.total() == 3200 and max(rows_per_partition.values()) < 1600
    )


def test_medians_remain_exact_after_bracket_refinement(spark, monkeypatch):
    monkeypatch.setattr(anchors, "MAX_BRACKET_VALUES", 5)
    monkeypatch.setattr(anchors, "HISTOGRAM_BUCKETS", 16)
    rng = np.random.default_rng(3)
    groups = {
        "even": rng.normal(size=400).tolist(),
        "heavy tails": (
            rng.choice([-1, 1], 301) * 10 ** rng.uniform(-300, 300, 301)
        ).tolist(),
        "two humps": [*rng.random(100), *(1e9 + rng.random(100))],
        "one hot value": [*rng.random(200), *[0.25] * 150],
        "middle on the bracket's edge": [
            *range(10),
            50,
            *np.linspace(50.1, 50.8, 8),
            99,
            100,
        ],
        "close together": [2.0**60 + 256 * step for step in range(200)],
        "infinite ends": [-INF, *rng.random(50), INF, INF],
        None: [1.0, 2.0],
    }
    count_rows = [
        (key, float(x), n)
        for key, values in groups.items()
        for x, n in Counter(values).items()
    ]
    counts_df = materialize(
        create_local_df(
            spark,
            [*count_rows, ("even", None, 900)],
            "key string, measure double, n bigint",
        )
    )
    summary_df = (
        anchors.with_anchors(counts_df, ["key"])
        .groupBy("key")
        .agg(
            F.expr(moments.median("measure")),
            F.expr("count_if(measure BETWEEN low AND high)"),
        )
    )
    results = summary_df.collect()
    assert {key: median for key, median, _ in results} == {
        key: statistics.median(values) for key, values in groups.items()
    }
    assert max(bracket_size for _, _, bracket_size in results) <= 5


def test_profile_matches_brute_force_on_large_scale_code_paths(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(anchors, "MAX_BRACKET_VALUES", 2)
    expected = per_column(brute_force.profile)
    assert_same_rows(profile_table(create_edge_case_df(spark)), expected, "column_name")


def test_random_order_assigns_consecutive_ranks_per_group(spark):
    df = spark.range(3000).selectExpr("id", "IF(id < 2000, 0, id % 7) AS shop")
    ranked_rows = collect_rows(random_order(df, ["id"], ["shop"]))
    for group in group_rows(ranked_rows, "shop").values():
        assert sorted(row["random_place"] for row in group) == list(
            range(1, len(group) + 1)
        )
        assert {row["group_size"] for row in group} == {len(group)}
    expected = [
        row for row in ranked_rows if row["shop"] == 0 and row["random_place"] <= 50
    ]
    assert_same_rows(
        random_order(df.filter("shop = 0").repartition(5), ["id"], ["shop"], limit=50),
        expected,
        "id",
    )


@pytest.mark.parametrize("task_edges", [0, 1000])
def test_connected_components_of_chain_star_and_isolated_node(
    spark, monkeypatch, task_edges
):
    monkeypatch.setattr(components, "MAX_TASK_EDGES", task_edges)
    edges = [
        *zip(range(39), range(1, 40)),
        *((leaf, 40) for leaf in range(41, 60)),
        (60, 60),
        (1, 0),
    ]
    nodes_df = spark.range(61).toDF("node")
    edges_df = create_local_df(spark, edges, "a bigint, b bigint")
    actual = group_rows(
        collect_rows(components.connected_components(nodes_df, edges_df)), "component"
    ).values()
    assert sorted(sorted(row["node"] for row in rows) for rows in actual) == [
        [*range(40)],
        [*range(40, 60)],
        [60],
    ]


def test_small_slice_profiling_avoids_joins_and_matches_large_slice_path(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 2000)
    df = spark.range(400).selectExpr(
        "IF(id < 200, -1, nullif(id % 20, 0)) AS shop",
        "IF(id = 399, 'none', lpad(string(id % 7), 1 + id % 3, '0')) AS code",
        "IF(id % 20 = 3, NULL, 1e9 + id / 8) AS price",
    )
    small_slice_profile_df = profile_table(df, by=["shop"])
    assert "Join" not in get_query_plan(small_slice_profile_df)
    expected = collect_rows(small_slice_profile_df)
    assert Counter(row["semantic_dtype"] for row in expected) == {
        "numeric": 40,
        "string": 1,
        "boolean": 1,
    }
    for limit in (100, 0):
        monkeypatch.setattr(profiler, "MAX_SLICE_CELLS", limit)
        profile_df = profile_table(df, by=["shop"])
        assert "SortMergeJoin" not in get_query_plan(profile_df)
        assert_same_rows(profile_df, expected, "shop", "column_name")
