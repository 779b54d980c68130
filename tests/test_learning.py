import subprocess
import sys
from datetime import date

import numpy as np
import pytest
from pyspark import cloudpickle

from rulewright.operators.labelling.corpus import union_profiles
from rulewright.operators.learning.recommender import (
    TREE_SCHEMA,
    Recommender,
    build_recommendations,
    score_rules,
)
from rulewright.operators.learning.trees import BoostingParams, margin_of
from rulewright.plans.suggestion import suggest_for_table
from rulewright.sources.scratch import materialize
from rulewright.sources.tables import create_local_df
from tests.support import index, collect_rows

FAST_TRAINING_SETTINGS = BoostingParams(n_estimators=4, learning_rate=0.2)

# SQL conditions under which the synthetic labels below are 1.
GROUND_TRUTH_CONDITIONS = {
    "values_are_unique": "unique_values > 0.7",
    "avg_in_range": "mean IS NOT NULL AND row_count > 500",
    "values_are_not_empty": "true",
}


@pytest.fixture(scope="module")
def corpus(spark):
    profiles_df = spark.range(1500).selectExpr(
        "concat('table_', id DIV 6) AS table_name",
        "string(id) AS column_name",
        "'string' AS dtype",
        "'numeric' AS semantic_dtype",
        "pmod(hash(id, 1), 1000) / 1000 AS unique_values",
        "double(pmod(hash(id, 2), 1000)) AS row_count",
        "IF(id % 3 = 0, NULL, double(hash(id, 3))) AS mean",
        "double('inf') AS variance",
    )
    return materialize(union_profiles([profiles_df]))


@pytest.fixture(scope="module")
def labels(corpus):
    stack_args = ", ".join(
        f"'{rule_type}', IF({condition}, 1, -1)"
        for rule_type, condition in GROUND_TRUTH_CONDITIONS.items()
    )
    return corpus.selectExpr(
        "table_name",
        "column_name",
        f"stack(3, {stack_args}) AS (rule_type, label)",
        "0.9D AS prob",
    )


def test_missing_metrics_take_default_branch_and_zero_margin_is_not_selected(
    spark, corpus
):
    trees = [
        (0, "min_in_range", ["mean"], [1e99], [False], [-1], [-2], [-1.0, 1.0]),
        (1, "max_in_range", ["mean"], [-1e99], [True], [-1], [-2], [0.5, -0.5]),
        (2, "max_in_range", [], [], [], [], [], [0.5]),
    ]
    recommendations_df = build_recommendations(
        corpus, Recommender.load(create_local_df(spark, trees, TREE_SCHEMA))
    )
    rows = index(collect_rows(recommendations_df), "column_name")
    assert (rows["0"]["rule_types"], rows["0"]["best_rule"]) == (
        ["min_in_range", "max_in_range"],
        "min_in_range",
    )
    assert (
        rows["1"]["rule_types"],
        rows["1"]["best_rule"],
        rows["1"]["best_confidence"],
    ) == ([], None, None)


def test_rejects_model_with_unknown_metric(spark):
    trees = [(0, "min_in_range", ["kurtosis"], [1.0], [True], [-1], [-2], [0.0, 1.0])]
    with pytest.raises(ValueError, match="kurtosis"):
        Recommender.load(create_local_df(spark, trees, TREE_SCHEMA))


def test_executor_code_unpickles_without_library_installed():
    script = "import pickle, sys; sys.modules['rulewright'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(margin_of),
        check=True,
        timeout=60,
    )
