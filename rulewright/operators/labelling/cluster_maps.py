"""Build cluster-to-rule-type mappings for a new clustering.

Cluster ids are not comparable across clusterings, so a mapping cannot be reused. A new one is derived
from the cluster members: from their previous assignments, or from the rules that their data passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.functions.sql import array_expr, string_array_expr
from rulewright.operators.common.lookup import lookup_join
from rulewright.operators.labelling.votes import (
    CLUSTER_KEY,
    get_cluster_rule_types,
    filter_valid_assignments,
)
from rulewright.vocabulary import COLUMN_KEY, RULE_TYPES


def carry_over_cluster_rules(
    old_members: DataFrame, cluster_rules: DataFrame, new_members: DataFrame
) -> DataFrame:
    """For each new cluster and rule type, flag whether the rule type is `carried` over from the old mapping.

    Of a cluster's `member_count` members, `shared_count` have an old assignment from the same clusterer, and
    `support_count` of those were mapped to the rule type. Support must exceed half of `shared_count`.
    """
    join_keys = [*COLUMN_KEY, "clusterer"]
    old_rules = lookup_join(
        filter_valid_assignments(old_members),
        get_cluster_rule_types(cluster_rules),
        CLUSTER_KEY,
        "left",
    )
    members = filter_valid_assignments(new_members).join(
        old_rules.selectExpr(*join_keys, "rule_types", "true AS shared"),
        join_keys,
        "left",
    )
    count_aggs = F.count("*").alias("member_count"), F.count("shared").alias(
        "shared_count"
    )
    clusters = members.groupBy(*CLUSTER_KEY).agg(
        *count_aggs, F.expr(_tally("rule_types")).alias("support_count")
    )
    return _explode_by_rule_type(clusters, "support_count").selectExpr(
        "*", "2 * support_count > shared_count AS carried"
    )


def propose_cluster_rules(
    members: DataFrame, backtest: DataFrame, cluster_rules: DataFrame
) -> DataFrame:
    """For each cluster and rule type, set `proposed` from the `backtest` results of the cluster's members.

    A rule type is proposed if it passes (`hold_count`) on more than half of the members tested (`tested_count`).
    `mapped` flags pairs that are already in the existing mapping, which may be empty.
    """
    outcomes = backtest.groupBy(*COLUMN_KEY).agg(
        F.collect_set("rule_type").alias("tested"),
        F.expr("collect_set(IF(holds, rule_type, NULL)) AS holding"),
    )
    clusters = (
        filter_valid_assignments(members)
        .join(outcomes, list(COLUMN_KEY), "left")
        .groupBy(*CLUSTER_KEY)
        .agg(
            F.expr(_tally("tested")).alias("tested_count"),
            F.expr(_tally("holding")).alias("hold_count"),
        )
        .join(get_cluster_rule_types(cluster_rules), list(CLUSTER_KEY), "left")
    )
    return _explode_by_rule_type(clusters, "tested_count", "hold_count").selectExpr(
        "* EXCEPT (rule_types)",
        "2 * hold_count > tested_count AS proposed",
        "array_contains(rule_types, rule_type) IS TRUE AS mapped",
    )


def _tally(array_col: str) -> str:
    """Build a SQL aggregate counting the rows whose `array_col` contains each rule type, in `RULE_TYPES` order."""
    return array_expr(
        f"count_if(array_contains({array_col}, '{rule_type}'))"
        for rule_type in RULE_TYPES
    )


def _explode_by_rule_type(clusters: DataFrame, *count_cols: str) -> DataFrame:
    non_key_cols = [name for name in clusters.columns if name not in CLUSTER_KEY]
    return clusters.selectExpr(
        "*", f"posexplode({string_array_expr(RULE_TYPES)}) AS (position, rule_type)"
    ).selectExpr(
        *CLUSTER_KEY,
        "rule_type",
        *(
            f"{name}[position] AS {name}" if name in count_cols else name
            for name in non_key_cols
        ),
    )
