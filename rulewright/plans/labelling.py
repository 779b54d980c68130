"""Jobs that cluster a profile corpus and label it."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulewright.operators.labelling import cluster_maps
from rulewright.operators.labelling.label_model import (
    ITERATIONS,
    fit_label_model,
    weak_labels,
)
from rulewright.operators.labelling.votes import (
    CLUSTER_KEY,
    MEMBER_SCHEMA,
    VOTERS,
    Voter,
    build_vote_matrix,
)
from rulewright.plans.backtests import backtest
from rulewright.sources.scratch import materialize
from rulewright.sources.store import Store
from rulewright.vocabulary import SEED

log = logging.getLogger(__name__)


def store_assignments(
    assignments: DataFrame, clusterer: str, store: Store
) -> DataFrame:
    """Write cluster assignments to `<clusterer>_members`, using the schema expected by the voting step."""
    return store.table(f"{clusterer}_members").replace(
        assignments.select(*StructType.fromDDL(MEMBER_SCHEMA).names)
    )


def migrate_cluster_map(
    old_members: DataFrame,
    cluster_rules: DataFrame,
    new_members: DataFrame,
    store: Store,
) -> DataFrame:
    """Migrate a cluster-to-rule mapping to a new clustering and write it to `cluster_rules`.

    New clusters with no rule type are written to `unmapped_clusters`, where a `shared_count` of 0 means
    that none of their members were in an old cluster. Returns the evidence from `carry_over_cluster_rules`.
    """
    evidence = materialize(
        cluster_maps.carry_over_cluster_rules(old_members, cluster_rules, new_members)
    )
    clusters = evidence.groupBy(*CLUSTER_KEY, "member_count", "shared_count").agg(
        F.bool_or("carried").alias("mapped")
    )
    unmapped = store.table("unmapped_clusters").replace(
        clusters.filter("NOT mapped").drop("mapped")
    )
    unmapped_count, no_overlap_count = unmapped.selectExpr(
        "count(*)", "count_if(shared_count = 0)"
    ).first()
    if unmapped_count:
        log.warning(
            "%d new clusters get no rule type; %d of them share no member with an old one",
            unmapped_count,
            no_overlap_count,
        )
    store.table("cluster_rules").replace(
        evidence.filter("carried").select(*CLUSTER_KEY, "rule_type")
    )
    return evidence


def draft_cluster_map(
    cells: DataFrame,
    split_column: str,
    members: DataFrame,
    cluster_rules: DataFrame,
    store: Store,
) -> DataFrame:
    """Write the rule types that pass a backtest for most of each cluster's columns to `cluster_rules`.

    See `backtest` for the format of `cells`. Returns the evidence from `propose_cluster_rules`,
    alongside the existing mapping.
    """
    evidence = materialize(
        cluster_maps.propose_cluster_rules(
            members, backtest(cells, split_column, store), cluster_rules
        )
    )
    store.table("cluster_rules").replace(
        evidence.filter("proposed").select(*CLUSTER_KEY, "rule_type")
    )
    return evidence


def store_label_model(
    votes: DataFrame,
    store: Store,
    iterations: int = ITERATIONS,
    seed: int = SEED,
    voters: Sequence[Voter] = VOTERS,
) -> DataFrame:
    """Fit one label model per rule type and write the `voter_weights` table."""
    return store.table("voter_weights").replace(
        fit_label_model(votes, iterations, seed, voters=voters).coalesce(1)
    )


def label_corpus(
    profiles: DataFrame,
    members: DataFrame,
    cluster_rules: DataFrame,
    store: Store,
    seed: int = SEED,
    voters: Sequence[Voter] = VOTERS,
) -> DataFrame:
    """Write the `vote_matrix`, the `voter_weights` learned from it, and the `labels` used for training."""
    votes = store.table("vote_matrix").replace(
        build_vote_matrix(profiles, members, cluster_rules, voters)
    )
    weights = store_label_model(votes, store, seed=seed, voters=voters)
    return store.table("labels").replace(weak_labels(votes, weights, voters))
