"""Estimate each voter's precision without ground truth, from its agreement with the other clusterers.

Whether a rule type applies to a column is a latent variable with a uniform prior. All clusterers use the
same metrics, so their errors are correlated; a likelihood that assumes independence would treat every
agreement as proof and rate all voters as perfect. Instead, each voter is scored only against the other
clusterers. Its precision is 1/2 if they support its columns no more than those on which its clusterer
abstains, and approaches 1 if they give all its columns their strongest vote (Cohen's kappa, 1960).
Their support depends on their own precisions, so the estimate is refined by fixed-point iteration.

Spark aggregates the votes into counts per vote pattern, and the model is fitted to those counts.
The voters' bands allow only a few patterns per rule type.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.operators.labelling.votes import (
    ABSTAINS,
    FIRES,
    VOTERS,
    Voter,
    voter_columns,
)
from rulewright.sources.tables import create_local_df
from rulewright.vocabulary import COLUMN_KEY, RULE_TYPES, SEED

ITERATIONS = 500

# The prior on a voter's precision, and its strength as a pseudo-count of votes.
PRIOR_PRECISION = 0.7
_PRIOR_VOTES = 10


def fit_label_model(
    votes: DataFrame,
    iterations: int = ITERATIONS,
    seed: int = SEED,
    voters: Sequence[Voter] = VOTERS,
) -> DataFrame:
    """Fit the model and return `fire_count`, `precision` and log-odds `weight` for each rule type and `voter`."""
    voter_cols = voter_columns(voters)
    patterns = sorted(votes.groupBy("rule_type", *voter_cols).count().collect())
    same_clusterer = np.array(
        [[voter.clusterer == other.clusterer for other in voters] for voter in voters]
    )
    rng = np.random.default_rng(seed)
    weights = []
    for rule_type in RULE_TYPES:
        rule_patterns = [
            pattern for pattern in patterns if pattern.rule_type == rule_type
        ]
        fired = np.array(
            [[row[name] == FIRES for name in voter_cols] for row in rule_patterns],
            float,
        ).reshape(-1, len(voter_cols))
        counts = np.array([row["count"] for row in rule_patterns], float)
        initial_precisions = PRIOR_PRECISION + rng.uniform(-0.05, 0.05, len(voter_cols))
        precisions = _estimate_precisions(
            fired, counts, same_clusterer, initial_precisions, iterations
        )
        weights += [
            (rule_type, name, int(fire_count), precision, _log_odds(precision))
            for name, fire_count, precision in zip(
                voter_cols, counts @ fired, precisions
            )
        ]
    schema = "rule_type string, voter string, fire_count bigint, precision double, weight double"
    return create_local_df(votes.sparkSession, weights, schema)


def _group_by_clusterer(voters: Sequence[Voter]) -> list[list[str]]:
    clusterers = dict.fromkeys(voter.clusterer for voter in voters)
    return [
        [voter.name for voter in voters if voter.clusterer == clusterer]
        for clusterer in clusterers
    ]


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _estimate_precisions(
    fired: np.ndarray,
    counts: np.ndarray,
    same_clusterer: np.ndarray,
    precision: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Refine the voters' `precision`, given which of them `fired` in each pattern and the patterns' `counts`."""
    fire_counts = fired * counts[:, None]
    abstain_counts = (fired @ same_clusterer == 0) * counts[:, None]
    total_votes = fire_counts.sum(axis=0)
    for _ in range(iterations):
        # For each pattern and voter, the posterior probability minus 0.5, using only the other clusterers' votes.
        margin = (
            1 / (1 + np.exp(-(fired * _log_odds(precision)) @ ~same_clusterer)) - 0.5
        )
        observed, expected = (
            (weights * margin).sum(axis=0) / np.maximum(weights.sum(axis=0), 1)
            for weights in (fire_counts, abstain_counts)
        )
        kappa = np.maximum(observed - expected, 0) / np.maximum(
            margin.max(axis=0, initial=0) - expected, 1e-9
        )
        precision = (total_votes * (1 + kappa) / 2 + _PRIOR_VOTES * PRIOR_PRECISION) / (
            total_votes + _PRIOR_VOTES
        )
    return precision


def weak_labels(
    votes: DataFrame, weights: DataFrame, voters: Sequence[Voter] = VOTERS
) -> DataFrame:
    """Combine the votes into `prob` and `label` (1, 0, or -1 if undecided). Abstentions are ignored."""
    voter_cols = voter_columns(voters)
    weights_by_rule = weights.groupBy("rule_type").agg(
        *(
            F.expr(f"max(IF(voter = '{name}', weight, NULL)) AS {name}_weight")
            for name in voter_cols
        )
    )

    def mean_weight_expr(voter_names: list[str]) -> str:
        total = " + ".join(
            f"IF({name} = {FIRES}, {name}_weight, 0D)" for name in voter_names
        )
        return f"({total}) / greatest({' + '.join(f'int({name} = {FIRES})' for name in voter_names)}, 1)"

    log_odds_expr = " + ".join(map(mean_weight_expr, _group_by_clusterer(voters)))
    # The weights are small enough to broadcast: one row per rule type.
    return (
        votes.join(F.broadcast(weights_by_rule), "rule_type")
        .selectExpr(
            *COLUMN_KEY,
            "rule_type",
            f"array({', '.join(voter_cols)}) AS votes",
            f"{log_odds_expr} AS evidence",
        )
        .selectExpr("* EXCEPT (evidence)", "1 / (1 + exp(-evidence)) AS prob")
        .selectExpr(
            "*",
            f"CASE WHEN prob > 0.5 THEN 1 WHEN prob < 0.5 THEN 0 ELSE {ABSTAINS} END AS label",
        )
    )
