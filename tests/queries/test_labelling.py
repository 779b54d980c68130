import math
from collections import Counter

import numpy as np

from rulewright.operators.labelling.votes import VOTERS, voter_columns
from rulewright.operators.profiling.metrics import METRIC_NAMES, get_metrics_for_type
from rulewright.operators.rules.catalog import RULE_KEY
from rulewright.queries import checks, labelling
from rulewright.vocabulary import COLUMN_KEY, RULE_TYPES
from tests import brute_force
from tests.samples import get_column_values, column_key_to_dict
from tests.support import assert_same_rows, group_rows, index


def test_feature_matrix(samples):
    expected = []
    for key, metrics in samples.corpus.items():
        values = [
            brute_force.finite_or_none(metrics.get(name)) for name in METRIC_NAMES
        ]
        expected.append(
            {
                **column_key_to_dict(key),
                "features": [x or 0.0 for x in values],
                "missing": [x is None for x in values],
            }
        )
    assert_same_rows(samples.run(labelling.feature_matrix), expected, *COLUMN_KEY)


def test_every_voter_gets_a_weight_for_every_rule_type(samples):
    weights = index(samples.run(labelling.fit_label_model), "rule_type", "voter")
    assert weights.keys() == {
        (rule_type, voter)
        for rule_type in RULE_TYPES
        for voter in voter_columns(VOTERS)
    }
    assert all(
        0.5 < row["precision"] < 1 and row["weight"] > 0 for row in weights.values()
    )


def test_voter_precisions_vary_and_stay_below_one(many_samples):
    precisions = [
        row["precision"]
        for row in many_samples.run(labelling.fit_label_model)
        if row["fire_count"] >= 20
    ]
    assert len(precisions) > 40 and max(precisions) < 0.98 and np.std(precisions) > 0.05
    assert max(Counter(precisions).values()) <= 2


def test_voter_bands_are_evaluated_against_reviewed_labels(samples):
    assignments = samples.assignments("cluster_members")
    expected = []
    for rule_index, rule_type in enumerate(RULE_TYPES):
        positives = {
            key for key, targets in samples.examples.items() if targets[rule_index]
        }
        for clusterer, low, high in labelling.CANDIDATE_BANDS:
            band = samples.cluster_map, rule_type, low / 100, (high or math.inf) / 100
            fired = {
                key
                for key in samples.corpus
                if brute_force.voter_fires(assignments.get((*key, clusterer)), *band)
            }
            expected.append(
                {
                    "rule_type": rule_type,
                    "clusterer": clusterer,
                    "min_percent": low,
                    "max_percent": high,
                }
                | {
                    "fire_count": len(fired),
                    "coverage": len(fired) / len(samples.corpus),
                }
                | {
                    "precision": brute_force.safe_divide(
                        len(fired & positives), len(fired & samples.examples.keys())
                    )
                }
                | {
                    "recall": brute_force.safe_divide(
                        len(fired & positives), len(positives)
                    )
                }
            )
    assert_same_rows(
        samples.run(labelling.evaluate_voter_bands),
        expected,
        "rule_type",
        "clusterer",
        "min_percent",
    )


def test_cluster_rules_are_migrated_by_member_overlap(samples):
    old = samples.assignments("cluster_members")
    new = samples.assignments("new_cluster_members")
    expected = brute_force.count_migration_support(old, samples.cluster_map, new)
    assert sorted(
        tuple(row.values()) for row in samples.run(labelling.carry_over_cluster_rules)
    ) == sorted(
        (*key, members, shared, support, 2 * support > shared)
        for key, (members, shared, support) in expected.items()
    )


def test_cluster_rules_are_drafted_from_backtest_results(samples):
    holds = {
        key: row["holds"]
        for key, row in index(samples.run(checks.backtest_all_rules), *RULE_KEY).items()
    }
    expected = []
    for cluster, members in group_rows(
        samples.assignments("lake_cluster_members").values(), "cluster"
    ).items():
        for rule_type in RULE_TYPES:
            results = [
                holds[*key, rule_type]
                for key in index(members, *COLUMN_KEY)
                if (*key, rule_type) in holds
            ]
            flags = (
                2 * sum(results) > len(results),
                (*cluster, rule_type) in samples.cluster_map,
            )
            expected.append((*cluster, rule_type, len(results), sum(results), *flags))
    assert sorted(
        tuple(row.values()) for row in samples.run(labelling.draft_cluster_rules)
    ) == sorted(expected)


def test_weak_labels_are_consistent_with_votes(samples):
    labels = index(samples.run(labelling.weak_label_corpus), *RULE_KEY)
    votes = index(samples.run(labelling.vote_matrix), *RULE_KEY)
    assert labels.keys() == votes.keys()
    for key, row in labels.items():
        assert row["votes"] == [votes[key][voter] for voter in voter_columns(VOTERS)]
        if 1 in row["votes"]:
            assert row["label"] == 1 and 0.5 < row["prob"] <= 1
        else:
            assert (row["label"], row["prob"]) == (-1, 0.5)
    patterns = group_rows(
        ({**row, "votes": tuple(row["votes"])} for row in labels.values()),
        "rule_type",
        "votes",
    )
    assert all(
        len(set(get_column_values(rows, "prob"))) == 1 for rows in patterns.values()
    )


def get_standardised_features(profiles, semantic_type):
    metric_names = [metric.name for metric in get_metrics_for_type(semantic_type)]
    values = np.ma.masked_invalid(
        np.array(
            [[profile[name] for name in metric_names] for profile in profiles], float
        )
    )
    log_values = np.sign(values) * np.log1p(np.abs(values))
    has_variance = (log_values.max(axis=0) > log_values.min(axis=0)).filled(False)
    return ((log_values - log_values.mean(axis=0)) / log_values.std(axis=0)).filled(
        0.0
    ) * has_variance


def test_kmeans_assigns_profiles_to_nearest_centroid(samples):
    assignments = samples.run(labelling.kmeans_profiles)
    assert index(assignments, *COLUMN_KEY).keys() == samples.corpus.keys()
    for semantic_type, rows in group_rows(assignments, "semantic_dtype").items():
        points = get_standardised_features(
            [samples.corpus[key] for key in index(rows, *COLUMN_KEY)], semantic_type
        )
        cluster_ids = np.array(
            [
                int(name.removeprefix(f"{semantic_type}_"))
                for name in get_column_values(rows, "kmeans_cluster")
            ]
        )
        num_clusters = min(8, len(np.unique(points, axis=0)))
        assert set(cluster_ids) == set(range(num_clusters))
        centroids = np.array(
            [
                points[cluster_ids == cluster_id].mean(axis=0)
                for cluster_id in range(num_clusters)
            ]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        nearest, second_nearest = np.sort(distances, axis=1).T[:2]
        confidence_matches = (
            np.abs(
                1
                - nearest / second_nearest
                - get_column_values(rows, "kmeans_confidence")
            )
            <= 0.05
        )
        assert (
            np.mean(confidence_matches & (distances.argmin(axis=1) == cluster_ids))
            >= 0.99
        )


def test_dbscan_matches_brute_force(samples):
    expected = []
    for semantic_type, profiles in group_rows(
        samples.corpus.values(), "semantic_dtype"
    ).items():
        points = {}
        for key, p in index(profiles, *COLUMN_KEY).items():
            dominance = brute_force.safe_divide(
                p["top_value_counts"] or 0.0, p["property_count"]
            )
            points[key] = [
                brute_force.finite_or_none(x) or 0.0
                for x in (p["value_absent"], p["unique_values"], dominance)
            ]
        expected += [
            {
                **column_key_to_dict(key),
                "dbscan_cluster": f"{semantic_type}_{cluster_id}",
                "dbscan_confidence": confidence,
                "is_core": is_core,
            }
            for key, (cluster_id, confidence, is_core) in brute_force.dbscan(
                points, 0.0007, 5
            ).items()
        ]
    assert_same_rows(samples.run(labelling.dbscan_profiles), expected, *COLUMN_KEY)
