import numpy as np
import pytest

from rulewright.operators.labelling import dbscan
from rulewright.operators.labelling.corpus import union_profiles
from rulewright.operators.labelling.kmeans import fill_empty_clusters, kmeans_profiles
from rulewright.operators.labelling.label_model import fit_label_model, weak_labels
from rulewright.operators.labelling.votes import (
    CLUSTER_RULE_SCHEMA,
    CLUSTERERS,
    MEMBER_SCHEMA,
    VOTERS,
    Voter,
    voter_columns,
    build_vote_matrix,
    compute_voter_statistics,
)
from rulewright.plans.labelling import migrate_cluster_map, label_corpus
from rulewright.sources.store import Store
from rulewright.sources.tables import create_local_df
from tests import brute_force
from tests.odd_table import INF, NAN
from tests.support import group_rows, collect_rows

VOTER_NAMES = voter_columns(VOTERS)
VOTE_SCHEMA = "table_name string, column_name string, rule_type string, " + ", ".join(
    f"{v} int" for v in VOTER_NAMES
)


def create_corpus_df(spark, points, metrics, semantic_type="numeric"):
    rows = [
        ("t", name, "string", semantic_type, *map(float, point))
        for name, point in points.items()
    ]
    base_schema = (
        "table_name string, column_name string, dtype string, semantic_dtype string"
    )
    return union_profiles(
        [
            create_local_df(
                spark,
                rows,
                ", ".join([base_schema, *(f"{metric} double" for metric in metrics)]),
            )
        ]
    )


def test_votes_at_confidence_band_boundaries(spark):
    cases = {
        "a": (
            [("kmeans", "numeric_0", 0.8), ("dbscan", "numeric_02", 0.9)],
            (1, -1, 1, -1),
        ),
        "b": (
            [("kmeans", "numeric_0", 0.5), ("dbscan", "numeric_2", 0.79)],
            (-1, 1, -1, 1),
        ),
        "c": (
            [("kmeans", "numeric_0", 0.49), ("dbscan", "numeric_-1", 1.0)],
            (-1, -1, -1, -1),
        ),
        "d": (
            [("kmeans", "string_0", 0.9), ("dbscan", "numeric_2", NAN)],
            (-1, -1, -1, -1),
        ),
        "e": (
            [("kmeans", "numeric_0\n", 1.0), ("dbscan", None, 1.0)],
            (-1, -1, -1, -1),
        ),
        "f": ([], (-1, -1, -1, -1)),
    }
    members = [
        ("t", name, *assignment)
        for name, (assignments, _) in cases.items()
        for assignment in assignments
    ]
    cluster_rules = [("kmeans", "numeric", 0, "min_in_range")] * 2
    cluster_rules += [
        ("dbscan", "numeric", 2, "min_in_range"),
        ("dbscan", "numeric", 2, None),
    ]
    votes_df = build_vote_matrix(
        create_corpus_df(spark, dict.fromkeys(cases, ()), ()),
        create_local_df(
            spark,
            [*members, ("t", "unprofiled", "kmeans", "numeric_0", 1.0)],
            MEMBER_SCHEMA,
        ),
        create_local_df(spark, cluster_rules, CLUSTER_RULE_SCHEMA),
    )
    actual = (
        votes_df.filter("rule_type = 'min_in_range'")
        .orderBy("column_name")
        .select(*VOTER_NAMES)
        .collect()
    )
    assert actual == [expected for _, expected in cases.values()]


def test_label_model_identifies_more_reliable_voters(spark):
    rng = np.random.default_rng(5)
    # Probabilities of a high vote, a mid vote and abstention when the rule does not apply (row 0) and does (row 1).
    vote_probs = np.array([[0.02, 0.15, 0.83], [0.48, 0.25, 0.27]])
    vote_patterns = [(1, -1), (-1, 1), (-1, -1)]
    rows = [
        ("t", str(i), "min_in_range", *vote_patterns[first], *vote_patterns[second])
        for i in range(10_000)
        for first, second in [rng.choice(3, 2, p=vote_probs[i % 2])]
    ]
    votes_df = create_local_df(spark, rows, VOTE_SCHEMA)
    weights_df = fit_label_model(votes_df)
    precisions = dict(
        weights_df.filter("rule_type = 'min_in_range'")
        .select("voter", "precision")
        .collect()
    )
    # A voter's kappa is proportional to its true precision minus the precision of abstaining.
    high, mid, abstain = vote_probs[1] / vote_probs.sum(axis=0)
    for clusterer in CLUSTERERS:
        ratio = (precisions[f"{clusterer}_mid"] - 0.5) / (
            precisions[f"{clusterer}_high"] - 0.5
        )
        assert ratio == pytest.approx((mid - abstain) / (high - abstain), abs=0.05)
    assert weights_df.collect() == fit_label_model(votes_df.repartition(3)).collect()
    probs = {
        tuple(row.votes): row.prob
        for row in weak_labels(votes_df, weights_df).collect()
    }
    assert (
        probs[1, -1, 1, -1]
        > probs[1, -1, -1, -1]
        > probs[-1, 1, -1, -1]
        > probs[-1, -1, -1, -1]
        == 0.5
    )


def test_voters_with_correlated_errors_are_ranked_by_precision(spark):
    rng = np.random.default_rng(6)
    # Probabilities of a high vote, a mid vote and abstention for each clusterer and column category.
    vote_probs = {
        "suits": ([0.6, 0.2, 0.2], [0.7, 0.1, 0.2]),
        "misleads both": ([0.1, 0.5, 0.4], [0.4, 0.3, 0.3]),
        "does not suit": ([0.005, 0.06, 0.935], [0.05, 0.1, 0.85]),
    }
    categories = rng.choice(list(vote_probs), 12_000, p=[0.25, 0.04, 0.71])
    vote_patterns = np.array([(1, -1), (-1, 1), (-1, -1)])
    vote_matrix = np.array(
        [
            np.concatenate(
                [
                    vote_patterns[rng.choice(3, p=probs)]
                    for probs in vote_probs[category]
                ]
            )
            for category in categories
        ]
    )
    votes_df = create_local_df(
        spark,
        [
            ("t", str(i), "min_in_range", *row)
            for i, row in enumerate(vote_matrix.tolist())
        ],
        VOTE_SCHEMA,
    )
    precisions = dict(
        fit_label_model(votes_df)
        .filter("rule_type = 'min_in_range'")
        .select("voter", "precision")
        .collect()
    )
    true_precisions = {
        name: np.mean(categories[votes == 1] == "suits")
        for name, votes in zip(VOTER_NAMES, vote_matrix.T)
    }
    assert sorted(precisions, key=precisions.get) == sorted(
        true_precisions, key=true_precisions.get
    )
    assert 0.55 < min(precisions.values()) < max(precisions.values()) - 0.05 < 0.93


def test_overlapping_bands_both_vote_but_count_once(spark, store):
    voters = [
        Voter("kmeans", "sure", 0.9),
        Voter("kmeans", "any", 0.0),
        Voter("dbscan", "low", 0.0, 0.5),
    ]
    members = [
        ("t", "a", "kmeans", "x_0", 0.95),
        ("t", "b", "kmeans", "x_0", 0.1),
        ("t", "b", "dbscan", "x_0", 0.5),
    ]
    cluster_rules_df = create_local_df(
        spark,
        [(name, "x", 0, "min_in_range") for name in ("kmeans", "dbscan")],
        CLUSTER_RULE_SCHEMA,
    )
    profiles_df = create_corpus_df(spark, {"a": (), "b": ()}, ())
    labels_df = label_corpus(
        profiles_df,
        create_local_df(spark, members, MEMBER_SCHEMA),
        cluster_rules_df,
        store,
        voters=voters,
    )
    two_votes, one_vote = (
        labels_df.filter("rule_type = 'min_in_range'").orderBy("column_name").collect()
    )
    assert (two_votes.votes, one_vote.votes) == (
        [1, 1, -1],
        [-1, 1, -1],
    ) and two_votes.prob == pytest.approx(one_vote.prob, abs=0.02)


def test_migrated_labels_are_independent_of_cluster_numbering(spark, tmp_path):
    def create_members_df(cluster_ids):
        rows = [
            ("t", name, "kmeans", f"numeric_{cluster_id}", 0.9)
            for name, cluster_id in zip("abcdefg", cluster_ids)
        ]
        return create_local_df(spark, rows, MEMBER_SCHEMA)

    old_members_df = create_members_df([0, 0, 1, 1, 0])
    cluster_rules_df = create_local_df(
        spark, [("kmeans", "numeric", 0, "min_in_range")] * 2, CLUSTER_RULE_SCHEMA
    )
    # The first new cluster has a majority from the mapped cluster, the second is tied, and the third has no old members.
    for majority_id, tied_id, unmatched_id in ([0, 1, 2], [2, 0, 1]):
        new_members_df = create_members_df(
            [
                majority_id,
                majority_id,
                majority_id,
                tied_id,
                tied_id,
                majority_id,
                unmatched_id,
            ]
        )
        store = Store(spark, f"{tmp_path}/{tied_id}")
        migrate_cluster_map(old_members_df, cluster_rules_df, new_members_df, store)
        labels_df = label_corpus(
            new_members_df, new_members_df, store.table("cluster_rules").read(), store
        ).filter("label = 1")
        assert dict(
            labels_df.select("column_name", "rule_type").collect()
        ) == dict.fromkeys("abcf", "min_in_range")
        unmapped_df = (
            store.table("unmapped_clusters").read().select("cluster_no", "shared_count")
        )
        assert dict(unmapped_df.collect()) == {tied_id: 2, unmatched_id: 0}


def test_empty_cluster_centroid_moves_to_farthest_point(spark):
    points_df = create_local_df(
        spark,
        [([0.0], 5), ([1.0], 1), ([10.0], 2), ([30.0], 3)],
        "point array<double>, count bigint",
    )
    assert fill_empty_clusters(points_df, [[0.5], [900.0], [0.5]], 3) == [
        [0.5],
        [30.0],
        [10.0],
    ]


def test_empty_corpus_has_zero_counts_and_no_clusters(spark):
    statistics = collect_rows(
        compute_voter_statistics(create_local_df(spark, [], VOTE_SCHEMA))
    )
    assert len(statistics) == 208 and group_rows(
        statistics, "both_count", "coverage"
    ).keys() == {(0, None)}
    assert kmeans_profiles(create_corpus_df(spark, {}, ())).isEmpty()
    assert dbscan.dbscan_profiles(create_corpus_df(spark, {}, ())).isEmpty()


def test_kmeans_recovers_synthetic_clusters_and_handles_few_points(spark):
    rng = np.random.default_rng(2)
    cluster_sizes = {1e6: 30, 1e3: 20, 1.0: 10}
    points = {
        f"{scale}/{i}": [scale * rng.uniform(1, 1.2), 7]
        for scale in cluster_sizes
        for i in range(cluster_sizes[scale])
    }
    corpus_df = (
        create_corpus_df(spark, points, ["mean", "row_count"])
        .union(
            create_corpus_df(
                spark, {"same/1": [NAN], "same/2": [INF]}, ["row_count"], "boolean"
            )
        )
        .union(
            create_corpus_df(
                spark,
                {"one/1": [1], "two/1": [2], "two/2": [2]},
                ["row_count"],
                "string",
            )
        )
    )
    members = kmeans_profiles(corpus_df, k=3).collect()
    assert {
        (row.column_name.partition("/")[0], row.cluster_name) for row in members
    } == {
        *(
            (str(scale), f"numeric_{cluster_id}")
            for cluster_id, scale in enumerate(cluster_sizes)
        ),
        ("same", "boolean_0"),
        ("two", "string_0"),
        ("one", "string_1"),
    }
    assert min(row.confidence for row in members) > 0.9


@pytest.mark.parametrize(("dimensions", "point_pairs"), [(2, 0), (3, 10**9), (4, 500)])
def test_dbscan_matches_brute_force(spark, monkeypatch, dimensions, point_pairs):
    monkeypatch.setattr(dbscan, "MAX_POINT_PAIRS", point_pairs)
    rng = np.random.default_rng(dimensions)
    # Space dense blobs slightly more than the radius apart so that connectivity depends on individual point pairs.
    centres = (
        np.outer(np.cumsum(rng.uniform(1.1, 1.6, 25)), np.ones(dimensions))
        / np.sqrt(dimensions)
        - 10
    )
    blob_points = np.repeat(centres, 20, axis=0) + rng.uniform(
        -0.2, 0.2, (500, dimensions)
    )
    noise_points = np.repeat(centres, 4, axis=0) + rng.normal(0, 0.9, (100, dimensions))
    boundary_points = [
        np.eye(dimensions)[0] * x for x in [50] * 6 + [51] * 6 + [52, 53.5]
    ]
    points = {
        f"{rng.random():.9f}": point
        for point in [*blob_points, *noise_points, *noise_points[:30], *boundary_points]
    }
    features = ["mean", "median", "min", "max"][:dimensions]
    members = dbscan.dbscan_profiles(
        create_corpus_df(spark, points, features), features, 1.0, 6
    ).collect()
    actual = {
        row.column_name: (
            int(row.cluster_name.removeprefix("numeric_")),
            row.confidence,
            row.is_core,
        )
        for row in members
    }
    assert actual == brute_force.dbscan(points, 1.0, 6)
