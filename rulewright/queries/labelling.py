"""Queries that derive clusters, votes and weak labels from the stored profile corpus."""

from pyspark.sql import DataFrame, SparkSession

from rulewright.operators.labelling import corpus, dbscan, kmeans, votes
from rulewright.operators.learning.examples import label_vectors
from rulewright.plans.labelling import (
    migrate_cluster_map,
    draft_cluster_map,
    label_corpus,
    store_assignments,
    store_label_model,
)
from rulewright.queries.dataset import Dataset
from rulewright.sources.scratch import materialize
from rulewright.sources.store import Store
from rulewright.sources.tables import create_local_df
from rulewright.vocabulary import COLUMN_KEY

# Confidence bands to evaluate, as (clusterer, inclusive min percent, exclusive max percent).
CANDIDATE_BANDS = (
    ("kmeans", 90, None),
    ("kmeans", 70, 90),
    ("kmeans", 50, 70),
    ("kmeans", 30, 50),
    ("dbscan", 80, None),
    ("dbscan", 50, None),
    ("dbscan", 0, 50),
)


def union_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four per-type profile tables into one DataFrame with all 32 metrics."""
    return corpus.union_profiles(Dataset(spark, data_dir).profile_tables())


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored profiles to a feature matrix with no missing values."""
    return corpus.feature_matrix(Dataset(spark, data_dir).corpus())


def attach_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every stored profile to its k-means and DBSCAN cluster assignments, if any."""
    profiles = union_profiles(spark, data_dir).select(*COLUMN_KEY, "semantic_dtype")
    return votes.attach_clusters(
        profiles, Dataset(spark, data_dir).table("cluster_members")
    )


def cluster_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule type votes from the stored cluster assignments and the curated cluster-to-rule mapping."""
    return votes.compute_cluster_votes(*Dataset(spark, data_dir).clusters())


def vote_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix of all four votes for every profile and rule type."""
    return votes.build_vote_matrix(
        union_profiles(spark, data_dir), *Dataset(spark, data_dir).clusters()
    )


def voter_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the voters vote, individually and together."""
    return votes.compute_voter_statistics(vote_matrix(spark, data_dir))


def fit_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each voter's reliability per rule type without ground truth and store the result."""
    return store_label_model(
        vote_matrix(spark, data_dir), Store.scratch(spark, "label-model")
    )


def weak_label_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store a weak label and its probability for every profile and rule type."""
    clusters = Dataset(spark, data_dir).clusters()
    return label_corpus(
        union_profiles(spark, data_dir), *clusters, Store.scratch(spark, "labels")
    )


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stored cluster's size, typical metrics and mapped rule types."""
    dataset = Dataset(spark, data_dir)
    return votes.summarize_clusters(dataset.corpus(), *dataset.clusters())


def evaluate_voter_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each of the `CANDIDATE_BANDS` as a voter against the reviewed labels."""
    dataset = Dataset(spark, data_dir)
    voters = [
        votes.Voter(clusterer, f"from_{low}", low / 100, high and high / 100)
        for clusterer, low, high in CANDIDATE_BANDS
    ]
    matrix = votes.build_vote_matrix(
        union_profiles(spark, data_dir), *dataset.clusters(), voters
    )
    voter_quality = votes.compute_voter_quality(
        matrix, label_vectors(dataset.table("rule_labels")), voters
    )
    band_rows = [(voter.name, *band) for voter, band in zip(voters, CANDIDATE_BANDS)]
    bands = create_local_df(
        spark,
        band_rows,
        "voter string, clusterer string, min_percent int, max_percent int",
    )
    return bands.join(voter_quality, "voter").selectExpr(
        "rule_type", "* EXCEPT (voter, rule_type)"
    )


def carry_over_cluster_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the curated cluster-to-rule mapping to the new clusters based on membership overlap."""
    dataset = Dataset(spark, data_dir)
    return migrate_cluster_map(
        *dataset.clusters(),
        dataset.table("new_cluster_members"),
        Store.scratch(spark, "carry-over"),
    )


def draft_cluster_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest rule types on each cluster's lake columns and compare the results with the curated mapping."""
    dataset = Dataset(spark, data_dir)
    return draft_cluster_map(
        dataset.lake_cells_by_period(),
        "is_later",
        *dataset.lake_clusters(),
        Store.scratch(spark, "draft-map"),
    )


def kmeans_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight k-means clusters per semantic type and store the assignments."""
    assignments = kmeans.kmeans_profiles(Dataset(spark, data_dir).corpus())
    return store_assignments(
        assignments, "kmeans", Store.scratch(spark, "kmeans")
    ).selectExpr(
        *COLUMN_KEY,
        "substring_index(cluster_name, '_', 1) AS semantic_dtype",
        "cluster_name AS kmeans_cluster",
        "confidence AS kmeans_confidence",
    )


def dbscan_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find DBSCAN clusters and outliers per semantic type and store the assignments."""
    assignments = materialize(dbscan.dbscan_profiles(Dataset(spark, data_dir).corpus()))
    store_assignments(assignments, "dbscan", Store.scratch(spark, "dbscan"))
    return assignments.selectExpr(
        *COLUMN_KEY,
        "cluster_name AS dbscan_cluster",
        "confidence AS dbscan_confidence",
        "is_core",
    )
