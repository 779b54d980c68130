"""Recommender model serialization and profile scoring.

A model is stored as a table with one row per tree (`TREE_SCHEMA`). A rule type's confidence is the
sigmoid of the sum of the leaf values that a profile reaches in that type's trees.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewright.functions.sql import array_expr, quote_name, string_array_expr
from rulewright.operators.learning.trees import Tree, margin_of, sigmoid, to_matrix
from rulewright.operators.profiling.metrics import METRIC_NAMES
from rulewright.sources.scratch import materialize_with_metrics
from rulewright.sources.tables import create_local_df
from rulewright.vocabulary import COLUMN_KEY, RULE_TYPES

TREE_SCHEMA = (
    "tree_id bigint, rule_type string, split_feature array<string>, threshold array<double>, "
    "missing_left array<boolean>, left_child array<int>, right_child array<int>, leaf_value array<double>"
)

# A rule type is recommended if its confidence is strictly above this threshold.
CONFIDENCE_THRESHOLD = 0.5

# Limit the model size, because the model is sent to every executor that scores with it.
MAX_MODEL_LEAVES = 2_000_000


def feature_array(features: Sequence[str] = METRIC_NAMES) -> Column:
    """Assemble a profile's metric columns into the model's feature array."""
    return F.expr(array_expr(map(quote_name, features)))


@dataclass(frozen=True)
class Recommender:
    """One boosted-tree ensemble per rule type, in `RULE_TYPES` order, using the metrics named in `features`."""

    ensembles: Sequence[list[Tree]]
    features: tuple[str, ...] = METRIC_NAMES

    @classmethod
    def load(
        cls, trees_df: DataFrame, features: Sequence[str] = METRIC_NAMES
    ) -> "Recommender":
        """Load a model table, validating its size and that it references only `features` and known rule types."""
        trees_df, stats = materialize_with_metrics(
            trees_df, leaves="coalesce(sum(size(leaf_value)), 0)"
        )
        if (leaf_count := stats["leaves"]) > MAX_MODEL_LEAVES:
            raise ValueError(
                f"the model has {leaf_count} leaves; at most {MAX_MODEL_LEAVES} can be sent to tasks"
            )
        tree_rows = sorted(
            trees_df.toArrow().to_pylist(), key=lambda tree: tree["tree_id"]
        )
        unknown_names = {
            name for tree in tree_rows for name in tree["split_feature"]
        } - set(features)
        unknown_names |= {tree["rule_type"] for tree in tree_rows} - set(RULE_TYPES)
        if unknown_names:
            raise ValueError(
                f"the model names unknown metrics or rule types: {sorted(map(str, unknown_names))}"
            )
        ensembles = {rule_type: [] for rule_type in RULE_TYPES}
        for tree in tree_rows:
            tree["split_feature"] = [
                features.index(name) for name in tree["split_feature"]
            ]
            ensembles[tree["rule_type"]].append(
                Tree(*(tree[field] for field in Tree._fields))
            )
        return cls(list(ensembles.values()), tuple(features))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame that `load` can read."""
        trees = [
            (rule_type, tree)
            for rule_type, ensemble in zip(RULE_TYPES, self.ensembles)
            for tree in ensemble
        ]
        rows = [
            (
                tree_id,
                rule_type,
                [self.features[feature] for feature in tree.split_feature],
                *tree[1:],
            )
            for tree_id, (rule_type, tree) in enumerate(trees)
        ]
        return create_local_df(spark, rows, TREE_SCHEMA).coalesce(1)

    def confidences(self, features: Column) -> Column:
        """Predict each rule type's confidence from a feature array, in `RULE_TYPES` order."""
        return predict_confidences([self], F.lit(0), features)


def predict_confidences(
    models: Sequence[Recommender], model_index: Column, features: Column
) -> Column:
    """Score each row with the model at `model_index`, vectorized over Arrow batches."""
    ensembles = [list(model.ensembles) for model in models]
    rule_count = len(RULE_TYPES)

    @F.arrow_udf("array<double>")
    def confidences(model_indices: pa.Array, vectors: pa.Array) -> pa.Array:
        indices = model_indices.to_numpy()
        matrix = to_matrix(vectors)
        margins = np.zeros((len(indices), rule_count))
        for idx in np.unique(indices):
            model_input = np.ascontiguousarray(matrix[:, indices == idx])
            margins[indices == idx] = np.stack(
                [margin_of(trees, model_input) for trees in ensembles[idx]], axis=1
            )
        offsets = np.arange(0, margins.size + 1, rule_count, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, sigmoid(margins).ravel())

    return confidences(model_index, features)


def to_predictions(confidences: Column) -> Column:
    """Binarize confidences: 1 if above `CONFIDENCE_THRESHOLD`, else 0."""
    return F.transform(
        confidences, lambda confidence: (confidence > CONFIDENCE_THRESHOLD).cast("int")
    )


def score_rules(
    profiles: DataFrame, model: Recommender, keys: Sequence[str] = COLUMN_KEY
) -> DataFrame:
    """Return one row per profile and rule type with its `confidence`. Supports streaming DataFrames."""
    scores = model.confidences(feature_array(model.features))
    scored_df = profiles.select(
        *keys, F.posexplode(scores).alias("position", "confidence")
    )
    return scored_df.selectExpr(
        *keys, f"{string_array_expr(RULE_TYPES)}[position] AS rule_type", "confidence"
    )


def select_rules(
    profiles: DataFrame,
    model: Recommender,
    threshold: float = CONFIDENCE_THRESHOLD,
    keys: Sequence[str] = COLUMN_KEY,
) -> DataFrame:
    """Return the rows of `score_rules` whose confidence is strictly above `threshold`."""
    return score_rules(profiles, model, keys).filter(F.col("confidence") > threshold)


def build_recommendations(
    profiles: DataFrame, model: Recommender, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return each profile's selected `rule_types` (in `RULE_TYPES` order), `best_rule` and `best_confidence`."""
    rule_types_sql = string_array_expr(RULE_TYPES)
    max_score_sql = "array_max(scores)"
    threshold_sql = f"{threshold!r}D"
    return profiles.select(
        *COLUMN_KEY, model.confidences(feature_array(model.features)).alias("scores")
    ).selectExpr(
        *COLUMN_KEY,
        f"filter({rule_types_sql}, (name, position) -> scores[position] > {threshold_sql}) AS rule_types",
        f"IF({max_score_sql} > {threshold_sql}, {rule_types_sql}[array_position(scores, {max_score_sql}) - 1], NULL) AS best_rule",
        f"IF({max_score_sql} > {threshold_sql}, {max_score_sql}, NULL) AS best_confidence",
    )
