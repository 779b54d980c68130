"""Trees, their settings, and walking them for a whole batch of examples inside a task."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Tasks receive these functions with their code, so scoring needs no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BoostingParams(NamedTuple):
    """How trees are boosted. The defaults are untuned. The share `colsample_bytree` of features is drawn per node."""

    max_depth: int = 5
    min_child_samples: int = 20
    learning_rate: float = 0.1
    n_estimators: int = 20
    colsample_bytree: float = 1.0


class Tree(NamedTuple):
    """One entry per inner node, and one value per leaf. A child c >= 0 is a node, and c < 0 is leaf -c-1."""

    split_feature: list[int]
    threshold: list[float]
    missing_left: list[bool]
    left_child: list[int]
    right_child: list[int]
    leaf_value: list[float]

    @classmethod
    def leaf(cls, value: float) -> "Tree":
        return cls([], [], [], [], [], [value])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long Arrow lists as the columns of a matrix, with NaN for null."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(vectors), -1).T)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin.clip(-700, 700)))


def predict_leaves(tree: Tree, features: np.ndarray, node: int = 0) -> np.ndarray:
    """The leaf of each example (a column of `features`), or one number if the tree is a single leaf."""
    if node < 0 or not tree.threshold:
        # Every node passes over all examples, so the narrowest type that holds the leaves is the fastest.
        return np.min_scalar_type(-len(tree.leaf_value)).type(max(-node - 1, 0))
    values = features[tree.split_feature[node]]
    threshold = tree.threshold[node]
    goes_left = (
        ~(values > threshold) if tree.missing_left[node] else values <= threshold
    )
    left, right = (
        predict_leaves(tree, features, side[node])
        for side in (tree.left_child, tree.right_child)
    )
    return right + goes_left.view(np.int8) * (left - right)


def margin_of(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """The sum of the leaves that each example reaches: its log-odds."""
    margin = np.zeros(features.shape[1])
    for tree in trees:
        margin += np.take(tree.leaf_value, predict_leaves(tree, features))
    return margin
