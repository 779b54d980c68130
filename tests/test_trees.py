"""Tests for batch leaf prediction with stored trees."""

import numpy as np
import pytest

from rulewright.operators.learning.trees import Tree, predict_leaves


@pytest.mark.parametrize(
    ("leaves", "width"), [(2, 1), (32, 1), (128, 1), (129, 2), (300, 2)]
)
def test_leaf_indices_use_smallest_sufficient_dtype(leaves, width):
    num_splits = leaves - 1
    left = [-node - 1 for node in range(num_splits)]
    right = [*range(1, num_splits), -leaves]
    right_skewed_tree = Tree(
        [0] * num_splits,
        list(map(float, range(num_splits))),
        [False] * num_splits,
        left,
        right,
        [0.0] * leaves,
    )
    leaf_indices = predict_leaves(
        right_skewed_tree, np.array([[*range(leaves), np.nan]])
    )
    assert leaf_indices.tolist() == [*range(leaves), num_splits]
    assert leaf_indices.itemsize == width
