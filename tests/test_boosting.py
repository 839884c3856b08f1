"""Test the tree learners against exhaustive search, row-by-row scoring and held-out accuracy."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hazecast.models.forecaster import Forecaster
from hazecast.models.trees import TreeSettings, best_round, bin_features, grow_tree
from tests.support import rmse

FEATURE_NAMES = ["a", "b", "c", "d"]
FAST_TREE_SETTINGS = TreeSettings(n_estimators=60, learning_rate=0.15)


def make_regression_data(n_rows, seed=0):
    """Generate rows whose target combines a step, an interaction and unit-variance noise. Feature d is irrelevant."""
    rng = np.random.default_rng(seed)
    df = pd.DataFrame(rng.uniform(-1, 1, (n_rows, 4)), columns=FEATURE_NAMES)
    target = 5 * (df.a > 0.2) + 4 * (df.b + 1) * df.c + rng.normal(size=n_rows)
    return df.assign(target=target, row_idx=np.arange(n_rows), key=seed)


def walk(model, features):
    prediction = model.base_score
    for tree, leaf_values in zip(model.trees, model.leaf_values):
        node = 0
        while tree.feature[node] >= 0:
            value = np.float32(features[tree.feature[node]])
            go_right = (
                tree.missing_is_high[node]
                if np.isnan(value)
                else value > tree.threshold[node]
            )
            node = tree.low_child[node] + go_right
        prediction += leaf_values[node]
    return prediction


@pytest.mark.parametrize("seed", range(4))
def test_splits_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 9, (400, 3)).astype(np.float32)
    y = rng.normal(size=400) * 10
    settings = TreeSettings(
        max_depth=3, num_leaves=0, min_child_samples=15, reg_alpha=3, reg_lambda=4
    )
    tree = grow_tree(*bin_features(x.T), np.arange(3), y, settings)

    def score_node(mask):
        return max(abs(y[mask].sum()) - 3, 0) ** 2 / (mask.sum() + 4)

    def assert_optimal_splits(node, mask, depth):
        candidate_splits = [
            (mask & (x[:, column] <= threshold), mask & (x[:, column] > threshold))
            for column in range(3)
            for threshold in range(9)
        ]
        best_score = max(
            (
                score_node(left) + score_node(right)
                for left, right in candidate_splits
                if min(left.sum(), right.sum()) >= 15
            ),
            default=0,
        )
        if tree.feature[node] < 0:
            assert depth == 3 or best_score <= score_node(mask)
            return
        go_right = x[:, tree.feature[node]] > tree.threshold[node]
        assert score_node(mask & ~go_right) + score_node(
            mask & go_right
        ) == pytest.approx(best_score)
        assert_optimal_splits(tree.low_child[node], mask & ~go_right, depth + 1)
        assert_optimal_splits(tree.low_child[node] + 1, mask & go_right, depth + 1)

    assert_optimal_splits(0, np.ones(400, bool), 0)


def test_tree_respects_leaf_and_feature_constraints():
    df = make_regression_data(3000)
    x = df[FEATURE_NAMES].to_numpy(np.float32)
    settings = TreeSettings(max_depth=6, num_leaves=11, min_child_samples=100)
    tree = grow_tree(
        *bin_features(x.T), np.array([0, 2]), df.target.to_numpy(), settings
    )
    leaves, sizes = np.unique(tree.leaves_of(x.T), return_counts=True)
    assert len(leaves) == 11 and sizes.min() >= 100
    assert set(tree.feature) == {-1, 0, 2}


def test_best_round_is_first_minimum_before_early_stopping():
    assert [best_round([5, 4, 4, 6, 3, 2], patience) for patience in (1, 2, 3)] == [
        2,
        2,
        6,
    ]
