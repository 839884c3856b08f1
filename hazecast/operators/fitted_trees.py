"""Extract the trees of a fitted MLlib ensemble as plain data that can be serialized and truncated."""

import re
from collections.abc import Iterator

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel

# Either a leaf value or [feature index, threshold, left subtree (value <= threshold), right subtree].
type Tree = float | list

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def read_trees(model: GBTRegressionModel | RandomForestRegressionModel) -> list[Tree]:
    """Parse the model's trees in order, without their weights. All features must be continuous."""
    nodes = _NODE_PATTERN.finditer(model.toDebugString)
    return [_parse_next_tree(nodes) for _ in range(model.getNumTrees)]


def _parse_next_tree(nodes: Iterator[re.Match]) -> Tree:
    feature, threshold, value = next(nodes).groups()
    return (
        float(value)
        if value
        else [
            int(feature),
            float(threshold),
            _parse_next_tree(nodes),
            _parse_next_tree(nodes),
        ]
    )
