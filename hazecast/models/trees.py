"""NumPy regression trees, used as the storage format for all models and to train the per-city models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any, NamedTuple

import numpy as np

from hazecast.operators.tasks import register_module_by_value

# Compute split gains in blocks of about this many (node, column, bin) cells so that they fit in the CPU cache.
_BLOCK_CELLS = 16_384


@dataclass(frozen=True)
class TreeSettings:
    """Gradient boosting hyperparameters. With ``num_leaves`` set to 0, only the depth limits tree size.

    MLlib, which trains the global model, does not support ``num_leaves``, ``reg_alpha`` or ``reg_lambda``. Stored
    trees are limited to 14 levels, and ``max_bins`` to 256.
    """

    n_estimators: int = 200
    learning_rate: float = 0.05
    max_depth: int = 4
    num_leaves: int = 15
    min_child_samples: int = 20
    subsample: float = 0.7
    colsample_bytree: float = 0.7
    reg_alpha: float = 0.5
    reg_lambda: float = 2.0
    max_bins: int = 64
    patience: int = 30
    seed: int = 42

    @classmethod
    def from_saved(cls, params: Mapping[str, Any]) -> "TreeSettings":
        """Build settings from saved parameters, ignoring the informational ``unused`` list added by tuning."""
        return cls(
            **{name: value for name, value in params.items() if name != "unused"}
        )

    @classmethod
    def stacked(cls, settings: Sequence["TreeSettings"]) -> "TreeSettings":
        """Stack the settings of several models into arrays that broadcast along the last axis."""
        return cls(
            *(
                np.array([getattr(config, field.name) for config in settings])
                for field in fields(cls)
            )
        )

    @property
    def ballast(self) -> float:
        """The L2 regularization term added to a leaf's count, kept positive to avoid dividing by zero on empty leaves."""
        return np.maximum(self.reg_lambda, 1e-9)

    def leaf_values(self, residual_sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute leaf outputs: the mean residual with L1 and L2 regularization, scaled by the learning rate."""
        soft_thresholded = np.maximum(np.abs(residual_sums) - self.reg_alpha, 0)
        return (
            self.learning_rate
            * np.sign(residual_sums)
            * soft_thresholded
            / (counts + self.ballast)
        )


class Tree(NamedTuple):
    """Nodes stored as parallel arrays. Leaves have feature -1; a split's children are ``low_child`` and ``low_child + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    low_child: np.ndarray
    missing_is_high: np.ndarray

    def leaves_of(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, given one array per feature with NaN for missing values."""
        feature, threshold, low_child, missing_is_high = (
            field.tolist() for field in self
        )
        index_dtype = np.int8 if len(feature) < 128 else np.int16

        def traverse(node: int):
            if feature[node] < 0:
                return index_dtype(node)
            values = columns[feature[node]]
            low = traverse(low_child[node])
            high = traverse(low_child[node] + 1)
            if missing_is_high[node]:
                return high + (values <= threshold[node]).view(np.int8) * (low - high)
            return low + (values > threshold[node]).view(np.int8) * (high - low)

        return np.full(columns.shape[1], traverse(0), np.intp)


def best_round(errors: Sequence[float], patience: int) -> int:
    """Return the first round (1-based) with the lowest error, stopping after ``patience`` rounds without improvement."""
    best_idx = 0
    for i, error in enumerate(errors):
        if i - best_idx <= patience and error < errors[best_idx]:
            best_idx = i
    return best_idx + 1


def bin_features(
    columns: np.ndarray, num_bins: int = TreeSettings.max_bins
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quantile bin indices for each row and the upper bin edges for each feature."""
    edges = np.sort(columns)[
        :, np.arange(1, num_bins + 1) * (columns.shape[1] - 1) // num_bins
    ]
    bins = [
        np.searchsorted(column_edges, column)
        for column_edges, column in zip(edges, columns)
    ]
    return np.stack(bins, axis=1).astype(np.uint8), edges


class TreeSample(NamedTuple):
    """Training data for one tree: feature indices in ``columns``, their ``bins`` and ``edges``, and the residuals."""

    columns: np.ndarray
    bins: np.ndarray
    edges: np.ndarray
    residuals: np.ndarray


class TreeBatch(NamedTuple):
    """A batch of trees, one per model. The ``nodes`` arrays have one padded row per tree; ``sizes`` holds node counts."""

    nodes: Tree
    sizes: list[int]
    depth: int

    def tree(self, index: int) -> Tree:
        return Tree(*(field[index, : self.sizes[index]] for field in self.nodes))

    def leaves_of(
        self, values: np.ndarray, row_offsets: np.ndarray, tree_ids: np.ndarray
    ) -> np.ndarray:
        """Return each row's leaf index in the flattened nodes. A row's features start at its offset in ``values``."""
        num_trees, max_nodes = self.nodes.feature.shape
        is_split = self.nodes.feature >= 0
        low_child = (
            np.where(is_split, self.nodes.low_child, np.arange(max_nodes))
            + np.arange(num_trees)[:, None] * max_nodes
        )
        thresholds = np.where(is_split, self.nodes.threshold, np.inf)
        row_nodes = tree_ids * max_nodes
        for _ in range(self.depth):
            value = values.take(row_offsets + self.nodes.feature.take(row_nodes))
            threshold = thresholds.take(row_nodes)
            is_high = value > threshold
            if (is_missing := is_high == (value <= threshold)).any():
                is_high |= is_missing & self.nodes.missing_is_high.take(row_nodes)
            row_nodes = low_child.take(row_nodes) + is_high
        return row_nodes


def grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    columns: np.ndarray,
    residuals: np.ndarray,
    settings: TreeSettings,
) -> Tree:
    """Grow a tree level-wise on the given columns, applying the highest-gain splits first up to the leaf limit."""
    sample = TreeSample(columns, bins.T[columns], edges[columns], residuals)
    return grow_trees([sample], TreeSettings.stacked([settings])).tree(0)


def grow_trees(samples: Sequence[TreeSample], settings: TreeSettings) -> TreeBatch:
    """Grow one independent tree per sample, as :func:`grow_tree` does, using its entry in the stacked settings.

    NumPy call overhead dominates on a few hundred rows, so every operation is vectorized across the trees.
    """
    num_trees = len(samples)
    row_counts = np.array([len(sample.residuals) for sample in samples])
    columns, bins, edges = _stack_samples(samples)
    shape = edges.shape[1:]
    min_samples = settings.min_child_samples
    max_leaves = np.minimum(
        np.where(settings.num_leaves, settings.num_leaves, row_counts),
        2**settings.max_depth,
    )
    max_nodes, node_counts = 2 * max_leaves - 1, np.ones(num_trees, np.intp)
    fill_values = np.int16(-1), np.float32(0), np.int16(0), False
    nodes = Tree(
        *(
            np.full((num_trees, max_nodes.max()), fill_value)
            for fill_value in fill_values
        )
    )

    # Track the current level's active nodes by tree and node ID; ``row_nodes`` maps each row to its active node.
    tree_ids = np.arange(num_trees)
    node_ids = np.zeros(num_trees, np.intp)
    rows = np.arange(row_counts.sum())
    row_nodes = tree_ids.repeat(row_counts)

    # Adding a large offset to every residual lets one weighted bincount yield both the sums and the counts.
    offset = np.array([4 * np.abs(sample.residuals).sum() + 1 for sample in samples])
    weights = np.concatenate([sample.residuals for sample in samples]) + offset.repeat(
        row_counts
    )
    gain_params = np.array(
        [offset, settings.reg_alpha, settings.ballast, np.maximum(min_samples, 1)]
    )

    hists = _cumulative_histograms(bins, weights, row_nodes, num_trees, shape)
    depth = 0
    while True:
        with np.errstate():
            # Scoped to this block. With a buffer larger than a node's histogram, NumPy would copy its parameters per cell.
            np.setbufsize(512)
            gains, best_cells = _find_best_splits(hists, gain_params[:, tree_ids])
        order = np.lexsort((-gains, tree_ids))
        tree_ids = tree_ids[order]
        low_child = node_counts[tree_ids] + 2 * (
            np.arange(len(tree_ids)) - tree_ids.searchsorted(tree_ids)
        )
        should_split = (gains[order] > 0) & (low_child < max_nodes[tree_ids])
        split_nodes = order[should_split]
        tree_ids = tree_ids[should_split]
        low_child = low_child[should_split]
        rows, row_nodes = _select_node_rows(rows, row_nodes, split_nodes, len(gains))
        column, split_bin = np.divmod(best_cells[split_nodes], shape[1])
        row_nodes = 2 * row_nodes + (
            bins.take((column * len(weights)).take(row_nodes) + rows)
            > split_bin.take(row_nodes)
        )
        child_sizes = np.bincount(row_nodes, minlength=2 * len(tree_ids)).reshape(-1, 2)
        high_is_larger = child_sizes[:, 1] > child_sizes[:, 0]
        for field, values in zip(
            nodes,
            (
                columns[tree_ids, column],
                edges[tree_ids, column, split_bin],
                low_child,
                high_is_larger,
            ),
        ):
            field[tree_ids, node_ids[split_nodes]] = values
        node_counts += 2 * np.bincount(tree_ids, minlength=num_trees)
        depth += 1

        can_grow = ((depth < settings.max_depth) & (node_counts < max_nodes))[
            tree_ids
        ] & (child_sizes.sum(axis=1) >= 3 * min_samples[tree_ids])
        (parents,) = (
            can_grow & (child_sizes.max(axis=1) >= 2 * min_samples[tree_ids])
        ).nonzero()
        if not len(parents):
            break
        smaller_child = 2 * parents + ~high_is_larger[parents]
        can_split_both = (child_sizes.min(axis=1) >= 2 * min_samples[tree_ids])[parents]
        smaller_rows, smaller_row_nodes = _select_node_rows(
            rows, row_nodes, smaller_child, child_sizes.size
        )
        smaller_hists = _cumulative_histograms(
            bins.take(smaller_rows, axis=1),
            weights.take(smaller_rows),
            smaller_row_nodes,
            len(parents),
            shape,
        )
        hists = _child_histograms(
            hists, split_nodes[parents], smaller_hists, can_split_both.nonzero()[0]
        )
        children = np.concatenate([smaller_child ^ 1, smaller_child[can_split_both]])
        rows, row_nodes = _select_node_rows(rows, row_nodes, children, child_sizes.size)
        tree_ids = tree_ids[children // 2]
        node_ids = low_child[children // 2] + children % 2
    return TreeBatch(
        Tree(*(field[:, : node_counts.max()].copy() for field in nodes)),
        node_counts.tolist(),
        depth,
    )


def _stack_samples(
    samples: Sequence[TreeSample],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stack the samples' column indices, binned values and bin edges into batch arrays.

    Samples with fewer columns are padded by repeating their last one. Ties go to the first, so splits are unaffected.
    """
    max_cols, max_bins = map(max, zip(*(sample.edges.shape for sample in samples)))
    columns = np.zeros((len(samples), max_cols), np.intp)
    edges = np.zeros((len(samples), max_cols, max_bins), np.float32)
    bins = np.empty(
        (max_cols, sum(len(sample.residuals) for sample in samples)), np.uint8
    )
    end = 0
    for i, sample in enumerate(samples):
        (num_cols, num_bins), start, end = (
            sample.edges.shape,
            end,
            end + len(sample.residuals),
        )
        columns[i, :num_cols], edges[i, :num_cols, :num_bins] = (
            sample.columns,
            sample.edges,
        )
        bins[:num_cols, start:end], bins[num_cols:, start:end] = (
            sample.bins,
            sample.bins[-1],
        )
    return columns, bins, edges


def _select_node_rows(
    rows: np.ndarray, row_nodes: np.ndarray, selected_nodes: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows assigned to ``selected_nodes`` and, for each row, its node's index in that array."""
    positions = np.full(num_nodes, -1)
    positions[selected_nodes] = np.arange(len(selected_nodes))
    row_nodes = positions.take(row_nodes)
    (matched,) = (row_nodes >= 0).nonzero()
    return rows.take(matched), row_nodes.take(matched)


def _cumulative_histograms(
    bins: np.ndarray,
    weights: np.ndarray,
    row_nodes: np.ndarray,
    num_nodes: int,
    shape: tuple,
) -> np.ndarray:
    """Build a cumulative histogram of row weights for each node and column.

    Processing one column at a time keeps the rows in the CPU cache and avoids copying the weights.
    """
    num_cols, num_bins = shape
    hists = np.empty((num_nodes, num_cols, num_bins))
    node_offsets = row_nodes * num_bins
    for column, col_bins in enumerate(bins):
        hists[:, column] = np.bincount(
            node_offsets + col_bins, weights, num_nodes * num_bins
        ).reshape(num_nodes, num_bins)
    return hists.cumsum(axis=2, out=hists).reshape(num_nodes, -1)


def _child_histograms(
    hists: np.ndarray,
    parents: np.ndarray,
    smaller_hists: np.ndarray,
    splittable_idx: np.ndarray,
) -> np.ndarray:
    """Return the larger children's histograms (parent minus sibling), then those of the splittable smaller children."""
    child_hists = np.empty((len(parents) + len(splittable_idx), hists.shape[1]))
    # mode="clip" avoids the intermediate copy that take makes in its default mode.
    larger_hists = hists.take(
        parents, axis=0, out=child_hists[: len(parents)], mode="clip"
    )
    larger_hists -= smaller_hists
    smaller_hists.take(
        splittable_idx, axis=0, out=child_hists[len(parents) :], mode="clip"
    )
    return child_hists


def _find_best_splits(
    cumulative_hists: np.ndarray, gain_params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest split gain and the flattened (column, bin) index to split after."""
    num_nodes = len(cumulative_hists)
    block_size = _BLOCK_CELLS // cumulative_hists.shape[1] + 1
    best_gains = np.empty(num_nodes)
    best_cells = np.empty(num_nodes, np.intp)
    for block in (
        slice(start, start + block_size) for start in range(0, num_nodes, block_size)
    ):
        hists, (offset, reg_alpha, reg_lambda, min_samples) = (
            cumulative_hists[block],
            gain_params[:, block, None],
        )
        counts, gains = np.empty((2, 2, *hists.shape))
        np.rint(np.multiply(hists, 1 / offset, out=counts[0]), out=counts[0])
        np.subtract(hists, np.multiply(counts[0], offset, out=gains[0]), out=gains[0])
        for low, high in (counts, gains):
            np.subtract(low[:, -1:], low, out=high)
        has_min_samples = counts >= min_samples

        # Convert each child's residual sum, in place, to its reduction in regularized squared error.
        np.abs(gains, out=gains)
        gains -= reg_alpha
        np.square(gains.clip(0, np.inf, out=gains), out=gains)
        counts += reg_lambda
        gains /= counts
        low, split_gains = gains
        split_gains += low
        split_gains -= low[:, -1:]
        split_gains *= has_min_samples[0] & has_min_samples[1]
        best_cells[block] = split_gains.argmax(axis=1)
        best_gains[block] = split_gains[np.arange(len(split_gains)), best_cells[block]]
    return best_gains, best_cells


register_module_by_value(__name__)
