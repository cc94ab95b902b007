"""Histogram-based split selection for one level of a decision tree. Runs on executors.

The root has id 1, and node n has left child 2n and right child 2n + 1. All sampling is hash-based and all sums are
over integer values, so the resulting tree is independent of how rows are partitioned.
"""

import math
import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])
# Rows aggregated per chunk, sized so the working arrays fit in the CPU cache.
_CHUNK_ROWS = 1 << 13


class TreeConfig(NamedTuple):
    """Configuration shared by all trees in a forest.

    `category` is the index of the categorical feature (-1 if none), and `arity` is its cardinality. `tried` is the
    number of features sampled per split. `label` names the target column, and `classes` is 0 for regression.
    """

    thresholds: list[np.ndarray]
    bins: int
    category: int
    arity: int
    classes: int
    tried: int
    max_depth: int
    min_leaf_rows: int
    seed: int
    label: str = "label"


class TreeLevel(NamedTuple):
    """The nodes at one depth of a tree.

    `totals` holds each node's row count, target sums and sum of squares. `feature` is -1 for leaves.
    """

    ids: np.ndarray
    totals: np.ndarray
    feature: np.ndarray
    goes_left: np.ndarray
    gain: np.ndarray
    child_ids: np.ndarray
    child_rows: np.ndarray


def _splitmix64(keys: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Return the salted SplitMix64 hash of unsigned keys."""
    state = keys + (np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(factor)
    return state ^ (state >> np.uint64(31))


def compute_bootstrap_weights(keys: np.ndarray, tree_no: int) -> np.ndarray:
    """Return each row's Poisson(1) count in the tree's bootstrap sample."""
    return np.searchsorted(
        _POISSON_CDF, _splitmix64(keys.view(np.uint64), tree_no) / 2.0**64
    ).astype(np.uint8)


def _sample_features(
    config: TreeConfig, tree_no: int, node_ids: np.ndarray
) -> np.ndarray:
    keys = _splitmix64(_splitmix64(node_ids.astype(np.uint64), config.seed), tree_no)
    return np.argsort(
        _splitmix64(keys[:, None], np.arange(len(config.thresholds))), axis=1
    )[:, : config.tried]


def build_row_stats(
    config: TreeConfig, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Stack row weights and labels for aggregation. The dtype stays narrow because every level copies the array."""
    return np.array(
        [
            weights,
            (
                labels.astype(np.min_scalar_type(config.classes))
                if config.classes
                else labels
            ),
        ]
    )


def can_split(
    config: TreeConfig, node_ids: np.ndarray, row_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of nodes that have not reached the maximum depth and have enough rows for two leaves."""
    return (row_counts >= 2 * config.min_leaf_rows) & (node_ids < 2**config.max_depth)


def _compute_node_totals(
    config: TreeConfig, row_stats: np.ndarray, node_idx: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Aggregate row count, target sums and sum of squares by `node_idx`.

    Class labels are treated as one-hot targets, since Gini impurity is the sum of their variances.
    """
    weights = row_stats[0].astype(float)
    labels = row_stats[1]
    if config.classes:
        counts = np.bincount(
            node_idx * config.classes + labels.astype(np.intp),
            weights,
            num_nodes * config.classes,
        )
        counts = counts.reshape(num_nodes, config.classes).astype(float)
        return np.column_stack([counts.sum(axis=1), counts, counts.sum(axis=1)])
    weighted_labels = weights * labels
    sums = [
        np.bincount(node_idx, stat, num_nodes)
        for stat in (weights, weighted_labels, weighted_labels * labels)
    ]
    return np.column_stack(sums).astype(float)


def compute_level_histograms(
    config: TreeConfig,
    tree_no: int,
    node_ids: np.ndarray,
    is_candidate: np.ndarray,
    binned_features: np.ndarray,
    row_idx: np.ndarray,
    row_stats: np.ndarray,
    node_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return totals for all nodes, and histograms by sampled feature and bin for the candidate nodes.

    `row_idx` selects rows of `binned_features`. For each selected row, `row_stats` holds its weight and label, and
    `node_idx` holds its node's index in `node_ids`.
    """
    totals = _compute_node_totals(config, row_stats, node_idx, len(node_ids))
    sampled_features = _sample_features(
        config, tree_no, node_ids[is_candidate]
    ).T.copy()
    if not is_candidate.all():
        selected = np.flatnonzero(is_candidate.take(node_idx))
        row_idx = row_idx.take(selected)
        row_stats = row_stats.take(selected, axis=1)
        node_idx = (np.cumsum(is_candidate) - 1).take(node_idx.take(selected))
    # Use one addition per row and feature: classification adds the weight to the class's cell, and regression packs
    # the weight and weighted label into the real and imaginary parts of a complex number.
    sums = np.zeros(
        (*sampled_features.shape, config.classes or 1, config.bins),
        float if config.classes else complex,
    )
    for start in range(0, len(row_idx), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        (weights, labels), nodes, row_offsets = (
            row_stats[:, chunk],
            node_idx[chunk],
            row_idx[chunk] * binned_features.shape[1],
        )
        increments = weights.astype(sums.dtype)
        if config.classes:
            cell_offsets = (
                nodes * config.classes + labels.astype(np.intp)
            ) * config.bins
        else:
            cell_offsets, increments.imag = (
                nodes * config.bins,
                increments.real * labels,
            )
        for slot_sums, features in zip(sums, sampled_features):
            flat_idx = features.take(nodes)
            flat_idx += row_offsets
            np.add.at(
                slot_sums.reshape(-1),
                np.add(cell_offsets, binned_features.take(flat_idx), out=flat_idx),
                increments,
            )
    sums = sums.transpose(2, 1, 0, 3)
    histograms = np.empty((len(sums) + 1, *sums.shape[1:]))
    histograms[1:] = sums if config.classes else sums.imag
    histograms[0] = histograms[1:].sum(axis=0) if config.classes else sums[0].real
    return totals, histograms


def _enumerate_category_subsets(config: TreeConfig) -> np.ndarray | None:
    """Return one mask row per binary split of the categories, or None if ordered splits should be used.

    Multiclass targets have no optimal category ordering, so low-cardinality features are searched exhaustively.
    """
    if config.classes < 3 or 2**config.arity - 2 > config.bins:
        return None
    subsets = np.zeros((config.bins, config.bins), dtype=bool)
    bitmasks = np.arange(1, 2 ** (config.arity - 1))
    subsets[: len(bitmasks), : config.arity] = (
        bitmasks[:, None] >> np.arange(config.arity) & 1
    )
    return subsets


def _order_categories(config: TreeConfig, histograms: np.ndarray) -> np.ndarray:
    """Sort categories by mean label, or by impurity for multiclass targets. Empty categories sort last."""
    means = histograms[1:] / np.maximum(histograms[0], 1)
    sort_key = 1 - (means * means).sum(axis=0) if config.classes > 2 else means[-1]
    return np.argsort(
        np.where(histograms[0] > 0, sort_key, np.inf), axis=1, kind="stable"
    )


def _compute_split_gains(
    config: TreeConfig, left_stats: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return each candidate split's impurity decrease, scaled by the square of its node's row count.

    The gain is 0 if either child would have fewer than `min_leaf_rows` rows.
    """
    (left_counts, *left_targets), (row_counts, *targets) = (
        left_stats,
        totals.T[:-1, :, None],
    )
    gains = np.zeros(left_counts.shape)
    deviation = np.empty(left_counts.shape)
    expected = np.empty(left_counts.shape)
    for left_target, target in zip(left_targets, targets):
        np.multiply(left_target, row_counts, out=deviation)
        deviation -= np.multiply(left_counts, target, out=expected)
        gains += np.square(deviation, out=deviation)
    count_products = np.multiply(
        left_counts, np.subtract(row_counts, left_counts, out=deviation), out=deviation
    )
    gains *= count_products >= config.min_leaf_rows * (
        row_counts - config.min_leaf_rows
    )
    return np.divide(
        gains, np.maximum(count_products, 1, out=count_products), out=gains
    )


def choose_splits(
    config: TreeConfig,
    tree_no: int,
    node_ids: np.ndarray,
    is_candidate: np.ndarray,
    totals: np.ndarray,
    histograms: np.ndarray,
) -> TreeLevel:
    """Choose the highest-gain split that satisfies `min_leaf_rows` for each candidate node, if one exists."""
    candidate_idx = np.flatnonzero(is_candidate)
    if not (
        is_splittable := can_split(
            config, node_ids[candidate_idx], totals[candidate_idx, 0]
        )
    ).all():
        candidate_idx = candidate_idx[is_splittable]
        histograms = histograms.compress(is_splittable, axis=1)
    sampled_features = _sample_features(config, tree_no, node_ids[candidate_idx])
    left_stats = histograms.cumsum(axis=3)
    category_stats = histograms[:, sampled_features == config.category]
    subsets = _enumerate_category_subsets(config)
    if subsets is None:
        sorted_stats = np.take_along_axis(
            category_stats, _order_categories(config, category_stats)[None], axis=2
        )
        left_stats[:, sampled_features == config.category] = sorted_stats.cumsum(axis=2)
    else:
        left_stats[:, sampled_features == config.category] = category_stats @ subsets.T

    left_stats = left_stats.reshape(
        len(left_stats), len(candidate_idx), config.tried * config.bins
    )
    left_counts = left_stats[0]
    gains = _compute_split_gains(config, left_stats, totals[candidate_idx])
    best = gains.argmax(axis=1)
    selected = np.flatnonzero(gains[np.arange(len(best)), best] > 0)
    best = best[selected]
    parents = candidate_idx[selected]
    slot, split_bin = np.divmod(best, config.bins)

    feature = np.full(len(node_ids), -1)
    gain = np.full(len(node_ids), -1.0)
    goes_left = np.zeros((len(node_ids), config.bins), bool)
    feature[parents], gain[parents] = (
        sampled_features[selected, slot],
        gains[selected, best] / totals[parents, 0] ** 2,
    )
    goes_left[parents] = np.arange(config.bins) <= split_bin[:, None]
    is_categorical = feature[parents] == config.category
    if subsets is None:
        ranks = np.argsort(
            _order_categories(
                config, histograms[:, selected[is_categorical], slot[is_categorical]]
            ),
            axis=1,
        )
        goes_left[parents[is_categorical]] = ranks <= split_bin[is_categorical, None]
    else:
        goes_left[parents[is_categorical]] = subsets[split_bin[is_categorical]]
    child_rows = np.column_stack(
        [left_counts[selected, best], totals[parents, 0] - left_counts[selected, best]]
    )
    return TreeLevel(
        node_ids,
        totals,
        feature,
        goes_left,
        gain,
        (2 * node_ids[parents, None] + [0, 1]).ravel(),
        child_rows.ravel(),
    )


def route_to_children(
    level: TreeLevel,
    binned_features: np.ndarray,
    row_idx: np.ndarray,
    node_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of rows at split nodes, and the index of each row's child node in `level.child_ids`."""
    is_split = level.feature >= 0
    if not is_split.all():
        active_idx = np.flatnonzero(is_split.take(node_idx))
        row_idx = row_idx.take(active_idx)
        node_idx = node_idx.take(active_idx)
    children = (2 * np.cumsum(is_split) - 1)[:, None] - level.goes_left
    return row_idx, children.take(
        node_idx * children.shape[1]
        + binned_features.take(
            row_idx * binned_features.shape[1] + level.feature.take(node_idx)
        )
    )
