"""Vectorized batch traversal of a forest stored as a node table. Runs on executors."""

import sys
from collections.abc import Iterable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes per node in the `pack_forest` arrays. A split on division needs one extra byte per division.
NODE_BYTES = 30


def pack_forest(nodes: pa.Table, division_count: int) -> SimpleNamespace:
    """Pack one side's nodes into flat arrays, replacing node numbers with array indexes."""
    return link_nodes([flatten(nodes, division_count)])


def flatten(nodes: pa.Table, division_count: int) -> tuple[np.ndarray, ...]:
    """Convert any subset of a side's nodes, in any order, to NumPy arrays. First step of `pack_forest`."""
    id_columns = [
        nodes[name].to_numpy()
        for name in ("tree_no", "node_no", "right_child", "left_child")
    ]
    is_categorical = (id_columns[-1] >= 0) & (nodes["num_categories"].to_numpy() != -1)

    left_values = nodes["left_values"].combine_chunks()
    node_idx = pc.list_parent_indices(left_values).to_numpy()
    values = pc.list_flatten(left_values).to_numpy(zero_copy_only=False)
    threshold = np.zeros(len(nodes))
    threshold[node_idx] = values
    left_divisions = np.zeros((is_categorical.sum(), division_count), dtype=bool)
    is_division = is_categorical[node_idx] & (values >= 0) & (values < division_count)
    left_divisions[
        np.cumsum(is_categorical)[node_idx[is_division]] - 1,
        values[is_division].astype(int),
    ] = True
    feature = nodes["feature_index"].to_numpy().astype(np.int8)
    return (
        *id_columns,
        nodes["prediction"].to_numpy(),
        feature,
        threshold,
        is_categorical,
        left_divisions,
    )


def link_nodes(batches: Iterable[tuple[np.ndarray, ...]]) -> SimpleNamespace:
    """Sort all of a side's flattened nodes and link each split to its children. Second step of `pack_forest`."""
    (
        tree,
        node,
        right,
        left,
        prediction,
        feature,
        threshold,
        is_categorical,
        left_divisions,
    ) = map(np.concatenate, zip(*batches))
    order = np.argsort((tree << 32) + node, kind="stable")
    tree, node = tree[order] << 32, node[order]
    node_ids = tree + node
    children = [
        np.searchsorted(node_ids, tree + child[order]).astype(np.int32)
        for child in (right, left)
    ]
    return SimpleNamespace(
        roots=np.flatnonzero(node == 0),
        prediction=prediction[order],
        feature=feature[order],
        children=np.column_stack(children).ravel(),
        is_split=(left >= 0)[order],
        threshold=threshold[order],
        rule_no=(np.cumsum(is_categorical, dtype=np.int32) * is_categorical)[order],
        left_divisions=np.insert(left_divisions, 0, False, axis=0),
    )


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per non-null list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_list_array(matrix: np.ndarray, like: pa.Array) -> pa.Array:
    """Convert matrix rows to an Arrow list array, restoring nulls wherever `like` is null."""
    end_offsets = (
        np.cumsum(like.is_valid().to_numpy(zero_copy_only=False)) * matrix.shape[1]
    )
    return pa.ListArray.from_arrays(
        np.append(0, end_offsets).astype(np.int32), matrix.ravel(), mask=like.is_null()
    )


def _select_child(
    forest: SimpleNamespace,
    features: np.ndarray,
    row_idx: np.ndarray,
    node_idx: np.ndarray,
) -> np.ndarray:
    """Evaluate each row's current split and return the index of the selected child node."""
    goes_left = features.take(
        row_idx * features.shape[1] + forest.feature.take(node_idx)
    ) <= forest.threshold.take(node_idx)
    rule_no = forest.rule_no.take(node_idx)
    categorical_idx = np.flatnonzero(rule_no > 0)
    goes_left[categorical_idx] = forest.left_divisions[
        rule_no[categorical_idx], features[row_idx[categorical_idx], 0].astype(np.intp)
    ]
    return forest.children.take(2 * node_idx + goes_left)


def _traverse_levels(
    forest: SimpleNamespace, features: np.ndarray, start_nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Descend from `start_nodes`, yielding row, parent and child indexes per level for rows not yet at a leaf."""
    row_idx = np.arange(len(features))
    node_idx = start_nodes
    while len(active_idx := np.flatnonzero(forest.is_split.take(node_idx))):
        row_idx = row_idx.take(active_idx)
        parent = node_idx.take(active_idx)
        node_idx = _select_child(forest, features, row_idx, parent)
        yield row_idx, parent, node_idx


def _predict_leaves(
    forest: SimpleNamespace, features: np.ndarray, start_nodes: np.ndarray
) -> np.ndarray:
    leaves = start_nodes.copy()
    for row_idx, _, child in _traverse_levels(forest, features, start_nodes):
        leaves[row_idx] = child
    return forest.prediction[leaves]


def predict_per_tree(forest: SimpleNamespace, features: np.ndarray) -> np.ndarray:
    """Return each tree's leaf prediction for each row, with shape (trees, rows)."""
    return np.array(
        [
            _predict_leaves(forest, features, np.full(len(features), root))
            for root in forest.roots
        ]
    )


def compute_feature_contributions(
    forest: SimpleNamespace, features: np.ndarray
) -> np.ndarray:
    """Return feature contributions to each score relative to the mean root prediction, with shape (rows, features)."""
    contributions = np.zeros(features.shape)
    for root in forest.roots:
        for row_idx, parent, child in _traverse_levels(
            forest, features, np.full(len(features), root)
        ):
            contributions[row_idx, forest.feature[parent]] += (
                forest.prediction[child] - forest.prediction[parent]
            )
    return contributions / len(forest.roots)


def swapped_scores(
    forest: SimpleNamespace, features: np.ndarray, donors: np.ndarray
) -> np.ndarray:
    """Return each row's baseline score, followed by its score with each feature in turn taken from its donor row.

    A swap only affects the path from the first split where the donor's value takes the other branch, so
    traversal restarts from that point.
    """
    scores = np.zeros(len(features))
    deltas = np.zeros(features.shape)
    for root in forest.roots:
        leaves = np.full(len(features), root)
        divergences = []
        for row_idx, parent, child in _traverse_levels(forest, features, leaves.copy()):
            leaves[row_idx] = child
            donor_child = _select_child(forest, donors, row_idx, parent)
            diverged_idx = np.flatnonzero(donor_child != child)
            divergences.append(
                (
                    row_idx[diverged_idx],
                    forest.feature[parent[diverged_idx]],
                    donor_child[diverged_idx],
                )
            )
        first_divergence = np.full(features.shape, -1)
        for row_idx, feature, start_nodes in reversed(divergences):
            first_divergence[row_idx, feature] = start_nodes
        row_idx, feature = np.nonzero(first_divergence >= 0)
        swapped_features = features[row_idx]
        swapped_features[np.arange(len(row_idx)), feature] = donors[row_idx, feature]
        baseline = forest.prediction[leaves]
        scores += baseline
        deltas[row_idx, feature] += (
            _predict_leaves(
                forest, swapped_features, first_divergence[row_idx, feature]
            )
            - baseline[row_idx]
        )
    return np.column_stack([scores, scores[:, None] + deltas]) / len(forest.roots)
