"""Train deep random forests on large datasets, at a cost that scales with the row count.

In MLlib every task sends histograms for every open node, and the trees are held as objects in one process, so cost
scales with tasks times nodes. Here only a tree's *top levels*, the nodes that exceed the per-task row limit, are
split using histograms aggregated across tasks. One shuffle then co-locates the rows of each node below the top
levels, and a single task grows that node's whole subtree. Binning, sampling and splits follow MLlib's rules.
"""

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalcast.functions.blobs import serialize_compressed, unpacked
from goalcast.functions.splits import draw
from goalcast.operators.ordering import group_limit
from goalcast.operators.tree_splits import (
    TreeLevel,
    TreeConfig,
    build_row_stats,
    choose_splits,
    route_to_children,
    compute_level_histograms,
    can_split,
    compute_bootstrap_weights,
)
from goalcast.operators.tree_walk import to_matrix, pack_forest
from goalcast.sources.scratch import materialize
from goalcast.sources.tables import create_small_df

# Pickle this module's functions by value, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, bin edges are quantiles of a sample of about this many rows. The trees are trained on all rows.
BIN_SAMPLE_ROWS = 10_000
BLOCK_ROWS = 100_000
MAX_DEPTH = 30

_MAX_HISTOGRAM_CELLS = 1 << 16
_LEVELS_PER_TABLE = 32
_SUBTREE_SCHEMA = "tree_no int, nodes binary"
_TREE_SCHEMA = "tree_no int, importances array<double>, nodes binary, walk binary"


@dataclass(frozen=True)
class BinnedDataset:
    """`count` binned training rows, materialized as `blocks`, from which a forest can be trained for each label."""

    blocks: DataFrame
    count: int
    rules: TreeConfig
    trees: int


def grow_trees(
    examples: DataFrame,
    row_count: int,
    parameters: Mapping,
    categorical_index: int,
    arity: int,
    class_count: int,
) -> DataFrame:
    """Train a forest on `row_count` rows of `match_id`, a `features` array and an integer `label`.

    `parameters` are MLlib forest parameters; see `TreeConfig` for the others. Returns one materialized row per tree
    with its `tree_no`, feature `importances`, serialized `nodes` table and serialized traversal arrays (`walk`).
    """
    return grow_trees_from_bins(
        bin_examples(
            examples,
            row_count,
            parameters,
            categorical_index,
            arity,
            class_count,
            ["label"],
        ),
        "label",
    )


def _validate_forest_params(parameters: Mapping) -> None:
    if (
        parameters["maxDepth"] > MAX_DEPTH
        or min(parameters["minInstancesPerNode"], parameters["numTrees"]) < 1
    ):
        raise ValueError(
            f"a forest needs a tree, a row in each leaf and a depth of at most {MAX_DEPTH}"
        )


def bin_examples(
    examples: DataFrame,
    row_count: int,
    parameters: Mapping,
    categorical_index: int,
    arity: int,
    class_count: int,
    label_cols: Sequence[str],
) -> BinnedDataset:
    """Run the binning stage of `grow_trees` for several labels at once. Binning and sampling are label-independent."""
    _validate_forest_params(parameters)
    examples = examples.coalesce(
        _estimate_task_count(examples.sparkSession, row_count, row_count, BLOCK_ROWS)
    )
    max_bins = parameters["maxBins"]
    seed = parameters["seed"]
    thresholds = _compute_bin_thresholds(examples, row_count, max_bins, seed)
    thresholds = [
        np.arange(arity - 1) + 0.5 if i == categorical_index else edges
        for i, edges in enumerate(thresholds)
    ]
    features_per_node = math.ceil(
        len(thresholds) / {"all": 1, "onethird": 3}[parameters["featureSubsetStrategy"]]
    )
    stopping_criteria = parameters["maxDepth"], parameters["minInstancesPerNode"]
    rules = TreeConfig(
        thresholds,
        max_bins,
        categorical_index,
        arity,
        class_count,
        features_per_node,
        *stopping_criteria,
        seed,
    )
    blocks = _build_binned_blocks(
        examples, label_cols, rules, parameters["numTrees"], parameters["bootstrap"]
    )
    return BinnedDataset(blocks, row_count, rules, parameters["numTrees"])


def grow_trees_from_bins(binned: BinnedDataset, label_col: str) -> DataFrame:
    """Run the training stage of `grow_trees` for one label of a binned dataset."""
    blocks = binned.blocks
    row_count = binned.count
    rules = binned.rules._replace(label=label_col)
    spark = blocks.sparkSession
    row_limit = group_limit(blocks.sparkSession)
    sentinel_level = TreeLevel(
        *[None] * 5, child_ids=np.array([1]), child_rows=np.array([row_count])
    )
    top_levels_by_tree = [[sentinel_level] for _ in range(binned.trees)]
    if row_count <= row_limit:
        # With no top levels each subtree is a whole tree, so the task that grows it can also finalize it.
        return materialize(
            _grow_subtrees(
                blocks,
                rules,
                top_levels_by_tree,
                row_limit,
                partial(_build_tree_row, rules),
                _TREE_SCHEMA,
            )
        )
    while active_trees := {
        i: top_levels
        for i, top_levels in enumerate(top_levels_by_tree)
        if (top_levels[-1].child_rows > row_limit).any()
    }:
        for tree_no, level in _grow_next_top_level(
            blocks, rules, active_trees, row_limit
        ).collect():
            top_levels_by_tree[tree_no].append(TreeLevel(*unpacked(level)))

    top_level_rows = [
        (i, serialize_compressed(_build_node_table(rules, level)))
        for i, top_levels in enumerate(top_levels_by_tree)
        for level in top_levels[1:]
    ]
    subtrees = _grow_subtrees(
        blocks,
        rules,
        top_levels_by_tree,
        row_limit,
        _build_subtree_row,
        _SUBTREE_SCHEMA,
    )
    tree_parts = subtrees.union(create_small_df(spark, top_level_rows, _SUBTREE_SCHEMA))

    def assemble_tree(parts: pa.Table) -> pa.Table:
        nodes = pa.concat_tables(map(unpacked, parts["nodes"].to_pylist()))
        return _build_tree_row(rules, parts["tree_no"][0].as_py(), nodes)

    parts_by_tree = tree_parts.repartitionById(
        _estimate_task_count(
            spark, len(top_levels_by_tree), len(top_levels_by_tree) * row_count
        ),
        "tree_no",
    ).groupBy("tree_no")
    return materialize(parts_by_tree.applyInArrow(assemble_tree, _TREE_SCHEMA))


def truncate_forest(
    trees: DataFrame, binned: BinnedDataset, parameters: Mapping
) -> DataFrame:
    """Truncate a regression forest trained on `binned` to the smaller tree count or depth in `parameters`.

    A node's split depends only on its rows, its id and its tree number, so this is equivalent to retraining.
    """
    _validate_forest_params(parameters)
    rules = binned.rules._replace(max_depth=parameters["maxDepth"])

    def truncate_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_no, nodes in zip(batch["tree_no"], batch["nodes"]):
                yield from _build_tree_row(
                    rules, tree_no.as_py(), unpacked(nodes.as_py())
                ).to_batches()

    trees = trees.filter(F.col("tree_no") < parameters["numTrees"])
    if rules.max_depth == binned.rules.max_depth:
        return trees
    return trees.select("tree_no", "nodes").mapInArrow(truncate_trees, _TREE_SCHEMA)


def _build_subtree_row(tree_no: int, nodes: pa.Table) -> pa.Table:
    return pa.table(
        {
            "tree_no": pa.array([tree_no], pa.int32()),
            "nodes": [serialize_compressed(nodes)],
        }
    )


def _build_tree_row(rules: TreeConfig, tree_no: int, nodes: pa.Table) -> pa.Table:
    """Prune a tree's nodes and build its `_TREE_SCHEMA` row."""
    nodes = _prune_to_preorder(nodes, rules.max_depth)
    nodes = nodes.append_column("tree_no", pa.array(np.full(len(nodes), tree_no)))
    tree_arrays = pack_forest(nodes, rules.arity)
    row_counts = nodes["node_rows"].to_numpy()
    if rules.classes:
        tree_arrays.prediction = (
            to_matrix(nodes["stats"].combine_chunks(), rules.classes)
            / row_counts[:, None]
        )
    weighted_gains = (nodes["gain"].to_numpy() * row_counts)[tree_arrays.is_split]
    importances = np.bincount(
        tree_arrays.feature[tree_arrays.is_split],
        weighted_gains / (weighted_gains.sum() or 1),
        len(rules.thresholds),
    )
    columns = {
        "importances": [importances.astype(float)],
        "nodes": [serialize_compressed(nodes)],
        "walk": [serialize_compressed(tree_arrays)],
    }
    return pa.table({"tree_no": pa.array([tree_no], pa.int32()), **columns})


def _estimate_task_count(
    spark: SparkSession,
    group_count: int,
    row_count: float,
    rows_per_task: int = 5 * BLOCK_ROWS,
) -> int:
    """Return a task count targeting `rows_per_task` rows each, or as little as a quarter of that to avoid idle cores."""
    cores = spark.sparkContext.defaultParallelism
    full_wave_tasks = cores * math.ceil(row_count / rows_per_task / cores)
    return max(
        1, min(group_count, full_wave_tasks, math.ceil(4 * row_count / rows_per_task))
    )


def _compute_bin_thresholds(
    examples: DataFrame, row_count: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute approximately equal-frequency bin edges for each feature, as midpoints between adjacent values."""
    sample_df = examples.filter(
        draw(seed, "bins") < max(BIN_SAMPLE_ROWS, max_bins * max_bins) / row_count
    )
    value_counts_df = (
        sample_df.select(F.posexplode("features").alias("feature", "value"))
        .groupBy("feature", "value")
        .count()
    )

    def compute_edges(value_counts: pa.Table) -> pa.Table:
        value_counts = value_counts.sort_by("value")
        values = value_counts["value"].to_numpy()
        cum_counts = np.cumsum(value_counts["count"].to_numpy())
        split_indices = np.arange(min(len(values), max_bins) - 1)
        if len(values) > max_bins:
            nearest = np.searchsorted(
                (cum_counts[:-1] + cum_counts[1:]) / 2,
                (split_indices + 1) * cum_counts[-1] / max_bins,
                "right",
            )
            split_indices = (
                np.maximum.accumulate(nearest - split_indices) + split_indices
            )
            split_indices = split_indices[split_indices < len(values) - 1]
        return pa.table(
            {
                "feature": value_counts["feature"][:1],
                "edges": [(values[split_indices] + values[split_indices + 1]) / 2],
            }
        )

    feature_edges = (
        value_counts_df.groupBy("feature")
        .applyInArrow(compute_edges, "feature int, edges array<double>")
        .collect()
    )
    return [np.array(edges, dtype=float) for _, edges in sorted(feature_edges)]


def _build_binned_blocks(
    examples: DataFrame,
    label_cols: Sequence[str],
    rules: TreeConfig,
    tree_count: int,
    bootstrap: bool,
) -> DataFrame:
    """Materialize the rows as serialized blocks of binned features, labels and per-tree sample weights."""

    def build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, features, *labels = (
            column.combine_chunks() for column in pa.Table.from_batches(batches).columns
        )
        feature_matrix = to_matrix(features, len(rules.thresholds))
        bin_codes = np.empty(feature_matrix.shape, np.min_scalar_type(rules.bins))
        for feature, edges in enumerate(rules.thresholds):
            bin_codes[:, feature] = np.searchsorted(edges, feature_matrix[:, feature])
        weights = [
            (
                compute_bootstrap_weights(keys.to_numpy(), i)
                if bootstrap
                else np.ones(len(keys), np.uint8)
            )
            for i in range(tree_count)
        ]
        labels = {name: label.to_numpy() for name, label in zip(label_cols, labels)}
        return pa.record_batch(
            {"block": [serialize_compressed((bin_codes, labels, weights))]}
        )

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= BLOCK_ROWS:
                yield build_block(buffer)
                buffer = []
        if buffer:
            yield build_block(buffer)

    bootstrap_key = F.xxhash64(F.lit(f"bootstrap:{rules.seed}"), "match_id").alias(
        "key"
    )
    return materialize(
        examples.select(bootstrap_key, "features", *label_cols).mapInArrow(
            bin_rows, "block binary"
        )
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch], label_col: str) -> Iterator[tuple]:
    blocks = (unpacked(block.as_py()) for batch in batches for block in batch["block"])
    return (
        (bin_codes, labels[label_col], weights) for bin_codes, labels, weights in blocks
    )


def _route_through_top_levels(
    top_levels: Sequence[TreeLevel], bin_codes: np.ndarray, weights: np.ndarray
) -> Iterator[tuple]:
    """For each top level, yield the indices of the sampled rows that reach its children, and each row's child index."""
    row_indices = np.flatnonzero(weights > 0)
    node_indices = np.zeros(len(row_indices), np.intp)
    yield row_indices, node_indices
    for level in top_levels[1:]:
        row_indices, node_indices = route_to_children(
            level, bin_codes, row_indices, node_indices
        )
        yield row_indices, node_indices


def _grow_next_top_level(
    blocks: DataFrame,
    rules: TreeConfig,
    top_levels_by_tree: Mapping[int, list[TreeLevel]],
    row_limit: int,
) -> DataFrame:
    """Grow the next top level of each tree. Nodes with at most `row_limit` rows are left empty for `_grow_subtrees`."""

    def compute_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms_by_tree = {}
        for bin_codes, labels, weights in _iter_blocks(batches, rules.label):
            for tree_no, top_levels in top_levels_by_tree.items():
                *_, (row_indices, node_indices) = _route_through_top_levels(
                    top_levels, bin_codes, weights[tree_no]
                )
                is_oversized = top_levels[-1].child_rows > row_limit
                selected = np.flatnonzero(is_oversized.take(node_indices))
                row_indices = row_indices.take(selected)
                node_indices = node_indices.take(selected)
                row_stats = build_row_stats(
                    rules, labels.take(row_indices), weights[tree_no].take(row_indices)
                )
                histograms = compute_level_histograms(
                    rules,
                    tree_no,
                    top_levels[-1].child_ids,
                    is_oversized,
                    bin_codes,
                    row_indices,
                    row_stats,
                    node_indices,
                )
                histograms_by_tree[tree_no] = [
                    x + acc
                    for x, acc in zip(
                        histograms, histograms_by_tree.get(tree_no, (0, 0))
                    )
                ]
        for tree_no, histograms in histograms_by_tree.items():
            yield pa.record_batch(
                {
                    "tree_no": pa.array([tree_no], pa.int32()),
                    "sums": [serialize_compressed(histograms)],
                }
            )

    def merge_and_choose_splits(partial_histograms: pa.Table) -> pa.Table:
        tree_no, histograms = partial_histograms["tree_no"][0].as_py(), (0, 0)
        for blob in partial_histograms["sums"]:
            histograms = [x + acc for x, acc in zip(unpacked(blob.as_py()), histograms)]
        parent_level = top_levels_by_tree[tree_no][-1]
        level = choose_splits(
            rules,
            tree_no,
            parent_level.child_ids,
            parent_level.child_rows > row_limit,
            *histograms,
        )
        return pa.table(
            {
                "tree_no": partial_histograms["tree_no"][:1],
                "level": [serialize_compressed(tuple(level))],
            }
        )

    histograms_df = blocks.mapInArrow(
        compute_partial_histograms, "tree_no int, sums binary"
    )
    return histograms_df.groupBy("tree_no").applyInArrow(
        merge_and_choose_splits, "tree_no int, level binary"
    )


def _grow_subtrees(
    blocks: DataFrame,
    rules: TreeConfig,
    top_levels_by_tree: Sequence[list[TreeLevel]],
    row_limit: int,
    build_row: Callable,
    schema: str,
) -> DataFrame:
    """Grow each subtree below the top levels, and return its `build_row(tree_no, nodes)` row with the given `schema`."""
    subtree_sizes = {
        (tree_no, int(node_id)): row_count
        for tree_no, top_levels in enumerate(top_levels_by_tree)
        for level in top_levels
        for node_id, row_count in zip(level.child_ids, level.child_rows)
        if row_count <= row_limit
    }
    # Assign subtrees round-robin, largest first, to balance the load across tasks.
    roots = sorted(subtree_sizes, key=subtree_sizes.get, reverse=True)
    subtree_ids = {root: subtree_id for subtree_id, root in enumerate(roots)}

    def route_to_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bin_codes, labels, weights in _iter_blocks(batches, rules.label):
            for tree_no, (top_levels, tree_weights) in enumerate(
                zip(top_levels_by_tree, weights)
            ):
                chunks = {}
                for level, (row_indices, node_indices) in zip(
                    top_levels,
                    _route_through_top_levels(top_levels, bin_codes, tree_weights),
                ):
                    selected = np.flatnonzero(
                        (level.child_rows <= row_limit).take(node_indices)
                    )
                    selected = selected.take(np.argsort(node_indices.take(selected)))
                    offsets = np.flatnonzero(
                        np.diff(node_indices.take(selected), prepend=-1)
                    )
                    for node_id, subtree_rows in zip(
                        level.child_ids[node_indices[selected[offsets]]],
                        np.split(row_indices[selected], offsets[1:]),
                    ):
                        chunks[subtree_ids[tree_no, node_id]] = serialize_compressed(
                            (
                                bin_codes.take(subtree_rows, axis=0),
                                labels[subtree_rows],
                                tree_weights[subtree_rows],
                            )
                        )
                if chunks:
                    yield pa.record_batch(
                        {
                            "subtree": pa.array(list(chunks), pa.int32()),
                            "rows": [*chunks.values()],
                        }
                    )

    def grow_subtree(chunks: pa.Table) -> pa.Table:
        tree_no, root_id = roots[chunks["subtree"][0].as_py()]
        bin_codes, labels, weights = map(
            np.concatenate, zip(*map(unpacked, chunks["rows"].to_pylist()))
        )
        levels = _grow_subtree_levels(
            rules, tree_no, root_id, bin_codes, build_row_stats(rules, labels, weights)
        )
        merged_levels = (
            TreeLevel(*map(np.concatenate, zip(*level_batch)))
            for level_batch in batched(levels, _LEVELS_PER_TABLE)
        )
        nodes = pa.concat_tables(
            _build_node_table(rules, level) for level in merged_levels
        ).combine_chunks()
        return build_row(tree_no, nodes)

    chunks_df = blocks.mapInArrow(route_to_subtrees, "subtree int, rows binary")
    partitioned_df = chunks_df.repartitionById(
        _estimate_task_count(
            blocks.sparkSession, len(roots), sum(subtree_sizes.values())
        ),
        "subtree",
    )
    return partitioned_df.groupBy("subtree").applyInArrow(grow_subtree, schema)


def _grow_subtree_levels(
    rules: TreeConfig,
    tree_no: int,
    root_id: int,
    bin_codes: np.ndarray,
    row_stats: np.ndarray,
) -> Iterator[TreeLevel]:
    """Yield the levels of the subtree rooted at `root_id`. Wide levels are chunked to bound histogram size."""
    stack = [
        (
            np.array([root_id]),
            row_stats[:1].sum(axis=1),
            np.arange(len(bin_codes)),
            np.zeros(len(bin_codes), np.intp),
        )
    ]
    while stack:
        node_ids, node_sizes, row_indices, node_indices = stack.pop()
        is_splittable = can_split(rules, node_ids, node_sizes)
        if (
            mid := len(node_ids) // 2
        ) and is_splittable.sum() * rules.tried * rules.bins > _MAX_HISTOGRAM_CELLS:
            low = np.flatnonzero(node_indices < mid)
            high = np.flatnonzero(node_indices >= mid)
            stack.append(
                (node_ids[:mid], node_sizes[:mid], row_indices[low], node_indices[low])
            )
            stack.append(
                (
                    node_ids[mid:],
                    node_sizes[mid:],
                    row_indices[high],
                    node_indices[high] - mid,
                )
            )
        elif len(node_ids):
            histograms = compute_level_histograms(
                rules,
                tree_no,
                node_ids,
                is_splittable,
                bin_codes,
                row_indices,
                row_stats.take(row_indices, axis=1),
                node_indices,
            )
            level = choose_splits(rules, tree_no, node_ids, is_splittable, *histograms)
            stack.append(
                (
                    level.child_ids,
                    level.child_rows,
                    *route_to_children(level, bin_codes, row_indices, node_indices),
                )
            )
            yield level


def _build_node_table(rules: TreeConfig, level: TreeLevel) -> pa.Table:
    """Build a table of a level's non-empty nodes, converting bin indices to thresholds."""
    row_counts = np.maximum(level.totals[:, 0], 1)
    label_sums = level.totals[:, 1:-1]
    sum_squares = level.totals[:, -1]
    means = label_sums / row_counts[:, None]
    stats = label_sums if rules.classes else level.totals
    is_categorical = (level.feature >= 0) & (level.feature == rules.category)
    is_last_left_bin = (
        np.arange(1, rules.bins + 1) == level.goes_left.sum(axis=1)[:, None]
    )
    node_indices, bin_codes = np.nonzero(
        np.where(is_categorical[:, None], level.goes_left, is_last_left_bin)
    )
    edge_offsets = np.cumsum([0, *map(len, rules.thresholds)])[
        level.feature[node_indices]
    ]
    edges = np.concatenate([*rules.thresholds, [np.inf]])
    left_values = np.where(
        is_categorical[node_indices], bin_codes, edges[edge_offsets + bin_codes]
    )
    columns = {
        "id": level.ids,
        "prediction": (
            means.argmax(axis=1).astype(float) if rules.classes else means[:, 0]
        ),
        "impurity": sum_squares / row_counts - (means * means).sum(axis=1),
        "stats": pa.ListArray.from_arrays(
            np.arange(len(row_counts) + 1) * stats.shape[1], stats.ravel()
        ),
        "node_rows": row_counts.astype(np.int64),
        "gain": level.gain,
        "feature_index": level.feature,
        "left_values": pa.ListArray.from_arrays(
            np.searchsorted(node_indices, np.arange(len(row_counts) + 1)), left_values
        ),
        "num_categories": np.where(is_categorical, rules.arity, -1),
    }
    return pa.table(columns).filter(level.totals[:, 0] > 0)


def _prune_to_preorder(nodes: pa.Table, max_depth: int) -> pa.Table:
    """Return a tree's nodes down to `max_depth` in pre-order, collapsing splits whose leaves all predict the same value."""
    nodes = nodes.filter(nodes["id"].to_numpy() < 2 << max(max_depth, 0)).sort_by("id")
    node_ids = nodes["id"].to_numpy()
    prediction = nodes["prediction"].to_numpy()
    depth = np.frexp(node_ids)[1] - 1
    first_child = np.searchsorted(node_ids, 2 * node_ids)
    is_split = (nodes["feature_index"].to_numpy() >= 0) & (depth < max_depth)
    keep_mask = np.ones(len(node_ids), bool)
    for level in reversed(range(depth.max())):
        parents = np.flatnonzero(is_split & (depth == level))
        left = first_child[parents]
        is_redundant = (
            ~is_split[left]
            & ~is_split[left + 1]
            & (prediction[left] == prediction[left + 1])
        )
        is_split[parents[is_redundant]] = keep_mask[left[is_redundant]] = keep_mask[
            left[is_redundant] + 1
        ] = False
    preorder = np.argsort(node_ids << (depth.max() - depth), kind="stable")
    preorder = preorder[keep_mask[preorder]]
    node_no = np.zeros(len(node_ids) + 2, np.int64)
    node_no[preorder] = np.arange(len(preorder))
    split_columns = {
        name: nodes[name].to_numpy()
        for name in ("gain", "feature_index", "num_categories")
    }
    split_columns |= {
        "left_child": node_no[first_child],
        "right_child": node_no[first_child + 1],
    }
    columns = {
        name: nodes[name]
        for name in ("id", "prediction", "impurity", "stats", "node_rows")
    }
    columns |= {
        name: np.where(is_split, values, -1) for name, values in split_columns.items()
    }
    padded_left_values = pa.chunked_array(
        [*nodes["left_values"].chunks, pa.array([[]], nodes["left_values"].type)]
    )
    left_values = padded_left_values.take(
        np.where(is_split, np.arange(len(node_ids)), len(node_ids))
    )
    return pa.table(
        {"node_no": node_no[:-2], "left_values": left_values, **columns}
    ).take(preorder)
