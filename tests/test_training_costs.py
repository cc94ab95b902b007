"""Tests that expensive training steps run only once, and only when the result depends on them."""

import os
import random
import threading
from dataclasses import replace

import numpy as np
import pytest

from goalcast.columns import FEATURES, ODDS_COLUMNS
from goalcast.functions.blobs import unpacked
from goalcast.operators import tree_growth
from goalcast.operators.scoring import Scorer
from goalcast.operators.tree_splits import TreeConfig, build_row_stats
from goalcast.sources.model_store import SavedModel
from goalcast.streaming.retraining import start_retraining
from tests.odd_rows import make_round_robin_matches
from tests.support import create_df, write_rows


def record_return_values(monkeypatch, target, name: str) -> list:
    """Patch a function and return a list that collects the return value of each subsequent call."""
    original, results = getattr(target, name), []

    def spy(*args, **kwargs):
        results.append(result := original(*args, **kwargs))
        return result

    monkeypatch.setattr(target, name, spy)
    return results


def require_concurrent_calls(monkeypatch, target, *names: str) -> None:
    """Patch the named functions so each call blocks until a second concurrent call arrives, failing on timeout."""
    barrier = threading.Barrier(2, timeout=60)

    def wrap_with_barrier(original):
        def wrapper(*args):
            barrier.wait()
            return original(*args)

        return wrapper

    for name in names:
        monkeypatch.setattr(target, name, wrap_with_barrier(getattr(target, name)))


def collect_tree_nodes(forest) -> list:
    return [unpacked(tree.nodes) for tree in sorted(forest.model.trees.collect())]


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    """Write random synthetic training matches to Parquet and return the path."""
    rng = random.Random(3)
    rows = [
        {
            "match_id": n,
            "season": 201617 + 101 * (n % 3),
            "division": "AB"[n % 2],
            "ftr": "H",
        }
        | {
            "home_team": f"team {n % 7}",
            "away_team": f"team {n % 9}",
            "fthg": rng.randrange(5),
            "ftag": n % 4,
        }
        | {name: rng.randrange(9) for name in FEATURES}
        for n in range(900)
    ]
    return write_rows(
        tmp_path_factory.mktemp("archive") / "training_matches.parquet",
        "training_matches",
        rows,
    )


@pytest.fixture
def matches(spark, archive):
    return spark.read.parquet(archive)


@pytest.fixture
def lopsided_tree(spark):
    """Return the nodes, in reverse order, of a tree whose root has a split on the left and a leaf on the right."""
    split_rule = {"feature_index": 1, "left_values": [0.5], "num_categories": -1}
    rows = [
        {
            "side": "home",
            "tree_no": 0,
            "node_no": n,
            "left_child": left,
            "right_child": right,
        }
        | {"prediction": float(n), "node_rows": 10 + n, "split_rule": split_rule}
        for n, (left, right) in enumerate(
            [(1, 4), (2, 3), (-1, -1), (-1, -1), (-1, -1)]
        )
    ]
    return create_df(spark, "stored_trees", reversed(rows))


@pytest.fixture
def season(tmp_path) -> tuple[str, str]:
    """Write a synthetic season's results with odds, plus one upcoming fixture, and return both paths."""
    odds = dict(zip(ODDS_COLUMNS, (2.0, 3.0, 4.0)))
    results = [row | odds for row in make_round_robin_matches(2)]
    fixture = results[0] | {"match_id": -1, "match_date": "01/01/2099"}
    results_path = write_rows(tmp_path / "results.parquet", "match_results", results)
    return results_path, write_rows(
        tmp_path / "fixtures.parquet", "upcoming_fixtures", [fixture]
    )


def test_scorer_loads_repartitioned_nodes_without_calling_to_arrow(
    spark, lopsided_tree, monkeypatch
):
    nodes_df = lopsided_tree.union(lopsided_tree.replace("home", "away")).repartition(4)
    labels_df = spark.createDataFrame(
        [("division", "A", 0)], "vocabulary string, label string, label_index int"
    )
    arrow_tables = record_return_values(monkeypatch, type(nodes_df), "toArrow")
    scorer = Scorer(SavedModel(nodes_df, labels_df))
    assert not arrow_tables
    df = spark.createDataFrame(
        [([0.0] + [value] * 18,) for value in (0.0, 1.0)], "features array<double>"
    )
    scores = df.select(scorer.score_and_spread(df.features)).collect()
    assert [(score.home[0], score.away[0]) for (score,) in scores] == [
        (2.0, 2.0),
        (4.0, 4.0),
    ]


def test_classifier_computes_class_histograms_only_for_selected_nodes():
    rng = np.random.default_rng(2)
    config = TreeConfig([np.arange(3) + 0.5], 4, -1, 1, 3, 1, 18, 10, 1)
    bin_indices = rng.integers(0, 4, (40_000, 1))
    labels = rng.integers(0, 3, 40_000)
    node_indices = rng.integers(0, 3, 40_000)
    node_mask = np.array([True, False, True])
    row_stats = build_row_stats(config, labels, np.ones(40_000))
    totals, histograms = tree_growth.compute_level_histograms(
        config,
        0,
        np.arange(4, 7),
        node_mask,
        bin_indices,
        np.arange(40_000),
        row_stats,
        node_indices,
    )
    counts, _ = np.histogramdd((labels, node_indices, bin_indices[:, 0]), (3, 3, 4))
    assert np.array_equal(
        histograms[1:, :, 0], counts[:, node_mask]
    ) and np.array_equal(histograms[0], histograms[1:].sum(axis=0))
    assert np.array_equal(totals[:, 1:-1], counts.sum(axis=2).T)


def test_classifier_row_stats_use_two_bytes_per_row():
    config = TreeConfig([np.arange(3) + 0.5], 4, -1, 1, 3, 1, 18, 10, 1)
    labels = np.arange(90) % 3
    row_stats = build_row_stats(config, labels, np.full(90, 5, np.uint8))
    assert row_stats.nbytes == 2 * len(labels)
    levels = list(
        tree_growth._grow_subtree_levels(
            config, 0, 1, labels[:, None].astype(np.uint8), row_stats
        )
    )
    leaf_totals = np.concatenate([level.totals[level.feature < 0] for level in levels])
    assert sorted(leaf_totals.tolist()) == [
        [150, 0, 0, 150, 150],
        [150, 0, 150, 0, 150],
        [150, 150, 0, 0, 150],
    ]
