"""Tests that forests grown subtree by subtree match MLlib and are reproducible."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import functions as F

from goalcast.functions.blobs import unpacked
from goalcast.operators.forest_models import MllibForest, TableForest
from goalcast.operators.ordering import GROUP_LIMIT_SETTING
from goalcast.operators.tree_growth import grow_trees
from goalcast.operators.tree_splits import compute_bootstrap_weights
from goalcast.operators.vectors import assemble_feature_vector
from goalcast.queries import training
from goalcast.sources.tables import create_small_df
from tests.support import data_dir

FEATURE_COLUMNS = ["kind", "x", "y", "z"]
BASE_PARAMS = {"maxDepth": 5, "maxBins": 32, "minInstancesPerNode": 25, "seed": 1}
DETERMINISTIC_PARAMS = BASE_PARAMS | {
    "numTrees": 1,
    "bootstrap": False,
    "featureSubsetStrategy": "all",
}
RANDOM_FOREST_PARAMS = BASE_PARAMS | {
    "numTrees": 3,
    "bootstrap": True,
    "featureSubsetStrategy": "onethird",
    "maxDepth": 18,
}


def create_training_df(spark, num_categories: int):
    rng, rows = random.Random(5), []
    for n in range(4000):
        category = rng.randrange(num_categories)
        x = rng.gauss(0, 1)
        y = float(rng.randrange(9))
        label = (
            (category % 3 == 1) + (x + y / 4 > 1)
            if rng.random() < 0.6
            else rng.randrange(3)
        )
        rows.append((n, category, x, y, rng.random(), label))
    return create_small_df(
        spark,
        rows,
        "match_id bigint, kind int, x double, y double, z double, label int",
    )


def train_forest(
    df, params: dict, num_categories: int, num_classes: int = 0
) -> TableForest:
    trees = grow_trees(
        df.withColumn("features", F.array(*FEATURE_COLUMNS)),
        df.count(),
        params,
        0,
        num_categories,
        num_classes,
    )
    return TableForest(trees, params, len(FEATURE_COLUMNS), num_classes)


def collect_scores(forest, df) -> np.ndarray:
    return np.array(
        [
            row.score
            for row in sorted(
                forest.score(df, F.array(*FEATURE_COLUMNS), "score").collect()
            )
        ]
    )


@pytest.mark.parametrize(("kinds", "classes"), [(12, 0), (12, 3), (5, 3)])
def test_deterministic_tree_matches_mllib(spark, kinds, classes):
    df = create_training_df(spark, kinds)
    estimator = (RandomForestClassifier if classes else RandomForestRegressor)(
        **DETERMINISTIC_PARAMS
    )
    expected = MllibForest(
        estimator.fit(
            df.select(
                "label", assemble_feature_vector(FEATURE_COLUMNS, {"kind": kinds})
            )
        )
    )
    forest = train_forest(df, DETERMINISTIC_PARAMS, kinds, classes)
    assert (
        len(unpacked(forest.trees.first().nodes)) == expected.model.totalNumNodes > 10
    )
    np.testing.assert_allclose(
        collect_scores(forest, df), collect_scores(expected, df), atol=1e-12
    )
    np.testing.assert_allclose(forest.importances(), expected.importances(), atol=1e-9)


def test_trees_are_independent_of_partitioning_and_reload_in_mllib(
    spark, configure, tmp_path
):
    df = create_training_df(spark, 12)
    reference_forest = train_forest(df, RANDOM_FOREST_PARAMS, 12)
    configure({GROUP_LIMIT_SETTING: 1500})
    partitioned_forest = train_forest(df.orderBy("z"), RANDOM_FOREST_PARAMS, 12)
    expected, actual = (
        [unpacked(tree.nodes) for tree in sorted(forest.trees.collect())]
        for forest in (reference_forest, partitioned_forest)
    )
    assert (
        expected == actual
        and len({tree["node_rows"][0].as_py() for tree in expected}) == 3
    )
    partitioned_forest.save(str(tmp_path / "forest"))
    reloaded_forest = MllibForest(
        RandomForestRegressionModel.load(str(tmp_path / "forest"))
    )
    assert (
        collect_scores(reloaded_forest, df) == collect_scores(partitioned_forest, df)
    ).all()


def test_constant_label_produces_single_leaf_trees(spark, configure):
    configure({GROUP_LIMIT_SETTING: 1500})
    df = create_training_df(spark, 12).withColumn("label", F.lit(2))
    forest = train_forest(df, RANDOM_FOREST_PARAMS, 12)
    assert (collect_scores(forest, df) == 2).all() and not forest.importances().any()


def test_bootstrap_weights_are_poisson_and_independent_between_trees():
    first, second = (
        compute_bootstrap_weights(np.arange(200_000), tree_no) for tree_no in (0, 1)
    )
    assert (first.mean(), first.var(), (first == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.02
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def test_large_fit_runs_fewer_spark_jobs_than_tree_levels(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "large fit")
    try:
        stages = training.cross_validate(spark, data_dir("sf0.1")).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("large fit")) < 18 * len(stages)
    assert all(0.7 <= stage.rmse / stage.baseline_rmse <= 0.99 for stage in stages)


def test_classifier_beats_majority_class_baseline_on_largest_sample(spark):
    rows = training.result_classifier(spark, data_dir("sf0.1")).toPandas()
    test = rows[rows.held_out]
    majority_class = rows[~rows.held_out].actual_result.mode()[0]
    assert np.allclose(test.home_chance + test.draw_chance + test.away_chance, 1)
    assert (
        (test.actual_result == majority_class).mean()
        < (test.actual_result == test.predicted_result).mean()
        < 0.75
    )
    assert test.home_chance.corr(test.actual_result == "H") > 0.15
