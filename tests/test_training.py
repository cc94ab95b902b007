"""Tests for the holdout accuracy and output artifacts of training jobs and experiments."""

import math
import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from goalcast.columns import GOAL_COLUMNS, NUMERIC_FEATURES, OPPONENT, SIDES
from goalcast.operators.scoring import score_matches
from goalcast.operators.vectors import BASE_VECTOR_COLUMNS, EXTENDED_VECTOR_COLUMNS
from goalcast.plans.encode import assemble_archive
from goalcast.queries import features, sql_parts, training
from goalcast.sources import versions
from goalcast.sources.tables import table_path
from tests.odd_rows import result
from tests.support import data_dir, run_sql


def expected(input_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(input_dir, sql).to_pandas()


def usable_rows(input_dir: str) -> pd.DataFrame:
    return expected(input_dir, f"WITH {sql_parts.USABLE_CTE} SELECT * FROM usable")


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def assert_beats_baseline(errors, baseline_errors, at_most: float = 0.99) -> None:
    """Assert that errors are 0.7 to `at_most` times the mean baseline's; a lower ratio suggests target leakage."""
    ratios = np.asarray(errors) / np.asarray(baseline_errors)
    assert ((0.7 <= ratios) & (ratios <= at_most)).all(), ratios


def make_synthetic_matches(count: int, **overrides) -> list[dict]:
    rng = random.Random(8)
    rows = [
        result(n, 1, "A", "B", **{name: rng.randrange(2) for name in NUMERIC_FEATURES})
        for n in range(count)
    ]
    return [
        row
        | {"fthg": 2 * row["home_scored_overall"] + rng.randrange(2), "ftag": 1}
        | overrides
        for row in rows
    ]


@pytest.fixture(scope="module")
def sample() -> str:
    return data_dir("sf0.01")


def test_reloaded_model_returns_plausible_predictions(spark, sample):
    predictions = training.train_and_predict(spark, sample).toPandas()
    usable = usable_rows(sample)
    fixtures = expected(
        sample,
        f"WITH {sql_parts.FIXTURES_CTE} SELECT * EXCLUDE (fixture) FROM fixtures",
    )
    is_invalid = ~fixtures.division.isin(usable.division) | fixtures[
        list(NUMERIC_FEATURES)
    ].isna().any(axis=1)
    accepted = fixtures[~fixtures.request_id.isin(fixtures.request_id[is_invalid])]
    rows = accepted.merge(
        predictions, on=["request_id", "fixture_no", "home_team", "away_team"]
    )
    assert len(rows) == len(accepted) == len(predictions)
    for side in SIDES:
        score = rows[f"{side}_team_score"]
        assert score.between(0, usable[GOAL_COLUMNS[side]].max()).all()
        assert (
            score.corr(
                rows[f"{side}_scored_overall"]
                + rows[f"{OPPONENT[side]}_conceded_overall"]
            )
            > 0.5
        )


def test_mllib_roundtrip_preserves_predictions(spark, odd_dir):
    rows = training.forest_roundtrip(spark, odd_dir).toPandas()
    assert len(rows) > 100
    assert all(
        (rows[f"{side}_prediction"] == rows[f"{side}_reloaded"]).all() for side in SIDES
    )


def test_holdout_report(spark, sample):
    rows = training.holdout_report(spark, sample).toPandas()
    assert (
        sorted(rows.match_id) == sorted(usable_rows(sample).match_id)
        and 0.27 <= rows.held_out.mean() <= 0.33
    )
    test = rows[rows.held_out]
    train = rows[~rows.held_out]
    for side, label_col in GOAL_COLUMNS.items():
        assert (rows[f"{side}_prediction"].notna() == rows.held_out).all()
        assert_beats_baseline(
            rmse(test[f"{side}_prediction"] - test[label_col]),
            rmse(train[label_col].mean() - test[label_col]),
        )


def test_cross_validation_scores_every_training_row_once(spark, sample):
    stages = training.cross_validate(spark, sample).toPandas().set_index("stage")
    test = stages.loc["test"]
    folds = stages.loc[["fold_0", "fold_1", "fold_2"]]
    assert (
        test.fit_rows + test.scored_rows == test.usable_rows == len(usable_rows(sample))
    )
    assert (
        folds.scored_rows.sum() == test.fit_rows
        and (folds.fit_rows + folds.scored_rows == test.fit_rows).all()
    )
    assert_beats_baseline(stages.rmse, stages.baseline_rmse)


def test_extended_features_work_with_more_teams_than_bins(spark, sample):
    rows = training.extended_feature_model(spark, sample).toPandas()
    assert len(rows) == 4 and rows.test_rows.nunique() == 1
    assert_beats_baseline(rows.test_rmse, rows.baseline_rmse)


def test_bucketed_odds_reduce_rmse(spark, sample):
    rows = training.bucketed_odds_model(spark, sample).toPandas()
    matches_with_odds_sql = f"""
        FROM ({features.FEATURE_ROWS_SQL}) SEMI JOIN (FROM match_results WHERE {sql_parts.VALID_ODDS_PREDICATE}) USING (match_id)"""
    assert (rows.usable_rows == len(run_sql(sample, matches_with_odds_sql))).all()
    assert_beats_baseline(rows.test_rmse, rows.baseline_rmse)
    errors = rows.pivot(index="side", columns="feature_set", values="test_rmse")
    assert (errors["odds"] < errors["base"]).all()


def test_classifier_beats_majority_class_baseline(spark, sample):
    rows = training.result_classifier(spark, sample).toPandas()
    test = rows[rows.held_out]
    majority_class = rows[~rows.held_out].actual_result.mode()[0]
    probabilities = test[["home_chance", "draw_chance", "away_chance"]].to_numpy()
    assert (
        len(rows) == len(usable_rows(sample))
        and (rows.predicted_result.notna() == rows.held_out).all()
    )
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert list(test.predicted_result) == [
        "HDA"[n] for n in probabilities.argmax(axis=1)
    ]
    assert (
        (test.actual_result == majority_class).mean()
        < (test.actual_result == test.predicted_result).mean()
        < 0.75
    )
    assert test.home_chance.corr(test.actual_result == "H") > 0.15


def assert_correlates_with_odds(
    forecasts: pd.DataFrame, input_dir: str, min_correlation: float
) -> None:
    fixtures_with_odds = expected(
        input_dir,
        f"SELECT DISTINCT * FROM upcoming_fixtures WHERE {sql_parts.VALID_ODDS_PREDICATE}",
    )
    rows = forecasts.merge(fixtures_with_odds, on="match_id")
    margin = rows.home_team_score - rows.away_team_score
    assert (
        margin.corr(1 / rows.home_win_odds - 1 / rows.away_win_odds) > min_correlation
    )


def test_forecasts_cover_fixtures_with_min_history_and_correlate_with_odds(
    spark, sample
):
    forecasts = training.forecast_upcoming(spark, sample).toPandas()
    min_history_predicate = "least(home_prior_overall, away_prior_overall) >= 3 AND least(home_prior_venue, away_prior_venue) >= 1"
    eligible_fixtures = expected(
        sample, f"{features.FIXTURE_FEATURES_SQL} WHERE {min_history_predicate}"
    )
    assert sorted(forecasts.match_id) == sorted(eligible_fixtures.match_id)
    assert_correlates_with_odds(forecasts, sample, 0.5)


def test_odds_model_covers_fixtures_with_valid_odds_and_correlates_with_odds(
    spark, sample
):
    forecasts = training.odds_model(spark, sample).toPandas()
    fixtures_with_odds = expected(
        sample,
        f"SELECT DISTINCT match_id FROM upcoming_fixtures WHERE {sql_parts.VALID_ODDS_PREDICATE}",
    )
    assert sorted(forecasts.match_id) == sorted(fixtures_with_odds.match_id)
    assert_correlates_with_odds(forecasts, sample, 0.6)


def test_assembled_vectors_match_input_columns_and_mark_division_categorical(
    spark, odd_dir, tmp_path
):
    examples_df = assemble_archive(
        spark, table_path(odd_dir, "training_matches"), str(tmp_path)
    )
    rows = examples_df.collect()
    assert all(
        list(row.features) == [row[name] for name in BASE_VECTOR_COLUMNS]
        for row in rows
    )
    (nominal_attr,) = examples_df.schema["features"].metadata["ml_attr"]["attrs"][
        "nominal"
    ]
    assert nominal_attr["idx"] == 0 and nominal_attr["num_vals"] > max(
        row.division_index for row in rows
    )
    quarantined_df = spark.read.parquet(
        str(Path(versions.get_latest(spark, str(tmp_path)).folder, "quarantine"))
    )
    assert len(rows) + quarantined_df.count() == len(
        run_sql(odd_dir, "SELECT DISTINCT match_id FROM training_matches")
    )
    assert set(quarantined_df.agg(F.collect_set("reason")).first()[0]) == {
        "no_division",
        "bad_goals",
        "bad_input",
    }


def test_default_trees_reach_max_depth_and_min_leaf_size(spark, sample):
    trees = training.fit_goal_forests(spark, sample).toPandas()
    assert (
        len(trees) == 36
        and trees.tree_depth.max() == 18
        and trees.smallest_leaf_rows.min() == 10
    )
    assert (trees.node_count == 2 * trees.leaf_count - 1).all()


def test_exported_nodes_form_valid_trees(spark, sample):
    nodes = {
        (row.tree_no, row.node_no): row
        for row in training.forest_nodes(spark, sample).collect()
    }
    child_keys = []
    for (tree_no, _), node in nodes.items():
        if node.feature_name is not None:
            left = nodes[tree_no, node.left_child]
            right = nodes[tree_no, node.right_child]
            child_keys += [left[:2], right[:2]]
            assert (
                min(left.prediction, right.prediction)
                <= node.prediction
                <= max(left.prediction, right.prediction)
            )
            assert (
                (node.feature_name == "division")
                == (node.threshold is None)
                == (node.left_divisions is not None)
            )
    assert sorted(child_keys + [(tree_no, 0) for tree_no in range(18)]) == sorted(nodes)


def test_default_backtest_is_accurate_in_every_season(spark, sample):
    rows = training.season_backtest(spark, sample).toPandas()
    assert len(rows) == 8 and min(rows.train_rows.min(), rows.test_rows.min()) >= 300
    assert_beats_baseline(rows.test_rmse, rows.baseline_rmse, at_most=1.15)
    assert_beats_baseline(rows.test_rmse.mean(), rows.baseline_rmse.mean())


def test_default_hyperparameter_search_selects_best_of_six_candidates(spark, sample):
    candidates = training.tune_forest(spark, sample).toPandas()
    (chosen,) = candidates[candidates.chosen].itertuples()
    assert (
        candidates.cv_rmse.nunique() == 6 and chosen.cv_rmse == candidates.cv_rmse.min()
    )
    assert_beats_baseline(chosen.test_rmse, chosen.baseline_rmse)


def test_default_feature_selection_preserves_accuracy(spark, sample):
    steps = training.select_features(spark, sample).toPandas().sort_values("step_no")
    (chosen,) = steps[steps.chosen].itertuples()
    assert list(steps.feature_count) == [25, 17, 11, 7, 4]
    assert chosen.validation_rmse <= 1.005 * steps.validation_rmse.min()
    assert_beats_baseline(chosen.validation_rmse, chosen.baseline_rmse)


def test_per_division_forests_beat_baseline_on_largest_sample(spark):
    rows = training.division_models(spark, data_dir("sf0.1")).toPandas()
    for errors in (rows.own_rmse, rows.pooled_rmse):
        assert 0.7 <= (errors / rows.baseline_rmse).mean() <= 1
