"""Tests for reports, using inputs small enough to verify by hand."""

import itertools
import math
from datetime import datetime

import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from goalcast.columns import ODDS_COLUMNS
from goalcast.operators import evaluation, standings
from goalcast.operators.betting import betting_backtest
from goalcast.operators.estimates import label_estimates
from goalcast.operators.profiling import compute_feature_drift
from goalcast.operators.simulation import simulate_season
from goalcast.sources.tables import read_table, create_small_df
from tests.odd_rows import result
from tests.support import data_dir, create_df

RESULTS = [
    result(1, 1, "A", "B", 2, 0),
    result(2, 2, "B", "C", 1, 1),
    result(3, 3, "C", "A", 3, 0),
]


def create_labelled_predictions_df(spark, *rows):
    return create_small_df(
        spark,
        rows,
        "model_version string, match_id long, side string, prediction double, goals int",
    )


def create_forecasts_df(spark, *rows):
    schema = "match_id long, home_team string, away_team string, home_score double, away_score double"
    literal_exprs = [
        "'VR3' AS division",
        "201920 AS season",
        "int(NULL) AS fthg",
        "int(NULL) AS ftag",
    ]
    return create_small_df(spark, rows, schema).selectExpr("*", *literal_exprs)


def test_regression_metrics_match_mllib(spark):
    estimates_df, results_df = (
        read_table(spark, data_dir("sf0.001"), table)
        for table in ("goal_estimates", "match_results")
    )
    df = spark.createDataFrame(
        label_estimates(estimates_df, results_df).filter("side = 'home'").toArrow()
    )
    metrics = evaluation.regression_metrics(df, by=["side"]).first()
    for name in ("rmse", "mse", "mae", "r2"):
        assert metrics[name] == pytest.approx(
            RegressionEvaluator(labelCol="goals", metricName=name).evaluate(df)
        )


def test_compares_versions_only_on_matches_scored_by_both(spark):
    version_a = [
        ("a", 1, "home", 1.0, 1),
        ("a", 2, "home", 2.0, 0),
        ("a", 3, "home", 9.0, 0),
    ]
    version_b = [("b", 1, "home", 2.0, 1), ("b", 2, "home", 1.0, 0)]
    (row,) = evaluation.compare_versions(
        create_labelled_predictions_df(spark, *version_a, *version_b)
    ).collect()
    assert row[:3] == ("home", "a", "b") and row[3:] == pytest.approx(
        (2, math.sqrt(2), 1, 1, 1, 2)
    )


def test_calibration_uses_quarter_goal_bins_with_unbounded_last_bin(spark):
    df = create_labelled_predictions_df(
        spark,
        ("a", 1, "home", 1.0, 0),
        ("a", 2, "home", 1.2, 3),
        ("a", 3, "home", 7.0, 1),
    )
    bins = sorted(evaluation.goal_calibration(df).collect())
    assert [row[2:] for row in bins] == [(4, 2, 1.1, 1.5, 0.5), (16, 1, 7, 1, 0)]


def test_confusion_matrix_rounds_predictions_to_scorelines(spark):
    scorelines = [
        (1.5, 2, 0.4, 0),
        (1.4, 3, 0.4, 1),
        (0.6, 0, 1.4, 1),
        (0.6, 0, 1.4, 2),
    ]
    rows = [("a", n, "home", *scoreline[:2]) for n, scoreline in enumerate(scorelines)]
    rows += [("a", n, "away", *scoreline[2:]) for n, scoreline in enumerate(scorelines)]
    cells = sorted(
        evaluation.result_confusion_matrix(
            create_labelled_predictions_df(spark, *rows)
        ).collect()
    )
    assert cells == [("a", "A", "D", 2, 0, 0.5), ("a", "H", "H", 2, 1, 0.5)]


def test_feature_drift_reports_ks_distance(spark):
    training_df, requests_df = (
        create_small_df(spark, zip(values), "x double")
        for values in ([1, 2, 3, 4], [3, 5])
    )
    row = compute_feature_drift(training_df, requests_df, ["x"]).first()
    assert (row.training_mean, row.request_mean, row.ks_distance) == (2.5, 4, 0.5)


def test_computes_league_table_and_projected_points(spark):
    results_df = create_df(spark, "match_results", RESULTS * 2)
    league_table = [
        row[2:] for row in standings.league_table(results_df).orderBy("place").collect()
    ]
    assert league_table == [
        ("C", 2, 1, 1, 0, 4, 1, 4, 1),
        ("A", 2, 1, 0, 1, 2, 3, 3, 2),
        ("B", 2, 0, 1, 1, 1, 3, 1, 3),
    ]
    projected_df = standings.projected_points(
        results_df, create_forecasts_df(spark, (4, "A", "B", math.log(2), 0.0))
    )
    assert {
        row.team: row.projected_points for row in projected_df.collect()
    } == pytest.approx({"A": 5, "B": 1.5})


def test_backtest_uses_only_estimates_scored_before_match_day(spark):
    odds = dict(zip(ODDS_COLUMNS, (3.0, 1.5, 9.0)))
    results = [
        result(n, n, "A", "B", goals, 0, **odds)
        for n, goals in enumerate([1, 0, 0, 0, 2, 1], 1)
    ]
    scoring_events = [(n, 1, datetime(2019, 8, n, 23, 59)) for n in range(1, 6)] + [
        (6, 2, datetime(2019, 8, 7))
    ]
    estimates = [
        {
            "match_id": n,
            "batch_id": batch_id,
            "scored_at": scored_at,
            "model_version": "a",
            "side": side,
            "prediction": goals,
        }
        for n, batch_id, scored_at in scoring_events
        for side, goals in (("home", math.log(2)), ("away", 0.0))
    ]
    report_df = betting_backtest(
        create_df(spark, "goal_estimates", estimates),
        create_df(spark, "match_results", results),
    )
    assert report_df.collect() == [("a", 201920, 5, 5, 2, 6.0, 3.0)]


def test_simulated_probabilities_match_exhaustive_enumeration(spark):
    extra_results = [
        result(4, 4, "D", "B", 0, 0),
        result(5, 1, "Y", "Z", 0, 0),
        result(6, 1, "A", "Z", 9, 0, season=201819),
    ]
    results_df = create_df(spark, "match_results", RESULTS + extra_results)
    remaining_fixtures = [
        (10, "A", "B", math.log(2), 0.0),
        (11, "C", "D", 0.0, math.log(4)),
    ]
    ignored_fixtures = [(1, "A", "B", 9.0, 0.0), (12, "A", "Z", 9.0, 0.0)]
    column_renames = {
        f"{side}_score": f"{side}_team_score" for side in ("home", "away")
    }
    fixtures_df = create_forecasts_df(
        spark, *remaining_fixtures, *ignored_fixtures
    ).withColumnsRenamed(column_renames)
    actual = {
        row.team: row
        for row in simulate_season(results_df, fixtures_df, 20_000).collect()
    }

    title_probs = dict.fromkeys("ABCD", 0.0)
    top_three_probs = dict.fromkeys("ABCD", 0.0)
    for (a, b, p), (c, d, q) in itertools.product(
        [(3, 0, 0.5), (1, 1, 0.5)], [(0, 3, 0.75), (1, 1, 0.25)]
    ):
        points = {"A": 3 + a, "B": 2 + b, "C": 4 + c, "D": 1 + d}
        for tiebreak_order in itertools.permutations("ABCD"):
            ranking = sorted(tiebreak_order, key=points.get, reverse=True)
            title_probs[ranking[0]] += p * q / 24
            for team in ranking[:3]:
                top_three_probs[team] += p * q / 24
    assert set(actual) == set("ABCDYZ")
    for team, row in actual.items():
        assert row[5:] == pytest.approx(
            (title_probs.get(team, 0.5), top_three_probs.get(team, 1)), abs=0.015
        )
    assert (actual["A"][2:5], actual["Z"][2:5]) == ((1, 3, 1), (5, 1, 0))
