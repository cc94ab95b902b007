"""Tests for scoring with and inspecting saved models. The tiny model and its requests are synthetic."""

import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from goalcast.columns import GOAL_COLUMNS, NUMERIC_FEATURES, SIDES
from goalcast.operators import scoring
from goalcast.operators.estimates import join_scores_by_home_team
from goalcast.operators.scoring import Scorer
from goalcast.plans.predict import predict
from goalcast.queries import sql_parts
from goalcast.queries.evaluation import SCORES_BY_HOME_TEAM_SQL
from goalcast.queries.scoring import permutation_importance
from goalcast.sources import versions
from goalcast.sources.model_store import load_model
from goalcast.sources.tables import read_table
from tests.odd_rows import make_fixture, make_request, result
from tests.support import assert_matches_sql, data_dir, read_rows, run_sql, write_rows


def make_node(
    node_no: int,
    prediction: float,
    children=(-1, -1),
    feature=-1,
    values=(),
    categories=-1,
) -> dict:
    return {
        "node_no": node_no,
        "prediction": prediction,
        "node_rows": 10,
        "gain": 1.0 if values else -1.0,
        "left_child": children[0],
        "right_child": children[1],
        "split_rule": {
            "feature_index": feature,
            "left_values": list(values),
            "num_categories": categories,
        },
    }


@pytest.fixture(scope="module")
def tiny_model(spark, tmp_path_factory) -> str:
    """Write a model with a two-split tree and a single-leaf tree for home goals, and a single-leaf tree for away goals."""
    model_dir = tmp_path_factory.mktemp("tiny")
    splits = [
        make_node(0, 2, (1, 2), feature=0, values=[0, 2], categories=3),
        make_node(2, 4, (3, 4), feature=3, values=[1.25]),
    ]
    split_tree = [*splits, make_node(1, 1.25), make_node(3, 3), make_node(4, 5)]
    rows = [row | {"side": "home", "tree_no": 0} for row in split_tree]
    rows += [
        make_node(0, 1) | {"side": "home", "tree_no": 1},
        make_node(0, 1.005) | {"side": "away", "tree_no": 0},
    ]
    write_rows(model_dir / "stored_trees.parquet", "stored_trees", rows[::-1])
    divisions = {"vocabulary": "division", "label_list": ["A", "B", "3"]}
    write_rows(model_dir / "stored_labels.parquet", "stored_labels", [divisions])
    return str(model_dir)


def test_predict_writes_responses_and_quarantines_invalid_requests(
    spark, tiny_model, tmp_path
):
    at_threshold = make_fixture(div="B")
    above_threshold = make_fixture(
        div="B", HomeTeamAvgGoalsScoredOverall=1.2500001, awayTeam=None
    )
    bodies = [
        *map(
            json.dumps,
            (
                [above_threshold, at_threshold, make_fixture(div="A")],
                make_fixture(div=3),
                make_fixture(),
            ),
        ),
        "{",
    ]
    rows = [make_request(request_id, body) for request_id, body in enumerate(bodies)]
    requests_path = write_rows(tmp_path / "in.parquet", "prediction_requests", rows * 2)
    assert predict(spark, requests_path, tiny_model, str(tmp_path / "out")).count() == 4

    def make_prediction(home_score: float, away_team: str | None = "Béta") -> dict:
        return {
            "homeTeam": "Alpha",
            "awayTeam": away_team,
            "homeTeamScore": home_score,
            "awayTeamScore": 1.01,
        }

    output_dir = Path(versions.get_latest(spark, str(tmp_path / "out")).folder)
    records = [
        json.loads(line)
        for file in output_dir.glob("responses/part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert {record["request_id"]: record["response"] for record in records} == {
        0: {
            "predictions": [
                make_prediction(3.0, None),
                make_prediction(2.0),
                make_prediction(1.13),
            ]
        },
        1: {"predictions": [make_prediction(1.13)]},
    }
    quarantined = spark.read.parquet(str(output_dir / "quarantine")).collect()
    assert sorted(quarantined) == [
        (2, "unknown_division", bodies[2]),
        (3, "not_json", "{"),
    ]


def test_rejects_model_too_large_to_broadcast(spark, tiny_model, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_MODEL_BYTES", 6 * scoring.NODE_BYTES)
    with pytest.raises(ValueError, match="too many to broadcast"):
        Scorer(load_model(spark, tiny_model))


def reference_forest_scores(nodes: dict, side: str, features: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(features))

    def traverse(tree_no: int, node_no: int, row_indices: np.ndarray) -> None:
        node = nodes[side, tree_no, node_no]
        if node["left_child"] < 0:
            scores[row_indices] += node["prediction"] / 18
            return
        rule = node["split_rule"]
        values = features[row_indices, rule["feature_index"]]
        left_values = rule["left_values"]
        left_mask = (
            values <= left_values[0]
            if rule["num_categories"] == -1
            else np.isin(values, left_values)
        )
        traverse(tree_no, node["left_child"], row_indices[left_mask])
        traverse(tree_no, node["right_child"], row_indices[~left_mask])

    for tree_no in range(18):
        traverse(tree_no, 0, np.arange(len(features)))
    return scores


def test_permutation_importance_approximates_mean_over_all_replacement_values(spark):
    input_dir = data_dir("sf0.01")
    nodes = {
        (row["side"], row["tree_no"], row["node_no"]): row
        for row in read_rows(input_dir, "stored_trees")
    }
    scorable_sql = f"WITH {sql_parts.USABLE_CTE}, {sql_parts.STORED_LABELS_CTE} FROM usable JOIN divisions ON label = division"
    matches_pdf = run_sql(input_dir, scorable_sql).to_pandas()
    features = matches_pdf[["label_index", *NUMERIC_FEATURES]].to_numpy(dtype=float)
    importances = {
        row[:2]: row for row in permutation_importance(spark, input_dir).collect()
    }
    assert len(importances) == 38
    for side in SIDES:

        def compute_mse(rows: np.ndarray) -> float:
            return np.mean(
                (
                    reference_forest_scores(nodes, side, rows)
                    - matches_pdf[GOAL_COLUMNS[side]]
                )
                ** 2
            )

        assert importances[side, 0].match_count == len(matches_pdf)
        assert importances[side, 0].base_mse == pytest.approx(compute_mse(features))
        for index in (0, 11):
            value_counts = Counter(features[:, index])
            mse_per_value = [
                compute_mse(np.where(np.arange(19) == index, value, features))
                for value in value_counts
            ]
            mean_mse = np.average(mse_per_value, weights=list(value_counts.values()))
            assert importances[side, index].shuffled_mse == pytest.approx(
                mean_mse, rel=1 / math.sqrt(len(matches_pdf))
            )


def test_join_by_home_team_is_unchanged_by_tiling(spark, odd_dir):
    joined_df = join_scores_by_home_team(
        read_table(spark, odd_dir, "goal_estimates"), rows_per_tile=1
    )
    assert_matches_sql(joined_df, odd_dir, SCORES_BY_HOME_TEAM_SQL)
