"""Tests for team history features, checked against a sequential reference implementation."""

import random
from collections import defaultdict
from datetime import datetime
from fractions import Fraction

import pytest

from goalcast.columns import GOAL_COLUMNS, OPPONENT, SIDES, home_away_columns
from goalcast.operators.features import build_match_features, compute_match_history
from goalcast.operators.history import MEASURES
from goalcast.operators.ordering import GROUP_LIMIT_SETTING
from goalcast.plans.results import upsert_results
from tests.odd_rows import result, update
from tests.support import assert_same_rows, create_df


def reference_season_history(rows: list[dict], window_size: int = 3) -> list[dict]:
    """Compute history measures sequentially for one league's valid matches and fixtures."""

    def sort_key(row: dict) -> tuple:
        date_str = row["match_date"]
        match_date = datetime.strptime(
            date_str, "%d/%m/%y" if len(date_str) == 8 else "%d/%m/%Y"
        )
        return match_date, row["fthg"] is not None, row["match_id"]

    def compute_ratio(total: int, count: int) -> float | None:
        return float(round(Fraction(total, count), 2)) if count else None

    histories = defaultdict(lambda: {"scored": [], "conceded": []})
    feature_rows = []
    for row in sorted(rows, key=sort_key):
        measures = {"match_id": row["match_id"]}
        for side in SIDES:
            for scope, venue in (("overall", None), ("venue", side)):
                history = histories[row[f"{side}_team"], venue]
                recent_scores = list(
                    zip(
                        history["scored"][-window_size:],
                        history["conceded"][-window_size:],
                    )
                )
                measures[f"{side}_prior_{scope}"] = len(history["scored"])
                points = sum(
                    3 * (scored > conceded) + (scored == conceded)
                    for scored, conceded in recent_scores
                )
                measures[f"{side}_form_{scope}"] = compute_ratio(
                    points, 3 * len(recent_scores)
                )
                for name, goals in history.items():
                    measures[f"{side}_{name}_{scope}"] = compute_ratio(
                        sum(goals), len(goals)
                    )
                    measures[f"{side}_{name}_{scope}_l3"] = compute_ratio(
                        sum(goals[-window_size:]), len(recent_scores)
                    )
                if row["fthg"] is not None:
                    history["scored"].append(row[GOAL_COLUMNS[side]])
                    history["conceded"].append(row[GOAL_COLUMNS[OPPONENT[side]]])
        feature_rows.append(measures)
    return feature_rows


def make_skewed_season(num_matches: int) -> list[dict]:
    """Generate a season in which one placeholder team plays most matches, mainly on one day and rarely away."""
    rng, rows = random.Random(5), []
    for match_id in rng.sample(range(-(10**15), 10**15), num_matches):
        home, away = rng.sample("ABCDEFGH", 2)
        home, away = rng.choices(
            [("TBC", away), (home, "TBC"), (home, away)], [900, 1, 100]
        )[0]
        goals = (
            rng.choices([0, 1, 2, 3, 2**31 - 1], [30, 30, 20, 10, 0.02], k=2)
            if rng.random() < 0.9
            else []
        )
        rows.append(
            result(
                match_id,
                50 if rng.random() < 0.6 else rng.randrange(100),
                home,
                away,
                *goals,
            )
        )
    return rows


def test_single_team_history_matches_hand_computed_values(spark):
    scores = [(2, 0), (1, 1), (0, 1), (3, 2), (1, 1), (0, 2), (2, 1), (0, 3), (1, 0)]
    rows = [
        (
            result(n, n, f"Rival {n}", "Alpha", *score[::-1])
            if n % 2
            else result(n, n, "Alpha", f"Rival {n}", *score)
        )
        for n, score in enumerate(scores)
    ]
    features_by_id = {
        row.match_id: row
        for row in build_match_features(
            create_df(spark, "match_results", rows)
        ).collect()
    }

    def get_measures(match_id: int, *measures: str) -> list:
        return [
            features_by_id[match_id][f"{SIDES[match_id % 2]}_{measure}"]
            for measure in measures
        ]

    assert get_measures(
        0, "form_overall", "scored_overall", "scored_venue_l3", "prior_overall"
    ) == [None, None, None, 0]
    assert get_measures(
        2, "form_overall", "form_venue", "scored_overall", "conceded_overall"
    ) == [0.67, 1.0, 1.5, 0.5]
    assert get_measures(
        8, "scored_overall", "conceded_overall", "scored_venue", "conceded_venue"
    ) == [1.12, 1.38, 1.25, 0.75]
    assert get_measures(
        8, "form_overall", "form_venue", "scored_overall_l3", "conceded_venue_l3"
    ) == [0.33, 0.44, 0.67, 1.0]


@pytest.mark.parametrize("group_limit", [10**6, 100], ids=["whole_teams", "slices"])
def test_skewed_team_history_matches_reference_with_and_without_slicing(
    spark, configure, group_limit
):
    configure(
        {
            GROUP_LIMIT_SETTING: group_limit,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    configure({"spark.sql.shuffle.partitions": 24})
    rows = make_skewed_season(6000)
    results = [row for row in rows if row["fthg"] is not None]
    fixtures = [row for row in rows if row["fthg"] is None]
    features_df = build_match_features(
        create_df(spark, "match_results", results + results[:1] * 2000 + results[::7]),
        create_df(spark, "upcoming_fixtures", fixtures * 2),
    )
    assert_same_rows(
        features_df.select("match_id", *home_away_columns(*MEASURES)),
        reference_season_history(rows),
    )


@pytest.mark.parametrize("group_limit", [10**6, 1], ids=["whole_teams", "slices"])
def test_longer_form_window_spans_small_range_slices(spark, configure, group_limit):
    configure(
        {
            GROUP_LIMIT_SETTING: group_limit,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    configure({"spark.sql.shuffle.partitions": 40})
    rows = [row for row in make_skewed_season(45) if row["fthg"] is not None]
    assert_same_rows(
        compute_match_history(
            create_df(spark, "match_results", rows), *MEASURES, recent=5
        ),
        reference_season_history(rows, 5),
    )
