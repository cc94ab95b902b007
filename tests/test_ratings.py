"""Tests for team ratings, checked against a dense reference solver."""

import random
from collections import defaultdict

import numpy as np
import pytest

from goalcast.operators.ordering import GROUP_LIMIT_SETTING
from goalcast.operators.ratings import team_ratings
from goalcast.operators.results import filter_played_matches
from goalcast.queries.results import team_strength_ratings
from goalcast.sources.tables import read_table
from tests.odd_rows import result, make_round_robin_matches
from tests.support import create_df


def reference_ratings(matches: list) -> dict[str, tuple]:
    """Return each team's match count and attack and defence ratings, solving the full system by Newton's method."""
    teams = sorted(
        {team for match in matches for team in (match.home_team, match.away_team)}
    )
    n_teams = len(teams)
    base_rates = np.mean([(match.fthg, match.ftag) for match in matches], axis=0)
    goals = np.full(2 * n_teams, 5.0)
    weights = np.zeros((2 * n_teams, 2 * n_teams))
    counts = np.zeros(n_teams, dtype=int)
    for match in matches:
        home = teams.index(match.home_team)
        away = teams.index(match.away_team)
        counts[[home, away]] += 1
        for attack, defence, base_rate, scored in zip(
            (home, away), (away, home), base_rates, (match.fthg, match.ftag)
        ):
            defence += n_teams
            goals[[attack, defence]] += scored
            weights[[attack, defence], [defence, attack]] += base_rate
    ratings = np.ones(2 * n_teams)
    for _ in range(100):
        expected = ratings * (5 + weights @ ratings)
        step = np.linalg.solve(
            np.diag(expected) + weights * np.outer(ratings, ratings), goals - expected
        )
        ratings *= np.exp(step / max(1, np.abs(step).max()))
    np.testing.assert_allclose(ratings, goals / (5 + weights @ ratings), rtol=1e-12)
    return {
        team: (counts[n], ratings[n], ratings[n_teams + n])
        for n, team in enumerate(teams)
    }


def assert_ratings_match_reference(ratings_df, results_df) -> None:
    leagues = defaultdict(list)
    for match in filter_played_matches(results_df).distinct().collect():
        leagues[match.division, match.season].append(match)
    expected = {
        (*league, team): values
        for league, matches in leagues.items()
        for team, values in reference_ratings(matches).items()
    }
    rows = ratings_df.collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for row in rows:
        assert row.match_count == expected[row[:3]][0]
        assert (row.attack, row.defence) == pytest.approx(
            expected[row[:3]][1:], rel=0.002
        )


def test_ratings_match_reference_on_edge_cases(spark, odd_dir):
    assert_ratings_match_reference(
        team_strength_ratings(spark, odd_dir),
        read_table(spark, odd_dir, "match_results"),
    )


def test_ratings_converge_when_skewed_toward_one_team_pair(spark):
    rng = random.Random(2)
    rows = [
        result(n, 1, *rng.sample("ABCDEF", 2), rng.randrange(5), rng.randrange(3))
        for n in range(60)
    ]
    rows += [result(100 + n, 2, "A", "B", 4, 0) for n in range(10_000)]
    rows += [result(-1, 1, "Y", "Z", 0, 0, division="goalless")]
    results_df = create_df(spark, "match_results", rows)
    assert_ratings_match_reference(team_ratings(results_df), results_df)


def test_ratings_converge_with_extreme_goal_counts(spark):
    rng = random.Random(3)
    goals = [0, 1, 2, 3] * 15 + [999, 2**31 - 1]
    rows = [
        result(n, 1, *rng.sample("ABCDEFGH", 2), *rng.choices(goals, k=2), season=n % 5)
        for n in range(400)
    ]
    results_df = create_df(spark, "match_results", rows)
    assert_ratings_match_reference(team_ratings(results_df), results_df)


def test_oversized_groups_are_solved_across_blocks(spark, configure):
    configure({GROUP_LIMIT_SETTING: 5})
    rng = random.Random(4)
    groups = ["ABCDEF"] * 40 + ["GHIJ"] * 20
    rows = [
        result(n, 1, *rng.sample(group, 2), rng.randrange(len(group)), rng.randrange(3))
        for n, group in enumerate(groups)
    ]
    results_df = create_df(
        spark,
        "match_results",
        [*rows, *rows[:5], result(99, 1, "A", "B", 3, 1, division="small")],
    )
    assert_ratings_match_reference(team_ratings(results_df), results_df)


def test_ratings_shuffle_few_bytes_per_match(spark, shuffled):
    rows = make_round_robin_matches(10)
    results_df = create_df(spark, "match_results", rows)
    assert_ratings_match_reference(team_ratings(results_df), results_df)
    assert sum(shuffled) / len(rows) < 800
