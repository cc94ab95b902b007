"""Current league standings and model-based end-of-season projections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalcast.columns import LEAGUE_KEYS, TEAM_SEASON_KEYS
from goalcast.functions.football import DRAW_POINTS, WIN_POINTS, points
from goalcast.functions.poisson import MAX_EXPECTED_GOALS, result_probabilities
from goalcast.functions.reuse import with_pushdown_barrier
from goalcast.operators.ordering import with_row_number
from goalcast.operators.results import explode_by_team, filter_played_matches
from goalcast.sources.tables import union_all


def league_table(results: DataFrame) -> DataFrame:
    """Return each team's season record, with its `place` ranked by points, goal difference, goals scored and name."""
    scored = F.col("scored")
    conceded = F.col("conceded")
    team_records = (
        explode_by_team(filter_played_matches(results).distinct())
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            F.count("*").alias("played"),
            F.count_if(scored > conceded).alias("won"),
            F.count_if(scored == conceded).alias("drawn"),
            F.count_if(scored < conceded).alias("lost"),
            F.sum(scored).alias("goals_for"),
            F.sum(conceded).alias("goals_against"),
            F.sum(points(scored, conceded)).alias("points"),
        )
    )
    sort_order = [
        F.desc("points"),
        F.desc(F.col("goals_for") - F.col("goals_against")),
        F.desc("goals_for"),
        "team",
    ]
    return with_row_number(team_records, LEAGUE_KEYS, sort_order, "place", start=1)


def projected_points(results: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the current and projected final points of each team with fixtures left.

    `forecasts` has one row per fixture with the expected goals `home_score` and `away_score`. A fixture
    without them is counted in `fixtures_left` but not in `fixtures_forecast`, and adds no points.
    """
    home_score = F.col("home_score")
    away_score = F.col("away_score")
    is_in_range = home_score.between(0, MAX_EXPECTED_GOALS) & away_score.between(
        0, MAX_EXPECTED_GOALS
    )
    probabilities = with_pushdown_barrier(
        F.when(is_in_range, result_probabilities(home_score, away_score))
    )
    remaining_fixtures = explode_by_team(forecasts.withColumn("chances", probabilities))
    win_probability = F.when(F.col("at_home"), F.col("chances.home_chance")).otherwise(
        F.col("chances.away_chance")
    )
    expected_points = WIN_POINTS * win_probability + DRAW_POINTS * F.col(
        "chances.draw_chance"
    )
    current_points = F.sum(points(F.col("scored"), F.col("conceded")))
    return (
        union_all(
            [
                explode_by_team(filter_played_matches(results).distinct()),
                remaining_fixtures,
            ]
        )
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            F.count("scored").alias("played"),
            current_points.alias("points"),
            F.count_if(F.col("scored").isNull()).alias("fixtures_left"),
            F.count(expected_points).alias("fixtures_forecast"),
            (current_points + F.zeroifnull(F.sum(expected_points))).alias(
                "projected_points"
            ),
        )
        .filter(F.col("fixtures_left") > 0)
    )
