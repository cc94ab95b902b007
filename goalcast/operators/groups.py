"""Competition groups: the teams in a division and season that are connected by a chain of matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalcast.columns import LEAGUE_KEYS, TEAM_SEASON_KEYS
from goalcast.operators.components import connected_components
from goalcast.operators.results import explode_by_team, filter_played_matches
from goalcast.sources.scratch import materialize


def filter_named_teams(matches: DataFrame) -> DataFrame:
    """Drop matches with an empty team name, which can represent many teams and would merge unrelated groups."""
    return matches.filter((F.col("home_team") != "") & (F.col("away_team") != ""))


def find_team_groups(matches: DataFrame) -> DataFrame:
    """Assign each team in the materialized matches a `group_id`, the smallest `match_id` in its group.

    A team's node is its smallest `match_id` and each match is an edge, so a group is a connected component.
    """
    team_nodes = materialize(
        explode_by_team(matches)
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(F.min("match_id").alias("node"))
    )
    endpoints = with_team_values(
        with_team_values(matches, team_nodes, "home"), team_nodes, "away"
    )
    edges = (
        endpoints.selectExpr("home_node AS node", "away_node AS other")
        .filter("node != other")
        .distinct()
    )
    team_components = team_nodes.join(
        connected_components(materialize(edges)), "node", "left"
    )
    return materialize(
        team_components.select(
            *TEAM_SEASON_KEYS, F.coalesce("other", "node").alias("group_id")
        )
    )


def with_team_values(matches: DataFrame, teams: DataFrame, side: str) -> DataFrame:
    """Inner join matches to `teams` on league and the given side's team, adding its columns as `<side>_<name>`."""
    renamed = teams.select(
        *LEAGUE_KEYS,
        *[
            F.col(name).alias(f"{side}_{name}")
            for name in teams.drop(*LEAGUE_KEYS).columns
        ],
    )
    return matches.join(renamed, [*LEAGUE_KEYS, f"{side}_team"])


def find_competition_groups(results: DataFrame) -> DataFrame:
    """Return each played match between named teams with its group's `group_id`, `team_count` and `match_count`."""
    matches = materialize(
        filter_named_teams(filter_played_matches(results)).drop("match_date").distinct()
    )
    team_groups = find_team_groups(matches)
    match_groups = with_team_values(matches, team_groups, "home")
    match_groups = materialize(
        match_groups.select(
            "match_id", *LEAGUE_KEYS, F.col("home_group_id").alias("group_id")
        )
    )
    team_counts = team_groups.groupBy("group_id").agg(F.count("*").alias("team_count"))
    group_sizes = team_counts.join(
        match_groups.groupBy("group_id").agg(F.count("*").alias("match_count")),
        "group_id",
    )
    return match_groups.join(materialize(group_sizes), "group_id").select(
        *match_groups.columns, "team_count", "match_count"
    )
