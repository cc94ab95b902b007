"""Column expressions for match validation, results and league points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from goalcast.functions.numbers import as_column

WIN_POINTS = 3
DRAW_POINTS = 1

# Single-letter result code for each outcome.
RESULT_CODES = {"home": "H", "draw": "D", "away": "A"}


def has_score() -> Column:
    """Return true if both goal counts are non-null and non-negative."""
    return (F.col("fthg") >= 0) & (F.col("ftag") >= 0)


def has_two_teams() -> Column:
    """Return true if both team names are non-null and distinct."""
    return F.col("home_team") != F.col("away_team")


def match_result(home_goals: Column | str, away_goals: Column | str) -> Column:
    """Return the result code `H`, `D` or `A`, or null if either goal count is null."""
    home = as_column(home_goals)
    away = as_column(away_goals)
    return F.when(home > away, "H").when(home == away, "D").when(home < away, "A")


def points(scored: Column, conceded: Column) -> Column:
    """Return the league points for one match, or 0 if the score is missing."""
    return (
        F.when(scored > conceded, WIN_POINTS)
        .when(scored == conceded, DRAW_POINTS)
        .otherwise(0)
    )
