"""Column names and types shared by league files, requests, feature tables and models."""

from typing import NamedTuple

SIDES = ("home", "away")
OPPONENT = {"home": "away", "away": "home"}
GOAL_COLUMNS = {"home": "fthg", "away": "ftag"}
TEAM_COLUMNS = ("home_team", "away_team")
MARKET_ODDS = {"home": "home_win_odds", "draw": "draw_odds", "away": "away_win_odds"}
ODDS_COLUMNS = tuple(MARKET_ODDS.values())

LEAGUE_KEYS = ("division", "season")
TEAM_SEASON_KEYS = (*LEAGUE_KEYS, "team")
MATCH_COLUMNS = (
    "match_id",
    "season",
    "division",
    "match_date",
    *TEAM_COLUMNS,
    "fthg",
    "ftag",
)


class FileColumn(NamedTuple):
    """A league file column: its table column name, file header name and SQL type."""

    name: str
    header: str
    type: str


# The 29 columns of the league file format, in file order. JSON requests use the same feature names.
FILE_COLUMNS = (
    FileColumn("division", "Div", "string"),
    FileColumn("match_date", "Date", "string"),
    FileColumn("home_team", "HomeTeam", "string"),
    FileColumn("away_team", "AwayTeam", "string"),
    FileColumn("fthg", "FTHG", "int"),
    FileColumn("ftag", "FTAG", "int"),
    FileColumn("ftr", "FTR", "string"),
    FileColumn("home_form_overall", "HomeTeamOverallFormL3", "double"),
    FileColumn("away_form_overall", "AwayTeamOverallFormL3", "double"),
    FileColumn("home_form_venue", "HomeTeamHomeFormL3", "double"),
    FileColumn("away_form_venue", "AwayTeamAwayFormL3", "double"),
    FileColumn("home_promoted", "HomeTeamPromoted", "int"),
    FileColumn("away_promoted", "AwayTeamPromoted", "int"),
    FileColumn("home_scored_overall", "HomeTeamAvgGoalsScoredOverall", "double"),
    FileColumn("home_conceded_overall", "HomeTeamAvgGoalsConcededOverall", "double"),
    FileColumn("away_scored_overall", "AwayTeamAvgGoalsScoredOverall", "double"),
    FileColumn("away_conceded_overall", "AwayTeamAvgGoalsConcededOverall", "double"),
    FileColumn("home_scored_venue", "HomeTeamAvgGoalsScoredHome", "double"),
    FileColumn("home_conceded_venue", "HomeTeamAvgGoalsConcededHome", "double"),
    FileColumn("away_scored_venue", "AwayTeamAvgGoalsScoredAway", "double"),
    FileColumn("away_conceded_venue", "AwayTeamAvgGoalsConcededAway", "double"),
    FileColumn("home_scored_overall_l3", "HomeTeamAvgGoalsScoredOverallL3", "double"),
    FileColumn(
        "home_conceded_overall_l3", "HomeTeamAvgGoalsConcededOverallL3", "double"
    ),
    FileColumn("away_scored_overall_l3", "AwayTeamAvgGoalsScoredOverallL3", "double"),
    FileColumn(
        "away_conceded_overall_l3", "AwayTeamAvgGoalsConcededOverallL3", "double"
    ),
    FileColumn("home_scored_venue_l3", "HomeTeamAvgGoalsScoredHomeL3", "double"),
    FileColumn("home_conceded_venue_l3", "HomeTeamAvgGoalsConcededHomeL3", "double"),
    FileColumn("away_scored_venue_l3", "AwayTeamAvgGoalsScoredAwayL3", "double"),
    FileColumn("away_conceded_venue_l3", "AwayTeamAvgGoalsConcededAwayL3", "double"),
)

HEADERS = {column.name: column.header for column in FILE_COLUMNS}
TYPES = {column.name: column.type for column in FILE_COLUMNS}

FORM_COLUMNS = tuple(name for name in HEADERS if "_form_" in name)
PROMOTION_FLAGS = ("home_promoted", "away_promoted")
GOAL_AVERAGES = tuple(
    name for name in HEADERS if "_scored_" in name or "_conceded_" in name
)
NUMERIC_FEATURES = (*PROMOTION_FLAGS, *GOAL_AVERAGES)
FEATURES = (*FORM_COLUMNS, *NUMERIC_FEATURES)

# Input features of the goal forest models, in feature index order.
MODEL_FEATURES = ("division", *NUMERIC_FEATURES)


def home_away_columns(*metrics: str) -> list[str]:
    """Return the home, then the away column names for per-team metrics such as `scored_overall`."""
    return [f"{side}_{metric}" for side in SIDES for metric in metrics]
