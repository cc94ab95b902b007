"""Season-to-date statistics for each team before each of its matches.

A team's *history* is its earlier played matches in the same division and season, ordered by date and
then by `match_id`. A fixture, which has no score, uses only strictly earlier dates and is never part
of a history itself. No value depends on the score of its own row.

All measures are derived from a small *state* per row: the team's running totals at home and away, and its
latest scores at home, away and at any venue.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalcast.functions.football import WIN_POINTS, points
from goalcast.functions.numbers import rounded_ratio
from goalcast.operators.ordering import (
    SLICE_COLUMN,
    group_limit,
    detect_skewed_groups,
    with_range_slices,
)
from goalcast.sources.scratch import checkpoint_rows
from goalcast.sources.tables import union_all

RECENT_MATCHES = 3

SCOPES = ("overall", "venue")
MEASURES = (
    *(
        f"{measure}_{scope}"
        for measure in ("prior", "form", "scored", "conceded")
        for scope in SCOPES
    ),
    *(
        f"{measure}_{scope}_l3"
        for measure in ("scored", "conceded")
        for scope in SCOPES
    ),
)

# `team` comes first because Spark's sort resolves most comparisons using a prefix of the first key.
_TEAM_KEYS = ("team", "division", "season")
# `_matches` is 1 for a played match and 0 for a fixture, so fixtures sort before results on the same date.
_ORDER_COLUMNS = ("match_date", "_matches", "match_id")
_SUM_COLUMNS = {"matches": "_matches", "scored": "scored", "conceded": "conceded"}
_VENUE_CONDITIONS = {"home": "at_home", "away": "NOT at_home"}


def detect_skewed_teams(
    team_rows: DataFrame, weight: Column | int = 1
) -> Column | None:
    """Detect team-seasons too large for one task, from any cheap-to-scan table containing their rows or counts."""
    return detect_skewed_groups(
        team_rows, _TEAM_KEYS, group_limit(team_rows.sparkSession), weight
    )


def with_history(
    team_rows: DataFrame, is_skewed: Column | None, recent: int = RECENT_MATCHES
) -> DataFrame:
    """Deduplicate `team_rows`, as returned by `explode_by_team`, and add the `MEASURES` columns.

    `prior` is the number of matches in the history, `scored` and `conceded` are its mean goals, and `form` is
    the share of points won. `overall` covers the full history and `venue` the matches at the row's own venue.
    Form and the `_l3` means cover only the last `recent` matches. Means are null without a history.

    This takes one shuffle and one sort. A team-season that is too large for one task, e.g. under a placeholder
    team name, is first split into range slices. `is_skewed`, from `detect_skewed_teams`, identifies those.
    """
    # Pack both goal counts into one bigint, which a window copies much faster than a struct.
    derived_exprs = [
        "int(scored IS NOT NULL) AS _matches",
        "shiftleft(bigint(scored), 32) + conceded AS _score",
    ]
    if is_skewed is None:
        states = _with_prior_state(
            team_rows.repartition(*_TEAM_KEYS).selectExpr("*", *derived_exprs),
            _TEAM_KEYS,
            recent,
        )
    else:
        df = team_rows.selectExpr("*", *derived_exprs)
        sliced = with_range_slices(
            df.filter(is_skewed).distinct(), _TEAM_KEYS, _ORDER_COLUMNS
        )
        summaries = _summarise_prior_slices(sliced, recent).withColumn(
            "_is_recap", F.lit(True)
        )
        combined = union_all([df.filter(~is_skewed), sliced, summaries])
        states = _with_prior_state(
            combined, (*_TEAM_KEYS, SLICE_COLUMN), recent
        ).filter("_is_recap IS NULL")
    return states.select(
        *team_rows.columns,
        *_build_measure_columns("overall", recent),
        *_build_measure_columns("venue", recent),
    )


def _with_prior_state(
    df: DataFrame, partition_keys: tuple[str, ...], recent: int
) -> DataFrame:
    """Deduplicate rows and add the state preceding each one. Rows without a score don't affect later states."""
    history_window = Window.partitionBy(*partition_keys).orderBy(*_ORDER_COLUMNS)
    preceding_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = {
        f"_{venue}_{name}": F.zeroifnull(
            _sum_where(condition, column).over(preceding_window)
        )
        for venue, condition in _VENUE_CONDITIONS.items()
        for name, column in _SUM_COLUMNS.items()
    }
    lagged_scores = {
        f"_{venue}_back_{offset}": F.expr(
            f"lag(if({condition}, _score, NULL), {offset}) IGNORE NULLS"
        ).over(history_window)
        for venue, condition in {**_VENUE_CONDITIONS, "any": "true"}.items()
        for offset in range(1, recent + 1)
    }
    # Duplicates are adjacent in window order, so dropping them needs no extra shuffle.
    same_id, same_status = (
        F.lag(name).over(history_window) == F.col(name)
        for name in ("match_id", "_matches")
    )
    return (
        df.withColumn("_is_copy", same_id & same_status)
        .filter("_is_copy IS NOT TRUE")
        .withColumns(running_totals | lagged_scores)
    )


def _summarise_prior_slices(sliced: DataFrame, recent: int) -> DataFrame:
    """Build rows summarising all of a team's earlier slices, for each slice and venue.

    One row holds the totals but no score or date, and the others hold the latest scores but no totals.
    They all sort before the slice's own rows, which then get the same state as in an unsliced window.
    """
    partition_keys = [*_TEAM_KEYS, SLICE_COLUMN, "at_home"]
    recency_window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("match_date"), F.desc("match_id")
    )
    latest_matches = (
        sliced.filter("_matches = 1")
        .withColumn("_age", F.row_number().over(recency_window))
        .filter(F.col("_age") <= recent)
        .select(
            *partition_keys, F.struct("match_date", "match_id", "_score").alias("_game")
        )
    )
    # A slice needs a summary for each venue, even if it has no matches at that venue.
    venue_aggs = [
        F.struct(
            F.lit(venue == "home").alias("at_home"),
            *[
                _sum_where(condition, name).alias(name)
                for name in _SUM_COLUMNS.values()
            ],
        )
        for venue, condition in _VENUE_CONDITIONS.items()
    ]
    totals = sliced.groupBy(*_TEAM_KEYS, SLICE_COLUMN).agg(
        F.inline(F.array(*venue_aggs))
    )

    summary_window = Window.partitionBy(*_TEAM_KEYS, "at_home").orderBy(
        SLICE_COLUMN, "_game"
    )
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    lagged_matches = [
        F.expr(f"lag(_game, {offset}) IGNORE NULLS").over(summary_window)
        for offset in range(1, recent + 1)
    ]
    prior_state = {
        name: F.sum(name).over(preceding_window) for name in _SUM_COLUMNS.values()
    } | {"_games": F.array(*lagged_matches)}
    summaries = checkpoint_rows(
        union_all([totals, latest_matches])
        .withColumns(prior_state)
        .filter("_game IS NULL")
    )
    return union_all(
        [
            summaries.select(*partition_keys, *_SUM_COLUMNS.values()),
            summaries.select(*partition_keys, F.inline("_games")),
        ]
    )


def _sum_where(condition: str, column: str) -> Column:
    return F.expr(f"sum(if({condition}, {column}, NULL))")


def _build_measure_columns(scope: str, recent: int) -> list[Column]:
    def get_state_column(name: str, overall_expr: str) -> Column:
        return F.expr(
            overall_expr
            if scope == "overall"
            else f"if(at_home, _home_{name}, _away_{name})"
        )

    totals = {
        name: get_state_column(name, f"_home_{name} + _away_{name}")
        for name in _SUM_COLUMNS
    }
    packed_scores = [
        get_state_column(f"back_{offset}", f"_any_back_{offset}")
        for offset in range(1, recent + 1)
    ]
    recent_goals = {
        "scored": [F.shiftright(score, 32) for score in packed_scores],
        "conceded": [score.bitwiseAND(2**32 - 1) for score in packed_scores],
    }
    recent_match_count = sum(score.isNotNull().cast("int") for score in packed_scores)
    points_won = sum(map(points, recent_goals["scored"], recent_goals["conceded"]))
    measures = [
        totals["matches"].alias(f"prior_{scope}"),
        rounded_ratio(points_won, WIN_POINTS * recent_match_count).alias(
            f"form_{scope}"
        ),
    ]
    for name, goals in recent_goals.items():
        measures.append(
            rounded_ratio(totals[name], totals["matches"]).alias(f"{name}_{scope}")
        )
        measures.append(
            rounded_ratio(sum(map(F.zeroifnull, goals)), recent_match_count).alias(
                f"{name}_{scope}_l3"
            )
        )
    return measures
