"""Monte Carlo simulation of the rest of a season, based on each fixture's expected goals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalcast.columns import SIDES, TEAM_SEASON_KEYS
from goalcast.functions.football import DRAW_POINTS, WIN_POINTS, points
from goalcast.functions.poisson import result_probabilities
from goalcast.functions.reuse import with_pushdown_barrier
from goalcast.functions.splits import DEFAULT_SEED, draw
from goalcast.operators.groups import (
    filter_named_teams,
    find_team_groups,
    with_team_values,
)
from goalcast.operators.ordering import group_limit
from goalcast.operators.results import explode_by_team, filter_played_matches
from goalcast.sources.scratch import materialize
from goalcast.sources.tables import union_all

DEFAULT_TRIALS = 1_000
TOP_PLACES = 3

# Each team or fixture counts as one random draw per trial. At this size a task's tables fit in memory.
_DRAWS_PER_TASK = 2_000_000


def simulate_season(
    results: DataFrame,
    forecasts: DataFrame,
    trials: int = DEFAULT_TRIALS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each team's title and top-three probabilities within its competition group for the latest season.

    `forecasts` holds fixtures with the Poisson goal means `home_team_score` and `away_team_score`. Only unplayed
    fixtures within one group are simulated. Ties on points are broken at random. Each random value is a hash of the
    seed, the trial and the match or team, so runs are deterministic and a group or team may span any number of tasks.
    """
    matches = filter_named_teams(filter_played_matches(results))
    latest_season = matches.agg(F.max("season")).first()[0]
    matches = materialize(matches.filter(F.col("season") == latest_season).distinct())
    # Hash each team's first appearance to get a compact, deterministic surrogate key.
    team_points = (
        explode_by_team(matches)
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            F.sum(points(F.col("scored"), F.col("conceded"))).alias("points"),
            F.xxhash64(F.min(F.struct("match_id", "at_home"))).alias("key"),
        )
    )
    teams = materialize(
        find_team_groups(matches).join(team_points, list(TEAM_SEASON_KEYS))
    )
    fixtures = materialize(
        _get_remaining_fixtures(forecasts.join(matches, "match_id", "left_anti"), teams)
    )

    fixture_counts = fixtures.groupBy("group_id", "key").agg(
        F.count("*").alias("fixtures_left")
    )
    probabilities = (
        _simulate_standings(teams, fixtures, trials, seed)
        .groupBy("group_id", "key")
        .agg(
            (F.count_if(F.col("place") == 1) / trials).alias("title_chance"),
            (F.count("*") / trials).alias("top_three_chance"),
        )
    )
    summary_df = (
        teams.join(fixture_counts, ["group_id", "key"], "left")
        .join(probabilities, ["group_id", "key"], "left")
        .fillna(0)
    )
    return summary_df.select(
        "division",
        "team",
        "group_id",
        "points",
        "fixtures_left",
        *probabilities.columns[2:],
    )


def _get_remaining_fixtures(forecasts: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per fixture and team, with cumulative probabilities `home_end` (home win) and `draw_end` (tie)."""
    for side in SIDES:
        forecasts = with_team_values(forecasts, teams.drop("points"), side)
    probabilities = result_probabilities(
        F.col("home_team_score"), F.col("away_team_score")
    )
    side_structs = [
        F.struct(
            F.col(f"{side}_key").alias("key"), F.lit(side == "home").alias("at_home")
        )
        for side in SIDES
    ]
    return (
        forecasts.filter("home_group_id = away_group_id")
        .withColumn("chances", with_pushdown_barrier(probabilities))
        .select(
            F.col("home_group_id").alias("group_id"),
            "match_id",
            F.col("chances.home_chance").alias("home_end"),
            F.expr("chances.home_chance + chances.draw_chance").alias("draw_end"),
            F.inline(F.array(*side_structs)),
        )
    )


def _simulate_standings(
    teams: DataFrame, fixtures: DataFrame, trials: int, seed: int
) -> DataFrame:
    """Return the top-ranked teams of each group in each trial.

    Rows are partitioned by group and *batch* of trials. Each batch is simulated and ranked within one task, so
    per-trial rows are not shuffled. Only groups too large for a task are partitioned by team and aggregated across tasks.
    """
    spark = teams.sparkSession
    entries = union_all([fixtures, teams.select("group_id", "key", "points")])
    group_sizes = materialize(
        entries.groupBy("group_id").agg(F.count("*").alias("size"))
    )
    total_rows, max_group_size = group_sizes.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
    ).first()
    entries = entries.join(group_sizes, "group_id")
    row_limit = group_limit(spark)
    task_count = max(
        spark.sparkContext.defaultParallelism, total_rows * trials // _DRAWS_PER_TASK
    )
    batch_count = F.least(
        F.ceil(F.col("size") * trials / _DRAWS_PER_TASK), F.lit(trials)
    ).cast("int")
    batched_df = (
        entries.filter(F.col("size") <= row_limit)
        .withColumn("batch", F.explode(F.sequence(F.lit(1), batch_count)))
        .repartition(task_count, "group_id", "batch")
        .withColumn("trial", F.explode(F.sequence("batch", F.lit(trials), batch_count)))
    )
    rankings = [_rank_trial_teams(batched_df, ["trial", "group_id", "batch"], seed)]
    if max_group_size > row_limit:
        partition_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
        oversized_df = entries.filter(F.col("size") > row_limit).repartitionByRange(
            partition_count, "group_id", "key", "match_id"
        )
        oversized_df = oversized_df.withColumn(
            "trial", F.explode(F.sequence(F.lit(1), F.lit(trials)))
        )
        rankings.append(_rank_trial_teams(oversized_df, ["trial", "group_id"], seed))
    return union_all(rankings)


def _rank_trial_teams(
    trials_df: DataFrame, partition_keys: list[str], seed: int
) -> DataFrame:
    """Simulate each team's fixtures in each `trial`, and return the top-ranked teams per `partition_keys`."""
    random_value = draw(seed, "result", F.struct("match_id", "trial"))
    is_win = F.when(F.col("at_home"), random_value < F.col("home_end")).otherwise(
        random_value >= F.col("draw_end")
    )
    is_tie = (random_value >= F.col("home_end")) & (random_value < F.col("draw_end"))
    points_earned = F.coalesce(
        "points", F.when(is_win, WIN_POINTS).when(is_tie, DRAW_POINTS)
    )
    tiebreaker = draw(seed, "lot", F.struct("key", "trial"))
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("total"), tiebreaker
    )
    return (
        trials_df.groupBy(*partition_keys, "key")
        .agg(F.sum(points_earned).alias("total"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= TOP_PLACES)
    )
