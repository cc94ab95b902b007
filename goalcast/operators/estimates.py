"""Pair the home and away rows of the prediction log and join them to match results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalcast.columns import GOAL_COLUMNS, SIDES
from goalcast.functions.numbers import is_finite, round_score
from goalcast.functions.poisson import (
    MAX_EXPECTED_GOALS,
    over_2_5_probability,
    result_probabilities,
)

HOME_ROWS_PER_TILE = 256


def side_goals() -> Column:
    """Return the goals for the row's `side`, or null if the side is invalid or the count is missing or negative."""
    goals = F.coalesce(
        *[
            F.when(F.col("side") == side, F.col(column))
            for side, column in GOAL_COLUMNS.items()
        ]
    )
    return F.when(goals >= 0, goals)


def label_estimates(
    estimates: DataFrame, results: DataFrame, *extra_columns: str
) -> DataFrame:
    """Label each model's latest finite `prediction` per match and side with the actual `goals`.

    `extra_columns` names additional columns to select from the results. Both inputs are reduced by map-side
    aggregation before the join, so a match with many predictions or duplicate results causes no skew.
    """
    latest_predictions = (
        estimates.filter(is_finite("prediction") & F.col("side").isin(*SIDES))
        .groupBy("match_id", "model_version", "side")
        .agg(
            F.max_by("prediction", F.struct("scored_at", "batch_id")).alias(
                "prediction"
            )
        )
    )
    matches = results.select(
        "match_id", *GOAL_COLUMNS.values(), *extra_columns
    ).dropDuplicates(["match_id"])
    labelled = (
        latest_predictions.join(matches, "match_id")
        .withColumn("goals", side_goals())
        .drop(*GOAL_COLUMNS.values())
    )
    return labelled.filter(F.col("goals").isNotNull())


def pivot_sides(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key with `home_<value>` and `away_<value>` columns, dropping incomplete rows."""
    aggs = {
        f"{side}_{value}": F.max(F.when(F.col("side") == side, F.col(value)))
        for side in SIDES
        for value in value_columns
    }
    pivoted = df.groupBy(*keys).agg(
        *[column.alias(name) for name, column in aggs.items()]
    )
    return pivoted.dropna(subset=list(aggs))


def get_side_scores(estimates: DataFrame, side: str) -> DataFrame:
    """Return one side's deduplicated rows, with the rounded prediction as `home_team_score` or `away_team_score`."""
    team_columns = ["home_team", "away_team"] if side == "home" else ["home_team"]
    score = round_score("prediction").alias(f"{side}_team_score")
    side_scores = estimates.filter(F.col("side") == side).select(
        "batch_id", "match_id", *team_columns, score
    )
    return side_scores.dropDuplicates(["batch_id", "match_id"])


def join_scores(estimates: DataFrame, keep_other_sides: bool = False) -> DataFrame:
    """Return one rounded score prediction per batch and match. A missing or invalid side is null.

    A single aggregation both deduplicates the rows and replaces a full outer join of the two sides.
    With `keep_other_sides`, a match that has neither a home nor an away row is also returned, with null values.
    """
    is_side = {side: F.col("side") == side for side in SIDES}

    def max_for_side(side: str, value: Column) -> Column:
        return F.max(F.when(is_side[side], value))

    home_team = F.col("home_team")
    resolved_home_team = F.when(
        F.bool_or(is_side["home"]), max_for_side("home", home_team)
    ).otherwise(max_for_side("away", home_team))
    df = estimates if keep_other_sides else estimates.filter(F.col("side").isin(*SIDES))
    return df.groupBy("batch_id", "match_id").agg(
        resolved_home_team.alias("home_team"),
        max_for_side("home", F.col("away_team")).alias("away_team"),
        *[
            round_score(max_for_side(side, F.col("prediction"))).alias(
                f"{side}_team_score"
            )
            for side in SIDES
        ],
    )


def join_scores_by_home_team(
    estimates: DataFrame, rows_per_tile: int = HOME_ROWS_PER_TILE
) -> DataFrame:
    """Join each batch's scores on home team alone, flagging pairs from different matches as `mixed_up`.

    This audits what a client sees when it uses the wrong join key; use `join_scores` to pair scores correctly.
    A team that is at home k times in a batch produces k squared output rows. To spread those across tasks, a
    skewed team's home rows are salted into buckets (`tile`) and its away rows are replicated to every bucket.
    """
    join_keys = ["batch_id", "home_team"]
    home = get_side_scores(estimates, "home").withColumnRenamed(
        "match_id", "home_match_id"
    )
    away = get_side_scores(estimates, "away").withColumnRenamed(
        "match_id", "away_match_id"
    )
    skewed_keys = (
        home.groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / rows_per_tile).alias("tiles"))
        .filter(F.col("tiles") > 1)
    )
    num_buckets = F.coalesce("tiles", F.lit(1))
    salted_home = (
        home.join(skewed_keys, join_keys, "left")
        .withColumn("tile", F.pmod(F.xxhash64("home_match_id"), num_buckets))
        .drop("tiles")
    )
    replicated_away = away.join(skewed_keys, join_keys, "left").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )

    def repartition_by_salt(df: DataFrame, id_column: str) -> DataFrame:
        # Rows with a null team never match, so they can go to any partition. The explicit partition count
        # stops AQE from coalescing partitions based on their small pre-join size.
        salt = F.when(F.col("home_team").isNull(), F.col(id_column)).otherwise(
            F.col("tile")
        )
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.withColumn("tile", salt).repartition(
            num_partitions, *join_keys, "tile"
        )

    pairs = repartition_by_salt(salted_home, "home_match_id").join(
        repartition_by_salt(replicated_away, "away_match_id"),
        [*join_keys, "tile"],
        "full",
    )
    is_unmatched_replica = F.col("home_match_id").isNull() & F.col("tiles").isNotNull()
    is_mismatched = F.coalesce(
        F.col("home_match_id") != F.col("away_match_id"), F.lit(False)
    )
    return pairs.filter(~is_unmatched_replica).select(
        "batch_id",
        "home_match_id",
        "away_match_id",
        "home_team",
        "away_team",
        "home_team_score",
        "away_team_score",
        is_mismatched.alias("mixed_up"),
    )


def compute_outcome_probabilities(estimates: DataFrame) -> DataFrame:
    """Compute home win, draw, away win and over 2.5 goals probabilities per batch and match with both sides predicted."""
    valid_estimates = estimates.filter(
        F.col("prediction").between(0, MAX_EXPECTED_GOALS)
    )
    expected_goals = F.col("home_prediction"), F.col("away_prediction")
    return pivot_sides(
        valid_estimates, ["batch_id", "match_id"], ["prediction"]
    ).select(
        "batch_id",
        "match_id",
        F.inline(F.array(result_probabilities(*expected_goals))),
        over_2_5_probability(*expected_goals).alias("over_chance"),
    )
