"""Validation and scoring of prediction requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalcast.columns import SIDES, TEAM_COLUMNS
from goalcast.functions.numbers import round_score
from goalcast.operators.scoring import EFFECT_PREFIXES, Scorer
from goalcast.operators.vectors import with_placeholder_labels
from goalcast.operators.vocabulary import division_index, with_team_indexes
from goalcast.sources.model_store import SavedModel
from goalcast.sources.request_json import is_json, with_fixtures

ACCEPTED = "accepted"
PREDICTION_COLUMNS = (
    "request_id",
    "fixture_no",
    *TEAM_COLUMNS,
    "home_team_score",
    "away_team_score",
)


def check_requests(requests: DataFrame, divisions: Sequence[str]) -> DataFrame:
    """Parse a batch or stream of requests into `fixtures`, and add `status`, `fixture_count` and `bad_fixtures`.

    Statuses in order of precedence are `not_json`, `wrong_shape`, `empty`, `unknown_division`, `bad_input`
    and `accepted`. One invalid fixture rejects the whole request; unknown teams are allowed.
    Only rejected requests keep `body` and only accepted requests keep `fixtures`, so later shuffles
    carry each payload once. Requests are not deduplicated.
    """

    def has_unknown_division(fixture: Column) -> Column:
        return ~fixture["division"].isin(list(divisions)).eqNullSafe(True)

    def has_null_input(fixture: Column) -> Column:
        return F.exists(fixture["inputs"], F.isnull)

    fixtures = F.col("fixtures")
    status = (
        F.when(
            fixtures.isNull(),
            F.when(is_json(F.col("body")), "wrong_shape").otherwise("not_json"),
        )
        .when(F.size(fixtures) == 0, "empty")
        .when(F.exists(fixtures, has_unknown_division), "unknown_division")
        .when(F.exists(fixtures, has_null_input), "bad_input")
        .otherwise(ACCEPTED)
    )
    validation_result = F.struct(
        status.alias("status"),
        F.array_size(fixtures).alias("fixture_count"),
        F.array_size(
            F.filter(fixtures, lambda x: has_unknown_division(x) | has_null_input(x))
        ).alias("bad_fixtures"),
    )
    checked_df = with_fixtures(requests).select(
        "*", F.inline(F.array(validation_result))
    )
    is_accepted = F.col("status") == ACCEPTED
    return checked_df.withColumns(
        {
            "body": F.when(~is_accepted, F.col("body")),
            "fixtures": F.when(is_accepted, fixtures),
        }
    )


def get_rejected_requests(checked_df: DataFrame) -> DataFrame:
    """Return the distinct rejected requests with their rejection `reason` and raw body."""
    rejected = checked_df.filter(F.col("status") != ACCEPTED)
    return rejected.select(
        "request_id", F.col("status").alias("reason"), "body"
    ).distinct()


def get_accepted_fixtures(checked_df: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per fixture, deduplicated by request ID and fixture number."""
    fixtures = checked_df.select(
        "request_id", F.posexplode("fixtures").alias("fixture_no", "fixture")
    )
    return fixtures.select("request_id", "fixture_no", "fixture.*").dropDuplicates(
        ["request_id", "fixture_no"]
    )


def _with_scores(fixtures: DataFrame, scorer: Scorer, features: Column) -> DataFrame:
    scored = fixtures.withColumn("walked", scorer.score_and_spread(features))
    return scored.withColumns(
        {f"{side}_team_score": round_score(F.col("walked")[side][0]) for side in SIDES}
    )


def predict_requests(checked_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Predict home and away expected goals for each fixture of each distinct accepted request."""
    features = scorer.features(F.col("division"), F.col("inputs"))
    return _with_scores(get_accepted_fixtures(checked_df), scorer, features).select(
        *PREDICTION_COLUMNS
    )


def build_response_rows(checked_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Combine predictions and rejections into one table, without a shuffle, so a stream can commit them atomically.

    Accepted requests produce one row per fixture. Rejected requests produce one row with their `status` and `body`.
    """
    df = checked_df.select(
        "request_id",
        "status",
        "body",
        F.posexplode_outer("fixtures").alias("fixture_no", "fixture"),
    )
    is_fixture = F.col("fixture_no").isNotNull()
    features = F.when(is_fixture, scorer.features(F.col("division"), F.col("inputs")))
    scored = _with_scores(df.select("*", "fixture.*"), scorer, features)
    return scored.select(*PREDICTION_COLUMNS, "match_id", "division", "status", "body")


def explanations(checked_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Decompose each accepted fixture's `score` per side into a `base_score` plus division and team effects."""
    components = ["base_score", *EFFECT_PREFIXES]
    contributions = scorer.base_and_effects(
        scorer.features(F.col("division"), F.col("inputs"))
    )
    side_structs = [
        F.struct(
            F.lit(side).alias("side"),
            *[
                F.col("walked")[side][n].alias(name)
                for n, name in enumerate(components)
            ],
        )
        for side in SIDES
    ]
    return (
        get_accepted_fixtures(checked_df)
        .withColumn("walked", contributions)
        .select("request_id", "fixture_no", F.inline(F.array(*side_structs)))
        .withColumn("score", sum(map(F.col, components)))
    )


def encoded_fixtures(checked_df: DataFrame, model: SavedModel) -> DataFrame:
    """Encode accepted fixtures in the training schema, using the model's vocabularies and zero placeholder labels."""
    indexed = with_team_indexes(
        get_accepted_fixtures(checked_df), model.vocabulary("team")
    )
    encoded_division = division_index(F.col("division"), model.divisions)
    return with_placeholder_labels(
        indexed.withColumn("division_index", encoded_division)
    )
