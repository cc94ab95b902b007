"""Training row validation and feature vector assembly."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalcast.columns import (
    FEATURES,
    GOAL_COLUMNS,
    NUMERIC_FEATURES,
    MARKET_ODDS,
    MODEL_FEATURES,
    ODDS_COLUMNS,
    SIDES,
    TEAM_COLUMNS,
)
from goalcast.functions.football import has_score
from goalcast.functions.numbers import all_finite
from goalcast.functions.odds import odds_bucket
from goalcast.operators.vocabulary import (
    select_vocabulary,
    with_index,
    with_team_indexes,
)

TEAM_INDEXES = ("home_team_index", "away_team_index")
ODDS_BUCKETS = tuple(f"{market}_odds_bucket" for market in MARKET_ODDS)

# Input columns for each vector type, in feature index order.
BASE_VECTOR_COLUMNS = ("division_index", *NUMERIC_FEATURES)
EXTENDED_VECTOR_COLUMNS = ("division_index", *TEAM_INDEXES, *FEATURES)
ODDS_VECTOR_COLUMNS = (*TEAM_INDEXES, *ODDS_COLUMNS)
BUCKETED_ODDS_VECTOR_COLUMNS = (*BASE_VECTOR_COLUMNS, *ODDS_BUCKETS)


def unusable_reason(feature_columns: Sequence[str] = NUMERIC_FEATURES) -> Column:
    """Return why a match is excluded from training (`no_division`, `bad_goals` or `bad_input`), or null if usable."""
    return (
        F.when(F.col("division").isNull(), "no_division")
        .when(~has_score().eqNullSafe(True), "bad_goals")
        .when(~all_finite(*feature_columns), "bad_input")
    )


def filter_usable_matches(
    matches: DataFrame, feature_columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Return matches with a division, a score and finite features."""
    return matches.filter(
        F.col("division").isNotNull() & has_score() & all_finite(*feature_columns)
    )


def filter_unusable_matches(
    matches: DataFrame, feature_columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Return matches that are excluded from training, with a `reason` column."""
    return matches.withColumn("reason", unusable_reason(feature_columns)).filter(
        F.col("reason").isNotNull()
    )


def assemble_feature_vector(
    columns: Sequence[str], cardinalities: Mapping[str, int] | None = None
) -> Column:
    """Assemble the columns into a dense MLlib vector named `features`.

    `cardinalities` gives the number of values for each column that trees should treat as categorical.
    Avoid including team indexes: a categorical feature needs one bin per value, whereas a frequency-ranked
    index works as an ordinal feature for any number of teams.
    """
    cardinalities = cardinalities or {}
    attributes = {"nominal": [], "numeric": []}
    for index, name in enumerate(columns):
        if name in cardinalities:
            attributes["nominal"].append(
                {"idx": index, "name": name, "num_vals": cardinalities[name]}
            )
        else:
            attributes["numeric"].append({"idx": index, "name": name})
    non_empty_attributes = {
        attr_type: attrs for attr_type, attrs in attributes.items() if attrs
    }
    values = F.array(*columns).cast("array<double>")
    metadata = {"ml_attr": {"attrs": non_empty_attributes, "num_attrs": len(columns)}}
    return array_to_vector(values).alias("features", metadata=metadata)


def vector_slot_columns(columns: Sequence[str]) -> list[Column]:
    """Return a vector's input columns as doubles named `f0`, `f1` and so on."""
    return [
        F.col(name).cast("double").alias(f"f{index}")
        for index, name in enumerate(columns)
    ]


def goal_label(side: str) -> Column:
    """Return a side's goals as a regression label named `home_label` or `away_label`."""
    return F.col(GOAL_COLUMNS[side]).cast("double").alias(f"{side}_label")


def with_placeholder_labels(fixtures: DataFrame) -> DataFrame:
    """Set the training label columns to 0.0 on unplayed fixtures, overwriting any existing values."""
    return fixtures.withColumns(dict.fromkeys(("fthg", "ftag", "label"), F.lit(0.0)))


def with_odds_buckets(matches: DataFrame) -> DataFrame:
    """Add an odds bucket per market, and an `invalid_odds` flag that is true if any odds are NaN or below 1."""
    buckets = {
        bucket: odds_bucket(odds) for bucket, odds in zip(ODDS_BUCKETS, ODDS_COLUMNS)
    }
    is_invalid = F.greatest(
        *[F.isnan(odds) | (F.col(odds) < 1) for odds in ODDS_COLUMNS], F.lit(False)
    )
    return matches.withColumns({**buckets, "invalid_odds": is_invalid})


def build_base_examples(matches: DataFrame, divisions: DataFrame) -> DataFrame:
    """Return distinct usable matches with both goal labels, `BASE_VECTOR_COLUMNS` and the assembled vector."""
    usable_df = (
        filter_usable_matches(matches)
        .select("match_id", *GOAL_COLUMNS.values(), *MODEL_FEATURES)
        .distinct()
    )
    vector = assemble_feature_vector(
        BASE_VECTOR_COLUMNS, {"division_index": divisions.count()}
    )
    return with_index(usable_df, "division", divisions).select(
        "match_id", *map(goal_label, SIDES), *BASE_VECTOR_COLUMNS, vector
    )


def build_extended_examples(matches: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Return `EXTENDED_VECTOR_COLUMNS` and their vector for distinct matches with a division and 22 finite features."""
    divisions = select_vocabulary(vocabularies, "division")
    valid_df = matches.filter(F.col("division").isNotNull() & all_finite(*FEATURES))
    distinct_df = valid_df.select(
        "match_id", "division", *TEAM_COLUMNS, *FEATURES
    ).distinct()
    indexed_df = with_team_indexes(
        with_index(distinct_df, "division", divisions),
        select_vocabulary(vocabularies, "team"),
    )
    vector = assemble_feature_vector(
        EXTENDED_VECTOR_COLUMNS, {"division_index": divisions.count()}
    )
    return indexed_df.select("match_id", *EXTENDED_VECTOR_COLUMNS, vector)


def build_odds_examples(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Return `ODDS_VECTOR_COLUMNS` and their vector for distinct fixtures with three finite odds."""
    valid_df = (
        fixtures.filter(all_finite(*ODDS_COLUMNS))
        .select("match_id", *TEAM_COLUMNS, *ODDS_COLUMNS)
        .distinct()
    )
    return with_team_indexes(valid_df, teams).select(
        "match_id", *ODDS_VECTOR_COLUMNS, assemble_feature_vector(ODDS_VECTOR_COLUMNS)
    )
