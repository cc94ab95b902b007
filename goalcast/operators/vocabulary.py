"""Vocabularies that index a column's labels by descending frequency.

Vocabularies are stored as tables and applied with joins. MLlib's `StringIndexer` assigns the same indexes but
collects all labels in one process, which does not scale to a team vocabulary that grows with the data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalcast.columns import TEAM_COLUMNS
from goalcast.operators.ordering import with_row_number
from goalcast.sources.scratch import checkpoint_rows

# Source column for each model vocabulary. Away teams use the vocabulary fitted on home teams.
MODEL_VOCABULARIES = {"team": "home_team", "result": "ftr", "division": "division"}
UNSEEN_POLICIES = ("error", "skip", "keep")


def fit_vocabularies(
    df: DataFrame, columns: Mapping[str, str] = MODEL_VOCABULARIES
) -> DataFrame:
    """Fit a vocabulary per column in one pass, returning `vocabulary`, `label`, `label_index` and `label_count`.

    Non-null values are indexed from 0 by descending count, with ties broken in code point order.
    """
    label_structs = [
        F.struct(
            F.lit(name).alias("vocabulary"), F.col(column).cast("string").alias("label")
        )
        for name, column in columns.items()
    ]
    counts_df = (
        df.select(F.inline(F.array(*label_structs)))
        .filter(F.col("label").isNotNull())
        .groupBy("vocabulary", "label")
        .agg(F.count("*").alias("label_count"))
    )
    indexed_df = with_row_number(
        counts_df,
        ["vocabulary"],
        [F.desc("label_count"), "label"],
        "label_index",
        start=0,
    )
    return checkpoint_rows(
        indexed_df.select("vocabulary", "label", "label_index", "label_count")
    )


def fit_model_vocabularies(matches: DataFrame, *names: str) -> DataFrame:
    """Fit the named model vocabularies (all three by default) on deduplicated matches."""
    columns = {name: MODEL_VOCABULARIES[name] for name in names or MODEL_VOCABULARIES}
    return fit_vocabularies(
        matches.select("match_id", *columns.values()).distinct(), columns
    )


def select_vocabulary(vocabularies: DataFrame, name: str) -> DataFrame:
    return vocabularies.filter(F.col("vocabulary") == name)


def with_index(df: DataFrame, column: str, vocabulary: DataFrame) -> DataFrame:
    """Add `<column>_index`, which is null where the value is null or not in the vocabulary.

    No join hint is used: Spark broadcasts the vocabulary only if it is small enough, and otherwise
    splits partitions skewed by frequent labels.
    """
    lookup_df = vocabulary.select(
        F.col("label").alias("_label"), F.col("label_index").alias(f"{column}_index")
    )
    return df.join(
        lookup_df, F.col(column).cast("string") == F.col("_label"), "left"
    ).drop("_label")


class UnseenDivisionError(ValueError):
    """Raised when a batch contains a division that is not in the vocabulary."""

    def __init__(self, division: str | None):
        super().__init__(f"the division {division!r} is not in the vocabulary")
        self.division = division


def with_division_index(
    df: DataFrame, divisions: DataFrame, unseen: str = "error"
) -> DataFrame:
    """Add `division_index`, handling unseen divisions according to the `unseen` policy.

    The default, `error`, fails the batch because the forest was not trained on those divisions, and reports the first
    in code point order. `skip` drops the affected rows, and `keep` assigns them an index equal to the vocabulary size.
    """
    if unseen not in UNSEEN_POLICIES:
        raise ValueError(
            f"the policy for unseen divisions must be one of {', '.join(UNSEEN_POLICIES)}"
        )
    indexed_df = with_index(df, "division", divisions)
    if unseen == "keep":
        return indexed_df.fillna(divisions.count(), ["division_index"])
    if unseen == "error":
        batch_divisions = with_index(
            df.select("division").distinct(), "division", divisions
        )
        if (
            first_unseen := batch_divisions.filter(F.col("division_index").isNull())
            .orderBy("division")
            .first()
        ):
            raise UnseenDivisionError(first_unseen.division)
    return indexed_df.filter(F.col("division_index").isNotNull())


def division_index(division: Column, divisions: Sequence[str]) -> Column:
    """Look up a division's index in a model's small division list without a join. Return -1 if not found."""
    return (
        F.array_position(F.lit(list(divisions)).cast("array<string>"), division) - 1
    ).cast("int")


def with_team_indexes(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add `home_team_index` and `away_team_index`. Null and unseen teams get an index equal to the vocabulary size."""
    for column in TEAM_COLUMNS:
        df = with_index(df, column, teams)
    return df.fillna(teams.count(), [f"{column}_index" for column in TEAM_COLUMNS])


def index_column(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where `column` is null, fit a vocabulary on the rest and add `<column>_index`."""
    non_null_df = df.filter(F.col(column).isNotNull())
    return with_index(
        non_null_df, column, fit_vocabularies(non_null_df, {column: column})
    )


def index_matches(matches: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Add index columns for both teams, the result (`ftr_index`) and the division."""
    indexed_df = with_team_indexes(matches, select_vocabulary(vocabularies, "team"))
    indexed_df = with_index(
        indexed_df, "ftr", select_vocabulary(vocabularies, "result")
    )
    return with_division_index(indexed_df, select_vocabulary(vocabularies, "division"))


def find_unseen_labels(fixtures: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Return out-of-vocabulary divisions and teams in the requested fixtures, with occurrence counts."""
    vocabulary_by_column = {
        "division": "division",
        "home_team": "team",
        "away_team": "team",
    }
    label_structs = [
        F.struct(F.lit(name).alias("vocabulary"), F.col(column).alias("label"))
        for column, name in vocabulary_by_column.items()
    ]
    return (
        fixtures.select("request_id", F.inline(F.array(*label_structs)))
        .filter(F.col("label").isNotNull())
        .groupBy("vocabulary", "label")
        .agg(
            F.count("*").alias("mention_count"),
            F.count_distinct("request_id").alias("request_count"),
            F.min("request_id").alias("first_request_id"),
        )
        .join(vocabularies, ["vocabulary", "label"], "left_anti")
    )
