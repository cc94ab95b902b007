"""Encoded training data, materialized once and reused by every forest fitted on it."""

from collections.abc import Iterable, Sequence
from functools import cached_property
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalcast.functions.splits import assign_fold, is_held_out
from goalcast.operators.forests import (
    DIVISION_INDEX,
    ForestSettings,
    Outcome,
    Recipe,
    Trial,
    laid_out,
)
from goalcast.operators.sizing import broadcast_if_small
from goalcast.operators.vectors import BASE_VECTOR_COLUMNS
from goalcast.operators.vocabulary import (
    division_index,
    fit_vocabularies,
    with_team_indexes,
)
from goalcast.sources.model_store import MAX_DIVISIONS
from goalcast.sources.tables import collect_at_most

DEFAULT_FOLDS = 3
TEST_STAGE = "test"


class TrainingSet:
    """Valid matches, one per `match_id`, prepared for fitting and encoded with a `division_index`.

    Vocabularies are fitted before any split. They leak no information about goals, and this keeps a rare
    division known to the model even if all its matches are held out.
    Set `is_stored` if the matches are already read from a table, to avoid materializing them again.
    """

    def __init__(
        self,
        matches: DataFrame,
        settings: ForestSettings = ForestSettings(),
        index_teams: bool = False,
        is_stored: bool = False,
    ):
        self.settings = settings
        df = laid_out(matches, settings, is_stored)
        division_counts = (
            df.groupBy("division").count().orderBy(F.desc("count"), "division")
        )
        self.divisions = [
            row.division
            for row in collect_at_most(division_counts, MAX_DIVISIONS, "divisions")
        ]
        if index_teams:
            team_vocabulary = fit_vocabularies(df, {"team": "home_team"})
            df = laid_out(
                with_team_indexes(
                    df, broadcast_if_small(team_vocabulary, team_vocabulary.count())
                ),
                settings,
            )
        self.rows = self.indexed(df)
        self.held_out = is_held_out(settings.seed)

    def indexed(self, df: DataFrame) -> DataFrame:
        """Add `division_index` using this training set's vocabulary."""
        return df.withColumn(
            DIVISION_INDEX, division_index(F.col("division"), self.divisions)
        )

    @cached_property
    def vocabularies(self) -> DataFrame:
        """The team, result and division vocabularies to save with a model."""
        return fit_vocabularies(self.rows)

    def recipe(self, columns: Sequence[str] = BASE_VECTOR_COLUMNS) -> Recipe:
        return Recipe(columns, self.settings)

    def split(self) -> tuple[DataFrame, DataFrame]:
        """Return the 70/30 train/test split."""
        return self.rows.filter(~self.held_out), self.rows.filter(self.held_out)

    def holdout_trial(
        self, side: str, recipe: Recipe, keep_forest: bool = False
    ) -> Trial:
        return Trial(
            side, recipe, self.rows, ~self.held_out, self.held_out, keep_forest
        )

    def fold_trials(
        self, side: str, recipe: Recipe, folds: int = DEFAULT_FOLDS
    ) -> dict[str, Trial]:
        """Return one trial per cross-validation fold, keyed `fold_0` and so on. Test rows are excluded."""
        fold = F.when(~self.held_out, assign_fold(self.settings.seed, folds))
        return {
            f"fold_{i}": Trial(side, recipe, self.rows, fold != i, fold == i)
            for i in range(folds)
        }


def mean_rmse(outcomes: Iterable[Outcome]) -> float | None:
    """Return the mean RMSE of the trials that had both training and test rows, or None if there are none."""
    rmse_values = [outcome.rmse for outcome in outcomes if outcome.rmse is not None]
    return fmean(rmse_values) if rmse_values else None
