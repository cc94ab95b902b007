"""Queries that train random forests. Their output depends on the fit, so they are tested on holdout accuracy."""

from pyspark.sql import DataFrame, SparkSession

from goalcast.columns import (
    FEATURES,
    GOAL_COLUMNS,
    MODEL_FEATURES,
    SIDES,
    TEAM_COLUMNS,
    home_away_columns,
)
from goalcast.functions.odds import is_priced
from goalcast.operators import experiments
from goalcast.operators.features import build_match_features, filter_by_min_history
from goalcast.operators.forests import Encoding, Recipe
from goalcast.operators.trees import tree_summary
from goalcast.operators.vectors import (
    BASE_VECTOR_COLUMNS,
    BUCKETED_ODDS_VECTOR_COLUMNS,
    EXTENDED_VECTOR_COLUMNS,
    ODDS_BUCKETS,
    filter_usable_matches,
    with_odds_buckets,
)
from goalcast.operators.vocabulary import with_index
from goalcast.plans import forecast, promote, train
from goalcast.plans.predict import predict
from goalcast.session import map_concurrently
from goalcast.sources import versions
from goalcast.sources.model_store import load_forest_divisions, load_forest, load_model
from goalcast.sources.scratch import new_scratch_path
from goalcast.sources.tables import read_table, table_path


def _read_usable_matches(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    matches_df = filter_usable_matches(read_table(spark, data_dir, "training_matches"))
    return matches_df.select(
        "match_id", *GOAL_COLUMNS.values(), *MODEL_FEATURES, *extra
    ).distinct()


def _read_usable_matches_with_form(spark: SparkSession, data_dir: str) -> DataFrame:
    matches_df = filter_usable_matches(
        read_table(spark, data_dir, "training_matches"), FEATURES
    )
    return matches_df.select(
        "match_id", "division", *TEAM_COLUMNS, *GOAL_COLUMNS.values(), *FEATURES
    ).distinct()


def _train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    model_path = new_scratch_path(spark, "model")
    train.train_on_archive(spark, table_path(data_dir, "training_matches"), model_path)
    return model_path


def build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the league files in the manifest and return each side's test and cross-validation error."""
    files_path = table_path(data_dir, "league_files")
    manifest_path = table_path(data_dir, "file_manifest")
    return train.build_model(
        spark, files_path, new_scratch_path(spark, "model"), manifest_path
    )


def train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the archived matches, save and reload it, then score the prediction requests."""
    requests_path = table_path(data_dir, "prediction_requests")
    return predict(
        spark,
        requests_path,
        _train_and_save_model(spark, data_dir),
        new_scratch_path(spark, "predictions"),
    )


def fit_goal_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the home and away goal forests on the archived matches and return each tree's size and shape."""
    return tree_summary(load_model(spark, _train_and_save_model(spark, data_dir)).nodes)


def forest_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from newly fitted forests before and after an MLlib save/load round trip."""
    model_path = _train_and_save_model(spark, data_dir)
    version_path = versions.get_latest(spark, model_path).folder
    holdout_df = spark.read.parquet(f"{version_path}/holdout")
    predictions_df = with_index(
        holdout_df, "division", load_model(spark, model_path).vocabulary("division")
    )
    for side, forest in zip(
        SIDES,
        map_concurrently(spark, lambda side: load_forest(version_path, side), SIDES),
    ):
        encoded_df = Encoding(
            Recipe(),
            [
                division
                for division, *_ in load_forest_divisions(spark, version_path, side)
            ],
        ).with_features(predictions_df)
        predictions_df = (
            forest.setPredictionCol(f"{side}_reloaded")
            .transform(encoded_df)
            .drop("features")
        )
    return predictions_df.select(
        "match_id", *home_away_columns("prediction"), *home_away_columns("reloaded")
    )


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all usable archived matches, with predictions for the 30% holdout set."""
    predictions_df = experiments.holdout_predictions(
        _read_usable_matches(spark, data_dir, "match_date", *TEAM_COLUMNS)
    )
    return predictions_df.select(
        "match_id",
        "match_date",
        *TEAM_COLUMNS,
        *GOAL_COLUMNS.values(),
        "held_out",
        *home_away_columns("prediction"),
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home-goals forest's 3-fold cross-validation error and the refitted model's test error."""
    return experiments.cross_validate(_read_usable_matches(spark, data_dir), "home")


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error for each depth and tree count, and the best model's test error."""
    return train.tune_model(
        spark,
        table_path(data_dir, "training_matches"),
        new_scratch_path(spark, "model"),
    )


def forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a home-goals forest on the archived matches and return all its split and leaf nodes."""
    return train.export_forest(
        spark,
        table_path(data_dir, "training_matches"),
        new_scratch_path(spark, "forest"),
    )


def extended_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test error with and without the team index and form features."""
    feature_sets = {"base": BASE_VECTOR_COLUMNS, "extended": EXTENDED_VECTOR_COLUMNS}
    return experiments.compare_feature_sets(
        _read_usable_matches_with_form(spark, data_dir), feature_sets
    )


def bucketed_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test error with and without bucketed odds, using features derived from the raw results."""
    results_df = read_table(spark, data_dir, "match_results")
    buckets_df = with_odds_buckets(results_df.filter(is_priced())).select(
        "match_id", *ODDS_BUCKETS
    )
    features_df = filter_by_min_history(build_match_features(results_df)).select(
        "match_id", *GOAL_COLUMNS.values(), *MODEL_FEATURES
    )
    matches_df = features_df.join(buckets_df.dropDuplicates(["match_id"]), "match_id")
    return experiments.compare_feature_sets(
        matches_df, {"base": BASE_VECTOR_COLUMNS, "odds": BUCKETED_ODDS_VECTOR_COLUMNS}
    )


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's backtest error, using forests trained only on earlier seasons."""
    return experiments.season_backtest(_read_usable_matches(spark, data_dir, "season"))


def division_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-division forests with global forests trained on all divisions."""
    return experiments.division_models(_read_usable_matches(spark, data_dir))


def result_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home win, draw and away win probabilities for the holdout set with a random forest classifier."""
    return experiments.classify_outcomes(_read_usable_matches(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backward elimination steps for the 25 candidate features and the smallest equally accurate subset."""
    return experiments.select_features(_read_usable_matches_with_form(spark, data_dir))


def forecast_upcoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast expected goals for the upcoming fixtures using only the raw results."""
    results_path = table_path(data_dir, "match_results")
    fixtures_path = table_path(data_dir, "upcoming_fixtures")
    return forecast.forecast(
        spark, results_path, fixtures_path, new_scratch_path(spark, "forecast")
    )


def odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast expected goals for upcoming fixtures that have odds, using only teams and odds as features."""
    results_path = table_path(data_dir, "match_results")
    fixtures_path = table_path(data_dir, "upcoming_fixtures")
    return forecast.forecast_from_odds(
        spark, results_path, fixtures_path, new_scratch_path(spark, "forecast")
    )


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a challenger model against a live copy of the stored model and report which is served afterwards."""
    live_model_path = new_scratch_path(spark, "model")
    for table in ("stored_trees", "stored_labels"):
        read_table(spark, data_dir, table).write.parquet(
            table_path(live_model_path, table)
        )
    return promote.promote_model(
        spark, table_path(data_dir, "training_matches"), live_model_path
    )
