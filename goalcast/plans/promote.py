"""Model promotion: replace the live model only when a candidate outperforms it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalcast.columns import GOAL_COLUMNS, NUMERIC_FEATURES, SIDES
from goalcast.functions.numbers import root_mean_square
from goalcast.operators.forests import ForestSettings, Trial, run_trials
from goalcast.operators.scoring import Scorer
from goalcast.operators.training_set import TrainingSet
from goalcast.plans.train import read_usable, save_model
from goalcast.session import run_concurrently
from goalcast.sources.model_store import SavedModel, load_model
from goalcast.sources.tables import create_small_df
from goalcast.sources.versions import publishing

_REPORT_SCHEMA = (
    "side string, train_rows bigint, trial_rows bigint, baseline_rmse double, stored_rmse double, new_rmse double, "
    "replaced boolean, live_rmse double"
)


def promote_model(
    spark: SparkSession,
    archive: str,
    model: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a candidate and publish it to `model` if its holdout RMSE beats the live model's on both sides.

    Training uses all seasons but the latest. The holdout is the latest season, excluding divisions unknown to the
    live model. Returns metrics per side, or no rows if the training or holdout set is empty. Forests and vocabularies
    are published atomically, so an interrupted publish leaves the live model unchanged.
    """
    live_model = load_model(spark, model)
    dataset = TrainingSet(read_usable(spark, archive), settings)
    latest_season = dataset.rows.agg(F.max("season")).first()[0]
    is_train = F.col("season") < latest_season
    is_test = (F.col("season") == latest_season) & F.col("division").isin(
        live_model.divisions
    )
    if not all(dataset.rows.agg(F.count_if(is_train), F.count_if(is_test)).first()):
        return create_small_df(spark, [], _REPORT_SCHEMA)

    trials = {
        side: Trial(
            side, dataset.recipe(), dataset.rows, is_train, is_test, keep_forest=True
        )
        for side in SIDES
    }
    trial_results, rmse_before = run_concurrently(
        spark,
        lambda: run_trials(trials),
        lambda: _evaluate_model(live_model, dataset.rows.filter(is_test)),
    )
    should_promote = all(trial_results[side].rmse < rmse_before[side] for side in SIDES)
    if should_promote:
        with publishing(spark, model) as version_dir:
            save_model(
                [result.forest for result in trial_results.values()],
                dataset.vocabularies,
                version_dir,
            )
    rmse_after = _evaluate_model(load_model(spark, model), dataset.rows.filter(is_test))
    report_rows = [
        (
            side,
            result.train_rows,
            result.test_rows,
            result.baseline_rmse,
            rmse_before[side],
            result.rmse,
            should_promote,
            rmse_after[side],
        )
        for side, result in trial_results.items()
    ]
    return create_small_df(spark, report_rows, _REPORT_SCHEMA)


def _evaluate_model(model: SavedModel, matches: DataFrame) -> dict[str, float]:
    """Return the model's RMSE per side, using the same scoring logic as the predict job."""
    scorer = Scorer(model)
    scored_df = matches.withColumn(
        "scores",
        scorer.score_and_spread(
            scorer.features(F.col("division"), F.array(*NUMERIC_FEATURES))
        ),
    )
    rmse_exprs = [
        root_mean_square(F.col("scores")[side][0] - F.col(goals)).alias(side)
        for side, goals in GOAL_COLUMNS.items()
    ]
    rmse_by_side = scored_df.agg(*rmse_exprs).first().asDict()
    scorer.release()
    return rmse_by_side
