"""Evaluation reports that compare predicted and actual goals.

Each takes *labelled* rows as returned by `label_estimates`: one per `model_version`, `match_id` and
`side`, with a `prediction` and the actual `goals`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalcast.columns import ODDS_COLUMNS
from goalcast.functions.football import match_result
from goalcast.functions.numbers import root_mean_square, has_variation
from goalcast.functions.odds import is_priced, market_chances
from goalcast.functions.poisson import (
    MAX_EXPECTED_GOALS,
    brier_score,
    result_probabilities,
)
from goalcast.functions.reuse import with_pushdown_barrier
from goalcast.operators.estimates import pivot_sides

MODEL_SIDE_KEYS = ("model_version", "side")

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000


def _error() -> Column:
    return F.col("prediction") - F.col("goals")


def _match_count() -> Column:
    return F.count("*").alias("match_count")


def _mean_aggregates() -> list[Column]:
    return [
        F.avg("prediction").alias("mean_prediction"),
        F.avg("goals").alias("mean_goals"),
    ]


def regression_metrics(
    labelled: DataFrame, by: Sequence[str] = MODEL_SIDE_KEYS
) -> DataFrame:
    """Compute RMSE, MSE, MAE and R squared. R squared is null for groups where `goals` is constant."""
    mse = F.avg(_error() * _error())
    return labelled.groupBy(*by).agg(
        _match_count(),
        F.sqrt(mse).alias("rmse"),
        mse.alias("mse"),
        F.avg(F.abs(_error())).alias("mae"),
        F.when(
            has_variation(F.col("goals")), 1 - F.try_divide(mse, F.var_pop("goals"))
        ).alias("r2"),
    )


def error_by_division_season(labelled: DataFrame) -> DataFrame:
    """Compute error and bias per division and season, with division and overall rollups identified by `grain`."""
    grouping_sets = [
        [*MODEL_SIDE_KEYS, "division", "season"],
        [*MODEL_SIDE_KEYS, "division"],
        [*MODEL_SIDE_KEYS],
    ]
    grain = (
        F.when(F.grouping("division") == 1, "all")
        .when(F.grouping("season") == 1, "division")
        .otherwise("season")
    )
    season_totals = labelled.groupBy(*grouping_sets[0]).agg(
        F.count("*").alias("pairs"),
        F.sum("prediction").alias("predicted"),
        F.sum("goals").alias("scored"),
        F.sum(_error() * _error()).alias("squared"),
    )
    match_count = F.sum("pairs")
    totals = season_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grain.alias("grain"),
        match_count.alias("match_count"),
        (F.sum("predicted") / match_count).alias("mean_prediction"),
        (F.sum("scored") / match_count).alias("mean_goals"),
        F.sqrt(F.sum("squared") / match_count).alias("rmse"),
    )
    keys = [*MODEL_SIDE_KEYS, "grain", "division", "season"]
    return totals.select(*keys, "match_count", "mean_prediction", "mean_goals", "rmse")


def compare_versions(labelled: DataFrame) -> DataFrame:
    """Compare each pair of model versions on the matches that both predicted.

    `gap_std_error` is the standard error of the paired difference in squared error. An MSE difference well
    above it is unlikely to be due to chance. A match has one row per version, however often it was predicted.
    """

    def select_version_errors(suffix: str) -> DataFrame:
        version = F.col("model_version").alias(f"version_{suffix}")
        return labelled.select(
            "match_id", "side", version, F.abs(_error()).alias(f"miss_{suffix}")
        )

    error_a = F.col("miss_a")
    error_b = F.col("miss_b")
    paired_errors = (
        select_version_errors("a")
        .join(select_version_errors("b"), ["match_id", "side"])
        .filter(F.col("version_a") < F.col("version_b"))
    )
    return paired_errors.groupBy("side", "version_a", "version_b").agg(
        _match_count(),
        root_mean_square(error_a).alias("rmse_a"),
        root_mean_square(error_b).alias("rmse_b"),
        F.count_if(error_a < error_b).alias("a_closer"),
        F.count_if(error_b < error_a).alias("b_closer"),
        (
            F.stddev_samp(error_a * error_a - error_b * error_b) / F.sqrt(F.count("*"))
        ).alias("gap_std_error"),
    )


def goal_calibration(
    labelled: DataFrame, bins_per_goal: int = 4, max_goals: int = 4
) -> DataFrame:
    """Compare mean predicted and mean actual goals per prediction bin. The last bin is open-ended."""
    clipped = F.greatest(F.lit(0.0), F.least("prediction", F.lit(float(max_goals))))
    bin_index = F.floor(clipped * bins_per_goal).cast("int").alias("band")
    goalless_share = F.avg((F.col("goals") == 0).cast("int")).alias("goalless_share")
    return labelled.groupBy(*MODEL_SIDE_KEYS, bin_index).agg(
        _match_count(), *_mean_aggregates(), goalless_share
    )


def result_confusion_matrix(labelled: DataFrame) -> DataFrame:
    """Count matches by actual and predicted result, with predictions rounded to whole goals."""
    matches = pivot_sides(
        labelled, ["match_id", "model_version"], ["prediction", "goals"]
    )
    predicted_home = F.round("home_prediction")
    predicted_away = F.round("away_prediction")
    is_exact_score = (predicted_home == F.col("home_goals")) & (
        predicted_away == F.col("away_goals")
    )
    counts = matches.groupBy(
        "model_version",
        match_result("home_goals", "away_goals").alias("actual_result"),
        match_result(predicted_home, predicted_away).alias("predicted_result"),
    ).agg(_match_count(), F.count_if(is_exact_score).alias("exact_scores"))
    total = F.sum("match_count").over(Window.partitionBy("model_version"))
    return counts.withColumn("match_share", F.col("match_count") / total)


def largest_errors(labelled: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each model's largest errors per division. Spark applies the limit in each task before the shuffle."""
    rank_window = Window.partitionBy("model_version", "division").orderBy(
        F.desc("abs_error"), "match_id", "side"
    )
    ranked = labelled.withColumn("abs_error", F.abs(_error())).withColumn(
        "miss_rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("miss_rank") <= top_n)


def error_quantiles(
    labelled: DataFrame, percentiles: Sequence[int] = (50, 80, 90, 95, 99)
) -> DataFrame:
    """Compute approximate quantiles of the absolute error by merging per-task sketches."""
    quantiles = F.percentile_approx(
        F.abs(_error()),
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    aggregated = labelled.groupBy(*MODEL_SIDE_KEYS).agg(
        _match_count(), quantiles.alias("quantiles")
    )
    quantile_map = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    exploded_quantiles = F.explode(quantile_map).alias("percent_point", "abs_error")
    return aggregated.select("*", exploded_quantiles).select(
        *MODEL_SIDE_KEYS, "percent_point", "match_count", "abs_error"
    )


def model_versus_odds(labelled: DataFrame) -> DataFrame:
    """Compare the Brier scores of model and bookmaker result probabilities, per model and division."""
    comparable = labelled.filter(
        F.col("prediction").between(0, MAX_EXPECTED_GOALS) & is_priced()
    )
    matches = pivot_sides(
        comparable,
        ["match_id", "model_version", "division", *ODDS_COLUMNS],
        ["prediction", "goals"],
    )
    probabilities = with_pushdown_barrier(
        result_probabilities(F.col("home_prediction"), F.col("away_prediction"))
    )
    result = match_result("home_goals", "away_goals")
    return (
        matches.withColumn("chances", probabilities)
        .groupBy("model_version", "division")
        .agg(
            _match_count(),
            F.avg(brier_score(F.col("chances"), result)).alias("model_brier"),
            F.avg(brier_score(market_chances(), result)).alias("market_brier"),
        )
    )
