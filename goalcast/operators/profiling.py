"""Data profiling, drift detection and baseline metrics to review before training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalcast.columns import (
    FEATURES,
    GOAL_AVERAGES,
    GOAL_COLUMNS,
    NUMERIC_FEATURES,
    MARKET_ODDS,
    OPPONENT,
    SIDES,
    TEAM_COLUMNS,
)
from goalcast.functions.football import RESULT_CODES, has_score, match_result
from goalcast.functions.numbers import finite_or_null, has_variation
from goalcast.functions.odds import is_price, odds_bucket
from goalcast.operators.evaluation import QUANTILE_ACCURACY
from goalcast.operators.ordering import with_running_totals
from goalcast.sources.tables import create_small_df, union_all

# A HyperLogLog sketch with 2 ** 14 registers has a standard error below 1%.
SKETCH_BITS = 14

# Baselines that average a team's goals scored with its opponent's goals conceded, mapped to their feature suffixes.
AVERAGE_BASELINES = {
    "season_averages": "overall",
    "venue_averages": "venue",
    "recent_averages": "overall_l3",
}


def _unpivot_features(
    df: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot features into `feature_name` and `value`, replacing non-finite values with null."""
    unpivoted = df.unpivot(list(id_columns), list(features), "feature_name", "value")
    return unpivoted.withColumn("value", finite_or_null(F.col("value").cast("double")))


def _fill_missing_features(
    summary: DataFrame, features: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    feature_names = create_small_df(
        summary.sparkSession, [(name,) for name in features], "feature_name string"
    )
    return feature_names.join(summary, "feature_name", "left").fillna(
        0, list(count_columns)
    )


def profile_features(
    matches: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's missing count, summary statistics and correlation with home and away goals."""
    value = F.col("value")

    def goal_correlation(side: str) -> Column:
        is_valid_pair = value.isNotNull() & (F.col(GOAL_COLUMNS[side]) >= 0)
        x = F.when(is_valid_pair, value)
        y = F.when(is_valid_pair, F.col(GOAL_COLUMNS[side]))
        pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.when(has_variation(x) & has_variation(y), pearson).alias(
            f"{side}_goals_corr"
        )

    profile = (
        _unpivot_features(matches, features, *GOAL_COLUMNS.values())
        .groupBy("feature_name")
        .agg(
            F.count(value).alias("value_count"),
            F.count_if(value.isNull()).alias("missing_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_pop(value).alias("std_value"),
            *map(goal_correlation, SIDES),
        )
    )
    return _fill_missing_features(profile, features, ["value_count", "missing_count"])


def compute_feature_drift(
    training_df: DataFrame,
    request_df: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance between training rows and requested fixtures.

    Rows are first aggregated to counts per distinct value, so only the aggregates need sorting.
    """
    sources = {"training": training_df, "request": request_df}
    tagged = [
        _unpivot_features(df, features).withColumn("source", F.lit(name))
        for name, df in sources.items()
    ]
    value_counts = (
        tagged[0]
        .unionByName(tagged[1])
        .filter(F.col("value").isNotNull())
        .groupBy("feature_name", "value")
        .agg(*[F.count_if(F.col("source") == name).alias(name) for name in sources])
    )
    count_columns = {f"{name}_so_far": F.col(name) for name in sources}
    cumulative_counts = with_running_totals(
        value_counts, ["feature_name"], ["value"], count_columns
    )
    totals = cumulative_counts.groupBy("feature_name").agg(
        *[F.sum(name).alias(f"{name}_count") for name in sources],
        *[
            F.try_divide(F.sum(F.col("value") * F.col(name)), F.sum(name)).alias(
                f"{name}_mean"
            )
            for name in sources
        ],
    )
    training_cdf, request_cdf = (
        F.try_divide(f"{name}_so_far", f"{name}_count") for name in sources
    )
    # Safe to broadcast: `totals` has one row per feature.
    distances = (
        cumulative_counts.join(F.broadcast(totals), "feature_name")
        .groupBy(*totals.columns)
        .agg(F.max(F.abs(training_cdf - request_cdf)).alias("ks_distance"))
    )
    return _fill_missing_features(
        distances, features, [f"{name}_count" for name in sources]
    )


def compute_bin_edges(
    matches: DataFrame, features: Sequence[str] = GOAL_AVERAGES, num_bins: int = 32
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each feature."""
    edges = F.percentile_approx(
        "value", [edge / num_bins for edge in range(1, num_bins)], QUANTILE_ACCURACY
    )
    quantiles = (
        _unpivot_features(matches, features)
        .groupBy("feature_name")
        .agg(F.count("value").alias("value_count"), edges.alias("edges"))
        .select("*", F.posexplode("edges").alias("position", "edge_value"))
    )
    return quantiles.select(
        "feature_name",
        (F.col("position") + 1).alias("edge_no"),
        "value_count",
        "edge_value",
    )


def estimate_team_counts(results: DataFrame) -> DataFrame:
    """Estimate distinct team and pairing counts per division, and overall by merging the HyperLogLog sketches."""

    def build_sketch(*columns: str) -> Column:
        # Hash first so that empty names are counted; the sketch would otherwise skip them.
        all_non_null = F.least(
            F.lit(True), *[F.col(name).isNotNull() for name in columns]
        )
        return F.hll_sketch_agg(F.when(all_non_null, F.xxhash64(*columns)), SKETCH_BITS)

    sketches = results.groupBy("division").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.hll_union(build_sketch("home_team"), build_sketch("away_team")).alias(
            "teams"
        ),
        build_sketch(*TEAM_COLUMNS).alias("pairings"),
    )
    merge_aggs = [
        F.min("first_season").alias("first_season"),
        F.max("last_season").alias("last_season"),
        F.hll_sketch_estimate(F.hll_union_agg("teams")).alias("team_count"),
        F.hll_sketch_estimate(F.hll_union_agg("pairings")).alias("pairing_count"),
    ]
    counts_by_grain = {
        "division": sketches.groupBy("division").agg(*merge_aggs),
        "all": sketches.agg(*merge_aggs),
    }
    return union_all(
        counts.select(F.lit(grain).alias("grain"), "*")
        for grain, counts in counts_by_grain.items()
    )


def compute_baseline_errors(matches: DataFrame) -> DataFrame:
    """Compute RMSE and MAE on usable matches for five baselines that a trained forest must beat.

    A single pass aggregates the matches by side, division and goal count. The overall and division mean
    baselines are then evaluated from those aggregates, without rescanning the matches.
    """

    def build_side_struct(side: str) -> Column:
        predictions = [
            (
                (
                    F.col(f"{side}_scored_{suffix}")
                    + F.col(f"{OPPONENT[side]}_conceded_{suffix}")
                )
                / 2
            ).alias(name)
            for name, suffix in AVERAGE_BASELINES.items()
        ]
        return F.struct(
            F.lit(side).alias("side"),
            F.col(GOAL_COLUMNS[side]).cast("double").alias("goals"),
            *predictions,
        )

    def sum_errors(baseline: str) -> Column:
        abs_error = F.abs(F.col(baseline) - F.col("goals"))
        return F.struct(
            F.sum(abs_error * abs_error).alias("squared"),
            F.sum(abs_error).alias("absolute"),
        ).alias(baseline)

    def mean_baseline_errors(*keys: str) -> Column:
        window = Window.partitionBy(*keys)
        count = F.col("matches")
        abs_error = F.abs(
            F.sum(count * F.col("goals")).over(window) / F.sum(count).over(window)
            - F.col("goals")
        )
        return F.struct(
            (count * abs_error * abs_error).alias("squared"),
            (count * abs_error).alias("absolute"),
        )

    mean_baselines = {
        "overall_mean": mean_baseline_errors("side"),
        "division_mean": mean_baseline_errors("side", "division"),
    }
    match_count = F.sum("matches")
    return (
        matches.select("division", F.inline(F.array(*map(build_side_struct, SIDES))))
        .groupBy("side", "division", "goals")
        .agg(F.count("*").alias("matches"), *map(sum_errors, AVERAGE_BASELINES))
        .withColumns(mean_baselines)
        .unpivot(
            ["side", "matches"],
            [*mean_baselines, *AVERAGE_BASELINES],
            "baseline",
            "errors",
        )
        .groupBy("side", "baseline")
        .agg(
            match_count.alias("match_count"),
            F.sqrt(F.sum("errors.squared") / match_count).alias("rmse"),
            (F.sum("errors.absolute") / match_count).alias("mae"),
        )
    )


def compute_odds_calibration(results: DataFrame) -> DataFrame:
    """Compare observed outcome frequency with implied probability for each market and odds bucket."""
    markets = [
        F.struct(
            F.lit(market).alias("market"),
            F.col(odds_column).alias("odds"),
            (match_result("fthg", "ftag") == RESULT_CODES[market])
            .cast("int")
            .alias("hit"),
        )
        for market, odds_column in MARKET_ODDS.items()
    ]
    matches = (
        results.filter(has_score())
        .select("match_id", *GOAL_COLUMNS.values(), *MARKET_ODDS.values())
        .distinct()
    )
    return (
        matches.select(*GOAL_COLUMNS.values(), F.inline(F.array(*markets)))
        .filter(is_price("odds"))
        .groupBy("market", odds_bucket("odds").alias("odds_bucket"))
        .agg(
            F.count("*").alias("match_count"),
            F.avg("hit").alias("hit_share"),
            F.avg(1 / F.col("odds")).alias("implied_chance"),
            F.avg("fthg").alias("mean_home_goals"),
            F.avg("ftag").alias("mean_away_goals"),
        )
    )
