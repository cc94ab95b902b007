"""Backtest logged predictions against bookmaker odds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalcast.columns import MARKET_ODDS, ODDS_COLUMNS
from goalcast.functions.dates import parse_match_date
from goalcast.functions.football import RESULT_CODES, has_score, match_result
from goalcast.functions.numbers import all_finite, is_finite
from goalcast.functions.poisson import MAX_EXPECTED_GOALS, result_probabilities
from goalcast.functions.reuse import with_pushdown_barrier
from goalcast.operators.estimates import pivot_sides
from goalcast.sources.scratch import materialize


def betting_backtest(estimates: DataFrame, results: DataFrame) -> DataFrame:
    """Backtest a one-unit bet on every outcome where probability times odds exceeds 1, per model and season.

    Only predictions made before the match day are used. The balance starts each season at 0 and is updated once per
    match day, and `max_drawdown` is its largest peak-to-trough decline. Only the daily aggregates are sorted.
    """
    bets = {
        market: F.col(f"chances.{market}_chance") * F.col(odds) > 1
        for market, odds in MARKET_ODDS.items()
    }
    wins = {
        market: bet & (F.col("result") == RESULT_CODES[market])
        for market, bet in bets.items()
    }
    payout = F.coalesce(
        *[F.when(wins[market], F.col(odds)) for market, odds in MARKET_ODDS.items()]
    )
    daily_totals = (
        _join_probabilities_with_odds(estimates, results)
        .groupBy("model_version", "season", "match_date")
        .agg(
            F.count("*").alias("match_count"),
            sum(F.count_if(bet) for bet in bets.values()).alias("bet_count"),
            F.count(payout).alias("won_count"),
            F.zeroifnull(F.sum(payout)).alias("payout"),
        )
    )
    cumulative_window = Window.partitionBy("model_version", "season").orderBy(
        "match_date"
    )
    season_aggs = [
        F.sum(name).alias(name)
        for name in ("match_count", "bet_count", "won_count", "payout")
    ]
    return (
        daily_totals.withColumn(
            "balance",
            F.sum(F.col("payout") - F.col("bet_count")).over(cumulative_window),
        )
        .withColumn(
            "fall",
            F.greatest(F.max("balance").over(cumulative_window), F.lit(0.0))
            - F.col("balance"),
        )
        .groupBy("model_version", "season")
        .agg(*season_aggs, F.max("fall").alias("max_drawdown"))
    )


def _join_probabilities_with_odds(
    estimates: DataFrame, results: DataFrame
) -> DataFrame:
    """Join played matches with valid odds to each model's `chances`, from its latest predictions before match day."""
    matches = materialize(
        results.filter(
            has_score() & all_finite(*ODDS_COLUMNS) & (F.least(*ODDS_COLUMNS) > 1)
        )
        .withColumn("match_date", parse_match_date("match_date"))
        .select(
            "match_id",
            "season",
            "match_date",
            *ODDS_COLUMNS,
            match_result("fthg", "ftag").alias("result"),
        )
        .distinct()
    )
    keys = ["model_version", *matches.columns]
    latest_predictions = (
        estimates.filter(is_finite("prediction"))
        .join(matches, "match_id")
        .filter(F.to_date("scored_at") < F.col("match_date"))
        .groupBy(*keys, "side")
        .agg(
            F.max_by("prediction", F.struct("scored_at", "batch_id")).alias(
                "prediction"
            )
        )
        .filter(F.col("prediction").between(0, MAX_EXPECTED_GOALS))
    )
    probabilities = result_probabilities(
        F.col("home_prediction"), F.col("away_prediction")
    )
    return pivot_sides(latest_predictions, keys, ["prediction"]).withColumn(
        "chances", with_pushdown_barrier(probabilities)
    )
