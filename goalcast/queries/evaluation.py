"""Queries that format and evaluate the logged predictions of earlier models."""

from pyspark.sql import DataFrame, SparkSession

from goalcast.columns import LEAGUE_KEYS, MARKET_ODDS, ODDS_COLUMNS, TEAM_COLUMNS
from goalcast.functions.numbers import round_score
from goalcast.operators import betting, estimates, evaluation
from goalcast.plans.predict import export_responses
from goalcast.queries import sql_parts as sql
from goalcast.sources.scratch import new_scratch_path
from goalcast.sources.tables import read_table, table_path

_SIDE_SCORES_CTE = f"""
scores AS (SELECT DISTINCT *, {sql.round_half_up("prediction")} AS score FROM goal_estimates),
h AS (SELECT * FROM scores WHERE side = 'home'), a AS (SELECT * FROM scores WHERE side = 'away')"""
_LABELLED_MATCHES_CTE = f"""{sql.LABELLED_CTE},
matches AS (
    SELECT h.*, h.prediction AS home_mean, a.prediction AS away_mean
    FROM labelled h JOIN labelled a USING (model_version, match_id) WHERE h.side = 'home' AND a.side = 'away')"""
_PLAUSIBLE_MEANS_PREDICATE = " AND ".join(
    f"isfinite({mean}) AND {mean} BETWEEN 0 AND 20"
    for mean in ("home_mean", "away_mean")
)
_OUTCOME_CONDITIONS = {"home": "{h} > {a}", "draw": "{h} = {a}", "away": "{h} < {a}"}


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "goal_estimates")


def _read_labelled_estimates(
    spark: SparkSession, data_dir: str, *details: str
) -> DataFrame:
    return estimates.label_estimates(
        _read_prediction_log(spark, data_dir),
        read_table(spark, data_dir, "match_results"),
        *details,
    )


def round_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each logged prediction half up to two decimals, as it would be published."""
    score = round_score("prediction").alias("score")
    return (
        _read_prediction_log(spark, data_dir)
        .select("batch_id", "match_id", "side", score)
        .distinct()
    )


ROUNDED_SCORES_SQL = (
    f"WITH {_SIDE_SCORES_CTE} SELECT batch_id, match_id, side, score FROM scores"
)


def score_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams and the home score for each prediction logged by the home model."""
    return estimates.get_side_scores(_read_prediction_log(spark, data_dir), "home")


HOME_SCORES_SQL = f"""
WITH {_SIDE_SCORES_CTE} SELECT batch_id, match_id, home_team, away_team, score AS home_team_score FROM h"""


def join_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the separately logged home and away scores into one rounded prediction per batch and match."""
    return estimates.join_scores(_read_prediction_log(spark, data_dir))


JOINED_SCORES_SQL = f"""
WITH {_SIDE_SCORES_CTE}
SELECT batch_id, match_id, if(h.side IS NULL, a.home_team, h.home_team) AS home_team, h.away_team,
       h.score AS home_team_score, a.score AS away_team_score
FROM h FULL JOIN a USING (batch_id, match_id)"""


def join_scores_by_home_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join home and away scores on batch and home team, flagging pairs whose match IDs differ."""
    return estimates.join_scores_by_home_team(_read_prediction_log(spark, data_dir))


SCORES_BY_HOME_TEAM_SQL = f"""
WITH {_SIDE_SCORES_CTE}
SELECT batch_id, h.match_id AS home_match_id, a.match_id AS away_match_id, home_team, h.away_team,
       h.score AS home_team_score, a.score AS away_team_score, (h.match_id <> a.match_id) IS TRUE AS mixed_up
FROM h FULL JOIN a USING (batch_id, home_team)"""


def prediction_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON response per logged batch and read the output back."""
    return export_responses(
        spark,
        table_path(data_dir, "goal_estimates"),
        new_scratch_path(spark, "responses"),
    )


BATCH_RESPONSES_SQL = f"""
WITH {_SIDE_SCORES_CTE},
answered AS (
    SELECT batch_id, list({{homeTeam: h.home_team, awayTeam: h.away_team,
                           homeTeamScore: h.score, awayTeamScore: a.score}}
                          ORDER BY match_id) AS predictions
    FROM h JOIN a USING (batch_id, match_id) WHERE h.score IS NOT NULL AND a.score IS NOT NULL GROUP BY ALL)
SELECT batch_id, coalesce(len(predictions), 0) AS prediction_count,
       to_json({{predictions: coalesce(predictions, [])}})::VARCHAR AS response
FROM (SELECT DISTINCT batch_id FROM goal_estimates) LEFT JOIN answered USING (batch_id)"""


def outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Poisson probabilities of each result and of over 2.5 goals from the logged expected goals."""
    return estimates.compute_outcome_probabilities(
        _read_prediction_log(spark, data_dir)
    )


_PROBABILITY_EXPRS = ", ".join(
    f"{sql.poisson_probability(condition, 'home_mean', 'away_mean')} AS {name}_chance"
    for name, condition in (_OUTCOME_CONDITIONS | {"over": "{h} + {a} >= 3"}).items()
)

OUTCOME_CHANCES_SQL = f"""
WITH {_SIDE_SCORES_CTE}
SELECT batch_id, match_id, {_PROBABILITY_EXPRS}
FROM (SELECT batch_id, match_id, h.prediction AS home_mean, a.prediction AS away_mean
      FROM h JOIN a USING (batch_id, match_id))
WHERE {_PLAUSIBLE_MEANS_PREDICATE}"""


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error of each model version across both sides."""
    metrics = evaluation.regression_metrics(
        _read_labelled_estimates(spark, data_dir), by=["model_version"]
    )
    return metrics.select("model_version", "match_count", "rmse")


HEADLINE_ERROR_SQL = f"""
WITH {sql.LABELLED_CTE}
SELECT model_version, count(*) AS match_count, sqrt(avg(miss * miss)) AS rmse FROM labelled GROUP BY ALL"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MSE, MAE and R squared per model version and side."""
    return evaluation.regression_metrics(_read_labelled_estimates(spark, data_dir))


REGRESSION_METRICS_SQL = f"""
WITH {sql.LABELLED_CTE}
SELECT model_version, side, count(*) AS match_count, sqrt(avg(miss * miss)) AS rmse, avg(miss * miss) AS mse,
       avg(abs(miss)) AS mae, 1 - avg(miss * miss) / nullif(var_pop(goals), 0) AS r2
FROM labelled GROUP BY ALL"""


def error_by_division_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's error and bias by division and season, with rollup subtotals."""
    return evaluation.error_by_division_season(
        _read_labelled_estimates(spark, data_dir, *LEAGUE_KEYS)
    )


ERROR_BREAKDOWN_SQL = f"""
WITH {sql.LABELLED_CTE}
SELECT model_version, side,
       CASE grouping(division, season) WHEN 0 THEN 'season' WHEN 1 THEN 'division' ELSE 'all' END AS grain,
       division, season, count(*) AS match_count, avg(prediction) AS mean_prediction, avg(goals) AS mean_goals,
       sqrt(avg(miss * miss)) AS rmse
FROM labelled GROUP BY model_version, side, ROLLUP (division, season)"""


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of model versions on the matches that both scored."""
    return evaluation.compare_versions(_read_labelled_estimates(spark, data_dir))


HEAD_TO_HEAD_SQL = f"""
WITH {sql.LABELLED_CTE}
SELECT side, a.model_version AS version_a, b.model_version AS version_b, count(*) AS match_count,
       sqrt(avg(a.miss ** 2)) AS rmse_a, sqrt(avg(b.miss ** 2)) AS rmse_b,
       count(*) FILTER (abs(a.miss) < abs(b.miss)) AS a_closer, count(*) FILTER (abs(b.miss) < abs(a.miss)) AS b_closer,
       stddev_samp(a.miss ** 2 - b.miss ** 2) / sqrt(count(*)) AS gap_std_error
FROM labelled a JOIN labelled b USING (match_id, side) WHERE a.model_version < b.model_version GROUP BY ALL"""


def goal_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing mean predicted and actual goals in each prediction bucket."""
    return evaluation.goal_calibration(_read_labelled_estimates(spark, data_dir))


CALIBRATION_SQL = f"""
WITH {sql.LABELLED_CTE}
SELECT model_version, side, greatest(0, least(16, floor(4 * prediction)))::INT AS band, count(*) AS match_count,
       avg(prediction) AS mean_prediction, avg(goals) AS mean_goals, avg((goals = 0)::INT) AS goalless_share
FROM labelled GROUP BY ALL"""


def result_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model version's result confusion matrix and exact score counts, rounding to whole goals."""
    return evaluation.result_confusion_matrix(_read_labelled_estimates(spark, data_dir))


RESULT_CONFUSION_SQL = f"""
WITH {_LABELLED_MATCHES_CTE}
SELECT *, match_count / sum(match_count) OVER (PARTITION BY model_version) AS match_share
FROM (SELECT model_version, {sql.result("fthg", "ftag")} AS actual_result,
             {sql.result("round(home_mean)", "round(away_mean)")} AS predicted_result, count(*) AS match_count,
             count(*) FILTER (round(home_mean) = fthg AND round(away_mean) = ftag) AS exact_scores
      FROM matches GROUP BY ALL)"""


def worst_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest absolute errors per model version and division."""
    return evaluation.largest_errors(
        _read_labelled_estimates(spark, data_dir, "division", *TEAM_COLUMNS)
    ).select(
        "model_version",
        "division",
        "miss_rank",
        "match_id",
        "side",
        *TEAM_COLUMNS,
        "goals",
        "prediction",
        "abs_error",
    )


WORST_MISSES_SQL = f"""
WITH {sql.LABELLED_CTE}
SELECT model_version, division,
       (row_number() OVER (PARTITION BY model_version, division
                           ORDER BY abs(miss) DESC, match_id, side))::INT AS miss_rank,
       match_id, side, home_team, away_team, goals, prediction, abs(miss) AS abs_error
FROM labelled QUALIFY miss_rank <= 20"""


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each model version's absolute error, for use as prediction intervals."""
    return evaluation.error_quantiles(_read_labelled_estimates(spark, data_dir))


def model_versus_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's result probabilities with the bookmaker's implied probabilities by Brier score."""
    return evaluation.model_versus_odds(
        _read_labelled_estimates(spark, data_dir, "division", *ODDS_COLUMNS)
    )


def _brier_sql(probability_exprs: dict[str, str]) -> str:
    actual_outcomes = {
        name: condition.format(h="fthg", a="ftag")
        for name, condition in _OUTCOME_CONDITIONS.items()
    }
    return " + ".join(
        f"({probability} - ({actual_outcomes[name]})::INT) ** 2"
        for name, probability in probability_exprs.items()
    )


_MODEL_PROBABILITY_EXPRS = {
    name: sql.poisson_probability(outcome, "home_mean", "away_mean")
    for name, outcome in _OUTCOME_CONDITIONS.items()
}
_MARKET_PROBABILITY_EXPRS = {
    name: f"1 / {odds} / list_sum([{sql.format_list('1 / {}', ODDS_COLUMNS)}])"
    for name, odds in MARKET_ODDS.items()
}

BRIER_SCORES_SQL = f"""
WITH {_LABELLED_MATCHES_CTE}
SELECT model_version, division, count(*) AS match_count, avg({_brier_sql(_MODEL_PROBABILITY_EXPRS)}) AS model_brier,
       avg({_brier_sql(_MARKET_PROBABILITY_EXPRS)}) AS market_brier
FROM matches WHERE {_PLAUSIBLE_MEANS_PREDICATE} AND {sql.VALID_ODDS_PREDICATE}
GROUP BY model_version, division"""


def betting_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all bets with positive expected value, reporting payout and max drawdown per model version and season."""
    predictions, results = (
        read_table(spark, data_dir, table)
        for table in ("goal_estimates", "match_results")
    )
    return betting.betting_backtest(predictions, results)


_BET_EXPRS = {
    name: f"({_MODEL_PROBABILITY_EXPRS[name]} * {odds} > 1)::INT"
    for name, odds in MARKET_ODDS.items()
}
_WIN_EXPRS = {
    name: f"{name}_bet * ({outcome.format(h='fthg', a='ftag')})::INT"
    for name, outcome in _OUTCOME_CONDITIONS.items()
}

BETTING_RETURNS_SQL = f"""
WITH priced AS (
    SELECT DISTINCT match_id, season, {sql.parse_date("match_date")} AS day, fthg, ftag, {", ".join(ODDS_COLUMNS)}
    FROM match_results WHERE fthg >= 0 AND ftag >= 0 AND {sql.all_finite(ODDS_COLUMNS)} AND least({", ".join(ODDS_COLUMNS)}) > 1),
latest AS (
    SELECT model_version, side, prediction, priced.* FROM goal_estimates JOIN priced USING (match_id)
    WHERE isfinite(prediction) AND scored_at < day
    QUALIFY row_number() OVER (PARTITION BY model_version, match_id, side ORDER BY scored_at DESC, batch_id DESC) = 1),
bets AS (
    SELECT *, {", ".join(f"{bet} AS {name}_bet" for name, bet in _BET_EXPRS.items())}
    FROM (SELECT h.*, h.prediction AS home_mean, a.prediction AS away_mean
          FROM latest h JOIN latest a USING (model_version, match_id) WHERE h.side = 'home' AND a.side = 'away')
    WHERE {_PLAUSIBLE_MEANS_PREDICATE}),
days AS (
    SELECT model_version, season, day, count(*) AS matches, sum(home_bet + draw_bet + away_bet) AS stakes,
           sum({" + ".join(_WIN_EXPRS.values())}) AS wins,
           sum({" + ".join(f"{_WIN_EXPRS[name]} * {odds}" for name, odds in MARKET_ODDS.items())}) AS paid
    FROM bets GROUP BY ALL),
balances AS (SELECT *, sum(paid - stakes) OVER (PARTITION BY model_version, season ORDER BY day) AS balance FROM days)
SELECT model_version, season, sum(matches)::BIGINT AS match_count, sum(stakes)::BIGINT AS bet_count,
       sum(wins)::BIGINT AS won_count, sum(paid) AS payout, max(greatest(high, 0) - balance) AS max_drawdown
FROM (SELECT *, max(balance) OVER (PARTITION BY model_version, season ORDER BY day) AS high FROM balances)
GROUP BY ALL"""
