"""Queries that run a streaming job over all available data in a table and return its output."""

from pyspark.sql import DataFrame, SparkSession

from goalcast.columns import NUMERIC_FEATURES, SIDES, TEAM_COLUMNS, home_away_columns
from goalcast.plans.features import build_fixture_requests
from goalcast.plans.results import read_current_results, get_results_table
from goalcast.queries import sql_parts as sql
from goalcast.sources import versions
from goalcast.sources.scratch import new_scratch_path
from goalcast.sources.tables import table_path
from goalcast.streaming import error_monitor, league_files, predictions, results
from goalcast.streaming.runner import Pace, await_termination


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    base_path = new_scratch_path(spark, "stream")
    return f"{base_path}/output", f"{base_path}/checkpoint"


def predict_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming predict job and return its predictions, which match the batch job's."""
    output_path, checkpoint_path = _new_stream_paths(spark)
    requests_path = table_path(data_dir, "prediction_requests")
    await_termination(
        predictions.start_predictions(
            spark, requests_path, data_dir, output_path, checkpoint_path
        )
    )
    return predictions.read_predictions(spark, output_path)


def stream_fixture_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score upcoming fixtures with the stored model, streaming one JSON request file per division and date."""
    results_path = table_path(data_dir, "match_results")
    fixtures_path = table_path(data_dir, "upcoming_fixtures")
    requests_path = new_scratch_path(spark, "requests")
    fixtures_df = build_fixture_requests(
        spark, results_path, fixtures_path, requests_path, body_per_file=True
    ).dropna(subset=list(NUMERIC_FEATURES))
    source_path = f"{versions.get_latest(spark, requests_path).folder}/requests"
    pace = Pace.in_halves(
        fixtures_df.select("division", "match_date").distinct().count()
    )
    output_path, checkpoint_path = _new_stream_paths(spark)
    await_termination(
        predictions.start_predictions(
            spark,
            source_path,
            data_dir,
            output_path,
            checkpoint_path,
            pace,
            body_per_file=True,
        )
    )
    return predictions.read_predictions(
        spark,
        output_path,
        ["match_id", "division", *TEAM_COLUMNS, *home_away_columns("team_score")],
    )


FIXTURE_FORECASTS_SQL = f"""
WITH RECURSIVE {sql.STORED_LABELS_CTE}, {sql.played_cte()}, {sql.UPCOMING_CTE},
scorable AS (
    SELECT *, label_index AS division_index FROM upcoming_described JOIN divisions ON label = division
    WHERE {sql.all_finite(NUMERIC_FEATURES)}),
{sql.decision_paths_cte("scorable", "match_id, division, home_team, away_team")}
SELECT match_id, division, home_team, away_team,
       {sql.format_list(sql.round_half_up("avg(prediction) FILTER (side = '{0}')") + " AS {0}_team_score", SIDES)}
FROM paths WHERE is_leaf GROUP BY ALL"""


def stream_request_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of requests, rejections, fixtures and distinct callers."""
    output_path, checkpoint_path = _new_stream_paths(spark)
    requests_path = table_path(data_dir, "prediction_requests")
    await_termination(
        predictions.start_traffic_counts(
            spark, requests_path, data_dir, output_path, checkpoint_path
        )
    )
    return predictions.read_traffic(spark, output_path)


HOURLY_TRAFFIC_SQL = f"""
WITH {sql.ACCEPTED_CTE}, sizes AS (SELECT request_id, count(*) AS size FROM accepted GROUP BY ALL)
SELECT received_at::DATE AS request_day, hour(received_at)::INT AS request_hour, count(*) AS request_count,
       count(*) - count(size) AS rejected_count, coalesce(sum(size), 0)::BIGINT AS fixture_count,
       count(DISTINCT caller_id) AS caller_count
FROM bodies LEFT JOIN sizes USING (request_id) GROUP BY ALL"""


def stream_league_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream league files into the match table and return control totals per source file."""
    output_path, checkpoint_path = _new_stream_paths(spark)
    await_termination(
        league_files.start_loading(
            spark, table_path(data_dir, "league_files"), output_path, checkpoint_path
        )
    )
    return league_files.compute_control_totals(
        league_files.read_matches(spark, output_path)
    )


FILE_TOTALS_SQL = f"""
WITH {sql.LEAGUE_RECORDS_CTE}
SELECT file_path, season, count(*) AS record_count, coalesce(sum(fthg), 0)::BIGINT AS home_goals,
       coalesce(sum(ftag), 0)::BIGINT AS away_goals, count(DISTINCT home_team) AS home_team_count
FROM loaded GROUP BY ALL"""


def stream_result_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed corrections and return the results table, which matches the output of the batch merge."""
    output_path, checkpoint_path = _new_stream_paths(spark)
    results_path = table_path(data_dir, "match_results")
    updates_path = table_path(data_dir, "result_updates")
    await_termination(
        results.start_result_upserts(
            spark, results_path, updates_path, output_path, checkpoint_path
        )
    )
    return read_current_results(get_results_table(spark, output_path))


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the results and return each team's current form and goal averages."""
    output_path, checkpoint_path = _new_stream_paths(spark)
    await_termination(
        results.start_team_form(
            spark, table_path(data_dir, "match_results"), output_path, checkpoint_path
        )
    )
    return results.read_team_form(spark, output_path)


CURRENT_FORM_SQL = f"""
WITH {sql.played_cte()}
SELECT division, season, team, count(*) AS match_count, max(match_date) AS last_date,
       {sql.mean_half_even("sum(scored)", "count(*)")} AS scored_overall,
       {sql.mean_half_even("sum(conceded)", "count(*)")} AS conceded_overall,
       {sql.mean_half_even("sum(scored) FILTER (age <= 3)", "least(count(*), 3)")} AS scored_l3,
       {sql.mean_half_even("sum(conceded) FILTER (age <= 3)", "least(count(*), 3)")} AS conceded_l3,
       {sql.mean_half_even("sum(points) FILTER (age <= 3)", "3 * least(count(*), 3)")} AS form_l3
FROM (SELECT *, row_number() OVER (PARTITION BY division, season, team ORDER BY match_date DESC, match_id DESC) AS age
      FROM played_sides)
GROUP BY division, season, team"""


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream predictions and results, and return daily error metrics for each model."""
    output_path, checkpoint_path = _new_stream_paths(spark)
    estimates_path = table_path(data_dir, "goal_estimates")
    results_path = table_path(data_dir, "match_results")
    await_termination(
        error_monitor.start_error_monitor(
            spark, estimates_path, results_path, output_path, checkpoint_path
        )
    )
    return error_monitor.read_daily_errors(spark, output_path)


DAILY_ERRORS_SQL = """
WITH misses AS (
    SELECT model_version, side, scored_at::DATE AS scored_day, if(side = 'home', fthg, ftag) AS goals,
           CASE WHEN goals >= 0 THEN prediction - goals END AS miss
    FROM (SELECT DISTINCT * FROM goal_estimates) LEFT JOIN (SELECT DISTINCT * FROM match_results) USING (match_id)
    WHERE isfinite(prediction) AND side IN ('home', 'away'))
SELECT model_version, side, scored_day, count(miss) AS matched_count, count(*) - count(miss) AS waiting_count,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM misses GROUP BY ALL"""
