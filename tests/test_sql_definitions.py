"""Tests that each query with a SQL definition exactly matches DuckDB's result, including on edge-case rows."""

import pytest

from goalcast.queries import (
    encoding,
    evaluation,
    features,
    ingest,
    profiling,
    results,
    scoring,
    streams,
)
from tests.support import assert_matches_sql

SQL_DEFINITIONS = {
    ingest.league_season_scan: ingest.LISTED_MATCHES_SQL,
    ingest.csv_scan: ingest.DELIVERED_MATCHES_SQL,
    ingest.drop_malformed: ingest.SURVIVING_RECORDS_SQL,
    ingest.malformed_records: ingest.MALFORMED_RECORDS_SQL,
    ingest.league_file_check: ingest.FILE_REPORT_SQL,
    ingest.csv_column_types: ingest.COLUMN_TYPES_SQL,
    ingest.project_matches: ingest.FILE_LAYOUT_SQL,
    ingest.union_matches: ingest.ALL_MATCHES_SQL,
    ingest.json_fixture_scan: ingest.REQUESTED_FIXTURES_SQL,
    results.clean_results: results.CLEAN_RESULTS_SQL,
    results.match_date: results.MATCH_DATES_SQL,
    results.match_result: results.MATCH_RESULTS_SQL,
    results.results_preview: results.RESULTS_PREVIEW_SQL,
    results.schedule_conflicts: results.SCHEDULE_CONFLICTS_SQL,
    results.team_name_variants: results.NAME_VARIANTS_SQL,
    results.repair_results: results.REPAIRED_RESULTS_SQL,
    results.competition_groups: results.COMPETITION_GROUPS_SQL,
    results.upsert_results: results.CORRECTED_RESULTS_SQL,
    results.league_table: results.LEAGUE_TABLE_SQL,
    features.form_overall: features.FORM_OVERALL_SQL,
    features.form_venue: features.FORM_VENUE_SQL,
    features.season_goals_overall: features.SEASON_GOALS_OVERALL_SQL,
    features.season_goals_venue: features.SEASON_GOALS_VENUE_SQL,
    features.recent_goals_overall: features.RECENT_GOALS_OVERALL_SQL,
    features.recent_goals_venue: features.RECENT_GOALS_VENUE_SQL,
    features.promoted_flags: features.PROMOTED_FLAGS_SQL,
    features.fixture_features: features.FIXTURE_FEATURES_SQL,
    features.warmup_filter: features.WARMED_UP_MATCHES_SQL,
    features.build_feature_files: features.FEATURE_ROWS_SQL,
    features.refresh_features: features.CHANGED_AVERAGES_SQL,
    encoding.category_vocabulary: encoding.ARCHIVE_VOCABULARIES_SQL,
    encoding.indexer_roundtrip: encoding.INDEXED_FIXTURES_SQL,
    encoding.index_matches: encoding.INDEXED_MATCHES_SQL,
    encoding.index_teams: encoding.TEAM_INDEXES_SQL,
    encoding.index_result: encoding.RESULT_INDEXES_SQL,
    encoding.index_division: encoding.DIVISION_INDEXES_SQL,
    encoding.unseen_division_policy: encoding.POLICY_OUTCOMES_SQL,
    encoding.index_column: encoding.AWAY_TEAM_INDEXES_SQL,
    encoding.assemble_features: encoding.FEATURE_VECTORS_SQL,
    encoding.assemble_extended_features: encoding.EXTENDED_VECTORS_SQL,
    encoding.assemble_odds_features: encoding.ODDS_VECTORS_SQL,
    encoding.bucketize_odds: encoding.ODDS_BUCKETS_SQL,
    encoding.label_projection: encoding.GOAL_LABELS_SQL,
    encoding.placeholder_labels: encoding.PLACEHOLDER_LABELS_SQL,
    scoring.predict: scoring.PREDICTIONS_SQL,
    scoring.request_validation: scoring.REQUEST_STATUS_SQL,
    scoring.encode_fixtures: scoring.ENCODED_FIXTURES_SQL,
    scoring.unseen_labels: scoring.UNSEEN_LABELS_SQL,
    scoring.explain_predictions: scoring.SCORE_BREAKDOWN_SQL,
    scoring.score_matches: scoring.ARCHIVE_SCORES_SQL,
    scoring.projected_points: scoring.PROJECTED_POINTS_SQL,
    scoring.forest_size_curve: scoring.SIZE_CURVE_SQL,
    scoring.tree_outline: scoring.TREE_OUTLINE_SQL,
    scoring.feature_importance: scoring.FEATURE_IMPORTANCE_SQL,
    evaluation.round_scores: evaluation.ROUNDED_SCORES_SQL,
    evaluation.score_columns: evaluation.HOME_SCORES_SQL,
    evaluation.join_scores: evaluation.JOINED_SCORES_SQL,
    evaluation.join_scores_by_home_team: evaluation.SCORES_BY_HOME_TEAM_SQL,
    evaluation.prediction_json_sink: evaluation.BATCH_RESPONSES_SQL,
    evaluation.outcome_probabilities: evaluation.OUTCOME_CHANCES_SQL,
    evaluation.rmse: evaluation.HEADLINE_ERROR_SQL,
    evaluation.regression_metrics: evaluation.REGRESSION_METRICS_SQL,
    evaluation.error_by_division_season: evaluation.ERROR_BREAKDOWN_SQL,
    evaluation.compare_model_versions: evaluation.HEAD_TO_HEAD_SQL,
    evaluation.goal_calibration: evaluation.CALIBRATION_SQL,
    evaluation.result_confusion: evaluation.RESULT_CONFUSION_SQL,
    evaluation.worst_misses: evaluation.WORST_MISSES_SQL,
    evaluation.model_versus_odds: evaluation.BRIER_SCORES_SQL,
    evaluation.betting_backtest: evaluation.BETTING_RETURNS_SQL,
    profiling.match_preview: profiling.MATCH_PREVIEW_SQL,
    profiling.feature_profile: profiling.FEATURE_PROFILE_SQL,
    profiling.feature_drift: profiling.FEATURE_DRIFT_SQL,
    profiling.supplied_feature_audit: profiling.FEATURE_AUDIT_SQL,
    profiling.baseline_errors: profiling.BASELINE_ERRORS_SQL,
    profiling.odds_bucket_outcomes: profiling.BUCKET_OUTCOMES_SQL,
    streams.predict_stream: scoring.PREDICTIONS_SQL,
    streams.stream_request_traffic: streams.HOURLY_TRAFFIC_SQL,
    streams.stream_league_files: streams.FILE_TOTALS_SQL,
    streams.stream_result_upserts: results.CORRECTED_RESULTS_SQL,
    streams.stream_team_form: streams.CURRENT_FORM_SQL,
    streams.stream_error_monitor: streams.DAILY_ERRORS_SQL,
    streams.stream_fixture_forecasts: streams.FIXTURE_FORECASTS_SQL,
}


@pytest.mark.parametrize("query", SQL_DEFINITIONS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, odd_dir, query):
    rows = query(spark, odd_dir).toArrow()
    assert len(rows) > 0
    assert_matches_sql(rows, odd_dir, SQL_DEFINITIONS[query])
