"""Queries that profile the data before model training."""

from pyspark.sql import DataFrame, SparkSession

from goalcast.columns import (
    FEATURES,
    GOAL_AVERAGES,
    GOAL_COLUMNS,
    NUMERIC_FEATURES,
    MODEL_FEATURES,
    OPPONENT,
    SIDES,
    TEAM_COLUMNS,
)
from goalcast.operators import profiling
from goalcast.operators.features import audit_supplied_features
from goalcast.operators.ordering import preview
from goalcast.operators.vectors import filter_usable_matches
from goalcast.queries import sql_parts as sql
from goalcast.sources.request_json import parse_fixtures
from goalcast.sources.tables import read_table


def _read_archive(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "training_matches")
        .select("match_id", *columns)
        .distinct()
    )


def _unpivot_features_sql(rows: str, features: tuple[str, ...]) -> str:
    return f"""(SELECT *, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (SELECT *, unnest({list(features)}) AS feature_name, unnest([{", ".join(features)}]::DOUBLE[]) AS raw
          FROM {rows})
    RIGHT JOIN (SELECT unnest({list(features)}) AS feature_name) USING (feature_name))"""


def match_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 200 archived matches, ordered by `match_id`."""
    preview_columns = ["division", "match_date", *TEAM_COLUMNS, *GOAL_COLUMNS.values()]
    matches = read_table(spark, data_dir, "training_matches").select(
        "match_id", *preview_columns
    )
    return preview(matches, "match_id", 200).select(
        "match_id", "row_no", *preview_columns
    )


MATCH_PREVIEW_SQL = """
SELECT match_id, (row_number() OVER (ORDER BY match_id))::INT AS row_no, division, match_date, home_team, away_team,
       fthg, ftag
FROM (SELECT DISTINCT * FROM training_matches) QUALIFY row_no <= 200"""


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing value counts, summary statistics and correlation with goals for the 22 supplied features."""
    return profiling.profile_features(
        _read_archive(spark, data_dir, *GOAL_COLUMNS.values(), *FEATURES)
    )


_CORRELATION_EXPRS = ", ".join(
    f"nullif(corr(x, {goals}) FILTER ({goals} >= 0), 'NaN'::DOUBLE) AS {side}_goals_corr"
    for side, goals in GOAL_COLUMNS.items()
)

FEATURE_PROFILE_SQL = f"""
SELECT feature_name, count(x) AS value_count, count(match_id) - count(x) AS missing_count, min(x) AS min_value,
       max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_value, {_CORRELATION_EXPRS}
FROM {_unpivot_features_sql("(SELECT DISTINCT * FROM training_matches)", FEATURES)} GROUP BY ALL"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the archive and prediction requests using the Kolmogorov-Smirnov distance."""
    fixtures = parse_fixtures(read_table(spark, data_dir, "prediction_requests"))
    return profiling.compute_feature_drift(
        _read_archive(spark, data_dir, *NUMERIC_FEATURES), fixtures
    )


FEATURE_DRIFT_SQL = f"""
WITH {sql.FIXTURES_CTE},
pooled AS (
    SELECT feature_name, x, x AS trained, NULL AS asked
    FROM {_unpivot_features_sql("(SELECT DISTINCT * FROM training_matches)", NUMERIC_FEATURES)}
    UNION ALL SELECT feature_name, x, NULL, x FROM {_unpivot_features_sql("fixtures", NUMERIC_FEATURES)}),
gaps AS (
    SELECT *, count(trained) OVER below / nullif(count(trained) OVER whole, 0)
              - count(asked) OVER below / nullif(count(asked) OVER whole, 0) AS gap
    FROM pooled WINDOW whole AS (PARTITION BY feature_name), below AS (PARTITION BY feature_name ORDER BY x))
SELECT feature_name, count(trained) AS training_count, count(asked) AS request_count, avg(trained) AS training_mean,
       avg(asked) AS request_mean, max(abs(gap)) AS ks_distance
FROM gaps GROUP BY ALL"""


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate edges that split each goal average into the random forest's 32 bins."""
    return profiling.compute_bin_edges(_read_archive(spark, data_dir, *GOAL_AVERAGES))


def supplied_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplied three-match rolling features that differ from values recomputed from the archive."""
    return audit_supplied_features(read_table(spark, data_dir, "training_matches"))


_FEATURE_COMPARISON_SQL = " UNION ALL ".join(
    f"""SELECT match_id, '{name}' AS feature_name, CASE WHEN isfinite(m.{name}) THEN m.{name} END AS supplied_value,
           d.{name} AS expected_value
    FROM played m JOIN played_described d USING (match_id)
    WHERE d.{name.partition("_")[0]}_prior_{"venue" if "venue" in name else "overall"} >= 3"""
    for name in FEATURES
    if "_form_" in name or name.endswith("_l3")
)

FEATURE_AUDIT_SQL = f"""
WITH {sql.played_cte("training_matches")}, {sql.features_cte()}
SELECT * FROM ({_FEATURE_COMPARISON_SQL}) WHERE supplied_value IS NULL OR abs(supplied_value - expected_value) > 0.005"""


def approx_team_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct teams and pairings per division, to size vocabularies before training."""
    return profiling.estimate_team_counts(read_table(spark, data_dir, "match_results"))


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE for the naive baselines that a trained model should outperform."""
    matches = filter_usable_matches(read_table(spark, data_dir, "training_matches"))
    return profiling.compute_baseline_errors(
        matches.select("match_id", *GOAL_COLUMNS.values(), *MODEL_FEATURES).distinct()
    )


def _baseline_residuals_sql(side: str) -> str:
    goals = GOAL_COLUMNS[side]
    baseline_exprs = {
        "overall_mean": f"avg({goals}) OVER ()",
        "division_mean": f"avg({goals}) OVER (PARTITION BY division)",
        **{
            name: f"({side}_scored_{suffix} + {OPPONENT[side]}_conceded_{suffix}) / 2"
            for name, suffix in profiling.AVERAGE_BASELINES.items()
        },
    }
    return " UNION ALL ".join(
        f"SELECT '{side}' AS side, '{name}' AS baseline, {prediction} - {goals} AS miss FROM usable"
        for name, prediction in baseline_exprs.items()
    )


BASELINE_ERRORS_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT side, baseline, count(*) AS match_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM ({" UNION ALL ".join(map(_baseline_residuals_sql, SIDES))}) GROUP BY ALL"""


def odds_bucket_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each odds bucket's hit rate, implied probability and mean goals, to assess its value as a feature."""
    return profiling.compute_odds_calibration(
        read_table(spark, data_dir, "match_results")
    )


BUCKET_OUTCOMES_SQL = f"""
SELECT market, {sql.odds_bucket("odds")} AS odds_bucket, count(*) AS match_count, avg(hit::INT) AS hit_share,
       avg(1 / odds) AS implied_chance, avg(fthg) AS mean_home_goals, avg(ftag) AS mean_away_goals
FROM (SELECT fthg, ftag, unnest(['home', 'draw', 'away']) AS market,
             unnest([home_win_odds, draw_odds, away_win_odds]) AS odds,
             unnest([fthg > ftag, fthg = ftag, fthg < ftag]) AS hit
      FROM (SELECT DISTINCT * FROM match_results) WHERE fthg >= 0 AND ftag >= 0)
WHERE isfinite(odds) AND odds >= 1 GROUP BY 1, 2"""
