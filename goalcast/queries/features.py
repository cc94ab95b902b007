"""Queries that derive pre-match features from the raw results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalcast.columns import (
    FEATURES,
    NUMERIC_FEATURES,
    MATCH_COLUMNS,
    SIDES,
    home_away_columns,
)
from goalcast.operators import features
from goalcast.plans import features as jobs
from goalcast.queries import sql_parts as sql
from goalcast.sources.scratch import new_scratch_path
from goalcast.sources.tables import read_table, table_path

_MATCH_FEATURES_CTE = f"WITH {sql.played_cte()}, {sql.features_cte()}"
_MIN_HISTORY_PREDICATE = "least(home_prior_overall, away_prior_overall) >= 3 AND least(home_prior_venue, away_prior_venue) >= 1"


def _load_match_history(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    return features.compute_match_history(
        read_table(spark, data_dir, "match_results"), *measures
    )


def _history_sql(*measures: str) -> str:
    return f"{_MATCH_FEATURES_CTE} SELECT match_id, {', '.join(home_away_columns(*measures))} FROM played_described"


def form_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's form: the fraction of available points won in its last three matches."""
    return _load_match_history(spark, data_dir, "form_overall")


FORM_OVERALL_SQL = _history_sql("form_overall")


def form_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute form over the home side's last three home matches and the away side's last three away matches."""
    return _load_match_history(spark, data_dir, "form_venue")


FORM_VENUE_SQL = _history_sql("form_venue")


def season_goals_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's season-to-date mean goals scored and conceded."""
    return _load_match_history(spark, data_dir, "scored_overall", "conceded_overall")


SEASON_GOALS_OVERALL_SQL = _history_sql("scored_overall", "conceded_overall")


def season_goals_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season-to-date mean goals over the home side's home matches and the away side's away matches."""
    return _load_match_history(spark, data_dir, "scored_venue", "conceded_venue")


SEASON_GOALS_VENUE_SQL = _history_sql("scored_venue", "conceded_venue")


def recent_goals_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's mean goals scored and conceded over its last three matches."""
    return _load_match_history(
        spark, data_dir, "scored_overall_l3", "conceded_overall_l3"
    )


RECENT_GOALS_OVERALL_SQL = _history_sql("scored_overall_l3", "conceded_overall_l3")


def recent_goals_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean goals over the home side's last three home matches and the away side's last three away matches."""
    return _load_match_history(spark, data_dir, "scored_venue_l3", "conceded_venue_l3")


RECENT_GOALS_VENUE_SQL = _history_sql("scored_venue_l3", "conceded_venue_l3")


def warmup_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches where both teams have enough history for reliable features, with their prior match counts."""
    eligible_matches = features.filter_by_min_history(
        _load_match_history(spark, data_dir, "prior_overall", "prior_venue")
    )
    return eligible_matches.select(
        "match_id",
        *[
            F.col(f"{side}_prior_overall").cast("int").alias(f"{side}_prior")
            for side in SIDES
        ],
        *[
            F.col(f"{side}_prior_venue").cast("int").alias(f"{side}_venue_prior")
            for side in SIDES
        ],
    )


WARMED_UP_MATCHES_SQL = f"""{_MATCH_FEATURES_CTE}
SELECT match_id, home_prior_overall::INT AS home_prior, away_prior_overall::INT AS away_prior,
       home_prior_venue::INT AS home_venue_prior, away_prior_venue::INT AS away_venue_prior
FROM played_described WHERE {_MIN_HISTORY_PREDICATE}"""


def promoted_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each side is new to the division this season, applying manual overrides."""
    overrides = read_table(spark, data_dir, "promotion_overrides")
    return features.compute_promoted_flags(
        read_table(spark, data_dir, "match_results"), overrides
    )


_PROMOTED_FLAG_TEMPLATE = """coalesce(
    (SELECT max(promoted) FROM promotion_overrides o
     WHERE promoted IN (0, 1) AND o.team = {0}_team AND o.division = m.division AND o.season = m.season),
    m.{0}_promoted) AS {0}_promoted"""

PROMOTED_FLAGS_SQL = f"{_MATCH_FEATURES_CTE} SELECT match_id, {sql.format_list(_PROMOTED_FLAG_TEMPLATE, SIDES)} FROM played_described m"


def build_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the league feature files for training from the raw results and return their rows."""
    return jobs.build_feature_files(
        spark,
        table_path(data_dir, "match_results"),
        new_scratch_path(spark, "features"),
    )


FEATURE_ROWS_SQL = f"""{_MATCH_FEATURES_CTE}
SELECT {", ".join(MATCH_COLUMNS)}, {sql.result("fthg", "ftag")} AS ftr, {", ".join(FEATURES)}
FROM played_described WHERE {_MIN_HISTORY_PREDICATE}"""


def fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 18 numeric features of each upcoming fixture as of its match date."""
    results_path = table_path(data_dir, "match_results")
    fixtures_path = table_path(data_dir, "upcoming_fixtures")
    enriched_fixtures = jobs.build_fixture_requests(
        spark, results_path, fixtures_path, new_scratch_path(spark, "fixtures")
    )
    return enriched_fixtures.select("match_id", *NUMERIC_FEATURES)


FIXTURE_FEATURES_SQL = f"""
WITH {sql.played_cte()}, {sql.UPCOMING_CTE} SELECT match_id, {", ".join(NUMERIC_FEATURES)} FROM upcoming_described"""


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge result corrections into the stored features and return the matches whose season averages changed."""
    results_path = table_path(data_dir, "match_results")
    updates_path = table_path(data_dir, "result_updates")
    return jobs.refresh_features(
        spark, results_path, updates_path, new_scratch_path(spark, "features")
    )


CHANGED_AVERAGES_SQL = f"""{_MATCH_FEATURES_CTE},
{sql.CORRECTED_CTE}, {sql.played_cte("corrected", "standing")}, {sql.features_cte("standing", "standing")}
SELECT coalesce(b.match_id, a.match_id) AS match_id,
       CASE WHEN b.match_id IS NULL THEN 'added' WHEN a.match_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       {sql.format_list("a.{}", jobs.SEASON_AVERAGES)}
FROM played_described b FULL JOIN standing_described a ON a.match_id = b.match_id
WHERE {" OR ".join(f"a.{name} IS DISTINCT FROM b.{name}" for name in ["match_id", *jobs.SEASON_AVERAGES])}"""
