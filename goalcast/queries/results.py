"""Queries on the raw results feed."""

from pyspark.sql import DataFrame, SparkSession

from goalcast.operators import groups, ratings, results, standings
from goalcast.operators.ordering import preview
from goalcast.plans import results as jobs
from goalcast.queries import sql_parts as sql
from goalcast.sources.scratch import new_scratch_path
from goalcast.sources.tables import read_table, table_path

_RESULT_EXPR = (
    f"CASE WHEN fthg >= 0 AND ftag >= 0 THEN {sql.result('fthg', 'ftag')} END"
)


def clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated results with the parsed date, derived full-time result and validation status."""
    cleaned_df = jobs.clean_results(
        spark, table_path(data_dir, "match_results"), new_scratch_path(spark, "results")
    )
    return cleaned_df.select(
        "match_id", "season", "division", "match_date", "ftr", "ftr_differs", "status"
    )


CLEAN_RESULTS_SQL = f"""
WITH parsed AS (
    SELECT DISTINCT *, {sql.parse_date("match_date")} AS real_day, {_RESULT_EXPR} AS derived FROM match_results)
SELECT match_id, season, division, real_day AS match_date, derived AS ftr,
       derived IS NOT NULL AND derived IS DISTINCT FROM parsed.ftr AS ftr_differs,
       CASE WHEN real_day IS NULL THEN 'bad_date' WHEN (home_team <> away_team) IS NOT TRUE THEN 'bad_teams'
            WHEN derived IS NULL THEN 'bad_goals' ELSE 'played' END AS status
FROM parsed"""


def match_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw date string and the parsed date for each match."""
    classified_df = results.classify_results(
        read_table(spark, data_dir, "match_results")
    )
    return classified_df.select("match_id", "date_text", "match_date").distinct()


MATCH_DATES_SQL = f"""
SELECT DISTINCT match_id, r.match_date AS date_text, {sql.parse_date("r.match_date")} AS match_date
FROM match_results r"""


def match_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each match's full-time result from its home and away goals."""
    classified_df = results.classify_results(
        read_table(spark, data_dir, "match_results")
    )
    return classified_df.select("match_id", "fthg", "ftag", "ftr").distinct()


MATCH_RESULTS_SQL = (
    f"SELECT DISTINCT match_id, fthg, ftag, {_RESULT_EXPR} AS ftr FROM match_results"
)


def results_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 20 raw results, ordered by `match_id`."""
    return preview(
        read_table(spark, data_dir, "match_results").drop("received_at"), "match_id", 20
    )


RESULTS_PREVIEW_SQL = """
SELECT * EXCLUDE (received_at), (row_number() OVER (ORDER BY match_id))::INT AS row_no
FROM (SELECT DISTINCT * FROM match_results) QUALIFY row_no <= 20"""


def schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams with multiple results on the same date, which would distort their form features."""
    return results.find_schedule_conflicts(read_table(spark, data_dir, "match_results"))


SCHEDULE_CONFLICTS_SQL = f"""
WITH {sql.played_cte()}
SELECT team, match_date, count(*) AS match_count, min(match_id) AS first_match_id, max(match_id) AS last_match_id,
       count(DISTINCT (division, home_team, away_team)) = 1 AS same_fixture
FROM (SELECT *, unnest([home_team, away_team]) AS team FROM played) GROUP BY ALL HAVING count(*) > 1"""


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelt team names, which split a team's history, to their likely canonical names."""
    return results.find_team_name_variants(read_table(spark, data_dir, "match_results"))


NAME_VARIANTS_SQL = rf"""
WITH {sql.played_cte()}
SELECT division, season, team, match_count, first(team) OVER alike AS usual_name,
       first(match_count) OVER alike AS usual_count
FROM (SELECT division, season, team, count(*) AS match_count FROM played_sides GROUP BY ALL)
WINDOW alike AS (PARTITION BY division, season, lower(trim(regexp_replace(team, '[ \t\r\n\xa0]+', ' ', 'g'), ' '))
                 ORDER BY match_count DESC, team)
QUALIFY team <> usual_name"""


def repair_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid results with canonical team names, deduplicating matches entered under multiple IDs."""
    return jobs.repair_results(
        spark, table_path(data_dir, "match_results"), new_scratch_path(spark, "results")
    )


REPAIRED_RESULTS_SQL = rf"""
WITH variants AS ({NAME_VARIANTS_SQL}),
entries AS (
    SELECT DISTINCT match_id, m.season, m.division, {sql.parse_date("match_date")} AS match_date,
           coalesce(h.usual_name, home_team) AS home_team, coalesce(a.usual_name, away_team) AS away_team, fthg, ftag,
           coalesce(h.usual_name, a.usual_name) IS NOT NULL AS respelled, received_at
    FROM match_results m
    LEFT JOIN variants h ON h.division = m.division AND h.season = m.season AND h.team = home_team
    LEFT JOIN variants a ON a.division = m.division AND a.season = m.season AND a.team = away_team)
SELECT * EXCLUDE (received_at), count(*) OVER same_match AS entry_count FROM entries
WHERE home_team <> away_team AND fthg >= 0 AND ftag >= 0 AND match_date IS NOT NULL
  AND regexp_matches(home_team, '[^\s\pZ]') AND regexp_matches(away_team, '[^\s\pZ]')
WINDOW same_match AS (PARTITION BY division, season, match_date, home_team, away_team)
QUALIFY row_number() OVER (same_match ORDER BY received_at DESC, match_id DESC) = 1"""


def competition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each played match's regional group and its size, inferred from connected components of opponents."""
    return groups.find_competition_groups(read_table(spark, data_dir, "match_results"))


COMPETITION_GROUPS_SQL = f"""
WITH RECURSIVE {sql.played_cte("(FROM match_results WHERE home_team <> '' AND away_team <> '')")},
met AS (
    SELECT DISTINCT a.division, a.season, a.team, b.team AS other
    FROM played_sides a JOIN played_sides b USING (match_id)),
linked AS (
    FROM met UNION
    SELECT l.division, l.season, l.team, m.other
    FROM linked l JOIN met m ON m.division = l.division AND m.season = l.season AND m.team = l.other),
teams AS (
    SELECT l.division, l.season, l.team AS home_team, min(match_id) AS group_id, count(DISTINCT other) AS team_count,
           count(DISTINCT match_id) AS match_count
    FROM linked l JOIN played_sides s ON s.division = l.division AND s.season = l.season AND s.team = l.other
    GROUP BY ALL)
SELECT match_id, division, season, group_id, team_count, match_count
FROM played JOIN teams USING (division, season, home_team)"""


def upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections, late-arriving results and voids into the results table and return it."""
    results_path = table_path(data_dir, "match_results")
    updates_path = table_path(data_dir, "result_updates")
    return jobs.upsert_results(
        spark, results_path, updates_path, new_scratch_path(spark, "results")
    )


CORRECTED_RESULTS_SQL = f"WITH {sql.CORRECTED_CTE} SELECT * FROM corrected"


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record and league position by division and season."""
    return standings.league_table(read_table(spark, data_dir, "match_results"))


LEAGUE_TABLE_SQL = f"""
WITH {sql.played_cte()},
totals AS (
    SELECT division, season, team, count(*) AS played, count(*) FILTER (scored > conceded) AS won,
           count(*) FILTER (scored = conceded) AS drawn, count(*) FILTER (scored < conceded) AS lost,
           sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against, sum(points)::BIGINT AS points
    FROM played_sides GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY division, season
                              ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team))::INT AS place
FROM totals"""


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted attack and defence ratings per team and season."""
    return ratings.team_ratings(read_table(spark, data_dir, "match_results"))
