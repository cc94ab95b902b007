"""Queries that apply or inspect the model stored in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from goalcast.columns import NUMERIC_FEATURES, MATCH_COLUMNS, MODEL_FEATURES, SIDES
from goalcast.operators import requests, scoring, standings, trees, vocabulary
from goalcast.operators.features import build_fixture_features
from goalcast.operators.scoring import Scorer
from goalcast.operators.vectors import TEAM_INDEXES
from goalcast.plans import forecast
from goalcast.plans import predict as jobs
from goalcast.queries import sql_parts as sql
from goalcast.sources.model_store import load_model
from goalcast.sources.request_json import parse_fixture_names
from goalcast.sources.scratch import new_scratch_path, materialize
from goalcast.sources.tables import read_table, table_path

_FEATURE_NAMES = list(MODEL_FEATURES)
_REQUEST_PATHS_CTE = f"""
WITH RECURSIVE {sql.ACCEPTED_CTE}, {sql.decision_paths_cte("accepted", "request_id, fixture_no, home_team, away_team")}"""
_ARCHIVE_PATHS_CTE = f"""
WITH RECURSIVE {sql.STORED_LABELS_CTE},
scorable AS (
    SELECT DISTINCT m.*, label_index AS division_index FROM training_matches m JOIN divisions ON label = division
    WHERE {sql.all_finite(NUMERIC_FEATURES)}),
{sql.decision_paths_cte("scorable", "match_id, fthg, ftag")}"""


def _read_checked_requests(
    spark: SparkSession, data_dir: str, divisions: list[str]
) -> DataFrame:
    return requests.check_requests(
        read_table(spark, data_dir, "prediction_requests"), divisions
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the predict job and return home and away expected goals for each fixture in the accepted requests."""
    return jobs.predict(
        spark,
        table_path(data_dir, "prediction_requests"),
        data_dir,
        new_scratch_path(spark, "predictions"),
    )


PREDICTIONS_SQL = f"""{_REQUEST_PATHS_CTE}
SELECT request_id, fixture_no, home_team, away_team,
       {sql.format_list(sql.round_half_up("avg(prediction) FILTER (side = '{0}')") + " AS {0}_team_score", SIDES)}
FROM paths WHERE is_leaf GROUP BY ALL"""


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status: accepted, or the reason it cannot be scored."""
    validated_df = _read_checked_requests(
        spark, data_dir, load_model(spark, data_dir).divisions
    )
    return validated_df.select(
        "request_id", "status", "fixture_count", "bad_fixtures"
    ).distinct()


REQUEST_STATUS_SQL = f"""
WITH {sql.ACCEPTED_CTE}, shapes AS (SELECT *, request_id IN (SELECT request_id FROM readable) AS is_readable FROM bodies)
SELECT request_id,
       CASE WHEN bool_or(items IS NULL) THEN 'not_json' WHEN NOT is_readable THEN 'wrong_shape'
            WHEN count(bad_input) = 0 THEN 'empty' WHEN bool_or(bad_division) THEN 'unknown_division'
            WHEN bool_or(bad_input) THEN 'bad_input' ELSE 'accepted' END AS status,
       CASE WHEN is_readable THEN count(bad_input) END::INT AS fixture_count,
       CASE WHEN is_readable THEN count(*) FILTER (bad_division OR bad_input) END::INT AS bad_fixtures
FROM shapes LEFT JOIN faults USING (request_id) GROUP BY request_id, is_readable"""


def encode_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode accepted fixtures with the model's vocabularies and add placeholder labels."""
    model = load_model(spark, data_dir)
    encoded_df = requests.encoded_fixtures(
        _read_checked_requests(spark, data_dir, model.divisions), model
    )
    return encoded_df.select(
        "request_id",
        "fixture_no",
        "division_index",
        *TEAM_INDEXES,
        "fthg",
        "ftag",
        "label",
    )


ENCODED_FIXTURES_SQL = f"""
WITH {sql.ACCEPTED_CTE}
SELECT request_id, fixture_no, division_index, {sql.team_index("home_team")} AS home_team_index,
       {sql.team_index("away_team")} AS away_team_index, 0::DOUBLE AS fthg, 0::DOUBLE AS ftag, 0::DOUBLE AS label
FROM accepted"""


def unseen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary divisions and teams in requests, which indicate that the model needs retraining."""
    names_df = parse_fixture_names(read_table(spark, data_dir, "prediction_requests"))
    return vocabulary.find_unseen_labels(
        names_df, load_model(spark, data_dir).vocabularies
    )


UNSEEN_LABELS_SQL = f"""
WITH {sql.STORED_LABELS_CTE}, {sql.FIXTURES_CTE},
mentions AS (
    SELECT request_id, vocabulary, fixture ->> field AS label
    FROM (SELECT request_id, fixture, unnest(['division', 'team', 'team']) AS vocabulary,
                 unnest(['div', 'homeTeam', 'awayTeam']) AS field FROM fixtures)
    WHERE json_type(fixture -> field) = 'VARCHAR')
SELECT vocabulary, label, count(*) AS mention_count, count(DISTINCT request_id) AS request_count,
       min(request_id) AS first_request_id
FROM mentions ANTI JOIN labels USING (vocabulary, label) GROUP BY ALL"""


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each requested prediction into a base value plus division, home team and away team contributions."""
    scorer = Scorer(load_model(spark, data_dir))
    return requests.explanations(
        _read_checked_requests(spark, data_dir, scorer.divisions), scorer
    )


_EFFECT_EXPRS = ", ".join(
    f"coalesce(sum(credit) FILTER (starts_with(feature_name, '{prefix}')), 0) / count(DISTINCT tree_no) AS {name}"
    for name, prefix in scoring.EFFECT_PREFIXES.items()
)

SCORE_BREAKDOWN_SQL = f"""{_REQUEST_PATHS_CTE}
SELECT request_id, fixture_no, side, avg(prediction) FILTER (node_no = 0) AS base_score, {_EFFECT_EXPRS},
       avg(prediction) FILTER (is_leaf) AS score
FROM (SELECT *, {_FEATURE_NAMES}[credited_feature + 1] AS feature_name FROM paths)
GROUP BY request_id, fixture_no, side"""


def score_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archived matches, reporting the standard deviation across trees as an uncertainty estimate."""
    return scoring.score_matches(
        read_table(spark, data_dir, "training_matches"),
        Scorer(load_model(spark, data_dir)),
    )


ARCHIVE_SCORES_SQL = f"""{_ARCHIVE_PATHS_CTE}
SELECT match_id, {sql.format_list("avg(prediction) FILTER (side = '{0}') AS {0}_score", SIDES)},
       {sql.format_list("stddev_pop(prediction) FILTER (side = '{0}') AS {0}_spread", SIDES)}
FROM paths WHERE is_leaf GROUP BY ALL"""


def projected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each team's end-of-season total as its current points plus expected points from remaining fixtures."""
    results_df = read_table(spark, data_dir, "match_results")
    features_df = build_fixture_features(
        results_df, read_table(spark, data_dir, "upcoming_fixtures")
    )
    fixtures_df = materialize(features_df.select(*MATCH_COLUMNS, *NUMERIC_FEATURES))
    scores_df = scoring.score_matches(fixtures_df, Scorer(load_model(spark, data_dir)))
    return standings.projected_points(
        results_df, fixtures_df.join(scores_df, "match_id", "left")
    )


PROJECTED_POINTS_SQL = f"""
WITH RECURSIVE {sql.STORED_LABELS_CTE}, {sql.played_cte()}, {sql.UPCOMING_CTE},
scorable AS (
    SELECT *, label_index AS division_index FROM upcoming_described JOIN divisions ON label = division
    WHERE {sql.all_finite(NUMERIC_FEATURES)}),
{sql.decision_paths_cte("scorable", "match_id")},
means AS (SELECT match_id, side, avg(prediction) AS goals FROM paths WHERE is_leaf GROUP BY ALL),
gains AS (
    SELECT match_id, own.side, 3 * {sql.poisson_probability("{h} > {a}", "own.goals", "rival.goals")}
           + {sql.poisson_probability("{h} = {a}", "own.goals", "rival.goals")} AS gain
    FROM means own JOIN means rival USING (match_id) WHERE own.side <> rival.side)
SELECT division, season, team, count(scored) AS played, sum(s.points)::BIGINT AS points,
       count(*) - count(scored) AS fixtures_left, count(gain) AS fixtures_forecast,
       sum(s.points) + coalesce(sum(gain), 0) AS projected_points
FROM (FROM played_sides UNION ALL BY NAME FROM upcoming_sides LEFT JOIN gains USING (match_id, side)) s
GROUP BY division, season, team HAVING fixtures_left > 0"""


def simulate_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's probabilities of a first-place and a top-three finish in its competition group this season."""
    results_path = table_path(data_dir, "match_results")
    fixtures_path = table_path(data_dir, "upcoming_fixtures")
    return forecast.simulate_season(
        spark, results_path, fixtures_path, data_dir, new_scratch_path(spark, "season")
    )


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's error on the archived matches as a function of tree count."""
    scorer = Scorer(load_model(spark, data_dir))
    return scoring.compute_forest_size_curve(
        read_table(spark, data_dir, "training_matches"), scorer
    )


SIZE_CURVE_SQL = f"""{_ARCHIVE_PATHS_CTE},
misses AS (
    SELECT side, (tree_no + 1)::INT AS tree_count,
           avg(prediction) OVER (PARTITION BY match_id, side ORDER BY tree_no) - if(side = 'home', fthg, ftag) AS miss
    FROM paths WHERE is_leaf AND fthg >= 0 AND ftag >= 0)
SELECT side, tree_count, count(*) AS match_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM misses GROUP BY ALL"""


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase in the model's error on the archived matches when each feature is permuted."""
    scorer = Scorer(load_model(spark, data_dir))
    return scoring.compute_permutation_importance(
        read_table(spark, data_dir, "training_matches"), scorer
    )


def tree_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tree node's depth, its parent and the split condition that leads to it."""
    model = load_model(spark, data_dir)
    return trees.tree_outline(model.nodes, model.divisions)


TREE_OUTLINE_SQL = f"""
WITH RECURSIVE {sql.STORED_LABELS_CTE},
links AS (
    SELECT side, tree_no, node_no AS parent_no, split_rule, unnest([left_child, right_child]) AS node_no,
           unnest(if(split_rule.num_categories = -1, ['<=', '>'], ['in', 'not in'])) AS comparison
    FROM stored_trees WHERE left_child >= 0),
lineage AS (
    SELECT side, tree_no, node_no AS below, node_no AS above, left_child < 0 AS is_leaf FROM stored_trees
    UNION ALL
    SELECT l.side, l.tree_no, below, parent_no, is_leaf
    FROM lineage l JOIN links k ON (k.side, k.tree_no, k.node_no) = (l.side, l.tree_no, above)),
depths AS (SELECT side, tree_no, below AS node_no, (count(*) - 1)::INT AS node_depth FROM lineage GROUP BY ALL),
sizes AS (SELECT side, tree_no, above AS node_no, count(*) FILTER (is_leaf) AS leaf_count FROM lineage GROUP BY ALL),
roots AS (SELECT side, tree_no, node_rows AS root_rows FROM stored_trees WHERE node_no = 0)
SELECT side, tree_no, node_no, node_depth, parent_no, {_FEATURE_NAMES}[k.split_rule.feature_index + 1] AS feature_name,
       comparison, CASE WHEN comparison IN ('<=', '>') THEN k.split_rule.left_values[1] END AS threshold,
       (SELECT string_agg(label, ',' ORDER BY label) FROM divisions
        WHERE comparison LIKE '%in' AND list_contains(k.split_rule.left_values, label_index)) AS divisions,
       leaf_count, node_rows / root_rows AS row_share
FROM stored_trees JOIN depths USING (side, tree_no, node_no) JOIN sizes USING (side, tree_no, node_no)
JOIN roots USING (side, tree_no) LEFT JOIN links k USING (side, tree_no, node_no)"""


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 19 features by variance reduction in each of the model's forests."""
    return trees.feature_importance(read_table(spark, data_dir, "stored_trees"))


FEATURE_IMPORTANCE_SQL = f"""
WITH splits AS (
    SELECT side, tree_no, split_rule.feature_index AS feature_index, gain * node_rows AS weight,
           sum(weight) OVER (PARTITION BY side, tree_no) AS tree_weight
    FROM stored_trees WHERE left_child >= 0),
shares AS (
    SELECT side, feature_index::INT AS feature_index, {_FEATURE_NAMES}[feature_index + 1] AS feature_name,
           count(weight) AS split_count,
           coalesce(sum(weight / tree_weight) FILTER (tree_weight > 0)
                    / (SELECT count(DISTINCT tree_no) FROM splits s WHERE s.side = f.side AND tree_weight > 0),
                    0) AS importance
    FROM (SELECT DISTINCT side, unnest(range(19)) AS feature_index FROM stored_trees) f
    LEFT JOIN splits USING (side, feature_index) GROUP BY side, feature_index)
SELECT *, (row_number() OVER (PARTITION BY side ORDER BY importance DESC, feature_index))::INT AS importance_rank
FROM shares"""
