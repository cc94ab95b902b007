"""Queries that encode matches as random forest inputs: indexes, buckets, labels, vectors and splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalcast.columns import (
    FEATURES,
    GOAL_COLUMNS,
    NUMERIC_FEATURES,
    MARKET_ODDS,
    ODDS_COLUMNS,
    SIDES,
    TEAM_COLUMNS,
    home_away_columns,
)
from goalcast.functions.splits import split_name
from goalcast.operators import vectors, vocabulary
from goalcast.plans import encode
from goalcast.queries import sql_parts as sql
from goalcast.sources.request_json import parse_fixtures
from goalcast.sources.scratch import new_scratch_path
from goalcast.sources.tables import read_table, create_small_df, table_path, union_all

_ARCHIVE_VOCABULARIES_CTE = f"""
WITH {sql.vocabulary("teams", "training_matches", "home_team")}, {sql.vocabulary("results", "training_matches", "ftr")},
{sql.vocabulary("divisions", "training_matches", "division")}, archive AS (SELECT DISTINCT * FROM training_matches)"""
_TEAM_INDEX_EXPRS = [sql.team_index(column) for column in TEAM_COLUMNS]


def _slots_sql(*values: str) -> str:
    return ", ".join(
        f"({value})::DOUBLE AS f{index}" for index, value in enumerate(values)
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the team, result and division vocabularies on the archive, then save and reload them."""
    return encode.build_vocabularies(
        spark,
        table_path(data_dir, "training_matches"),
        new_scratch_path(spark, "vocabularies"),
    )


_VOCABULARY_UNION_SQL = """
SELECT 'team' AS vocabulary, * FROM teams UNION ALL SELECT 'result', * FROM results
UNION ALL SELECT 'division', * FROM divisions"""

ARCHIVE_VOCABULARIES_SQL = _ARCHIVE_VOCABULARIES_CTE + _VOCABULARY_UNION_SQL


def indexer_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the upcoming fixtures with vocabularies that were fitted on the archive, saved and reloaded."""
    vocabularies = category_vocabulary(spark, data_dir)
    fixtures = (
        read_table(spark, data_dir, "upcoming_fixtures")
        .select("match_id", "division", *TEAM_COLUMNS)
        .distinct()
    )
    indexed = vocabulary.with_team_indexes(
        fixtures, vocabulary.select_vocabulary(vocabularies, "team")
    )
    indexed = vocabulary.with_index(
        indexed, "division", vocabulary.select_vocabulary(vocabularies, "division")
    )
    return indexed.select("match_id", *vectors.TEAM_INDEXES, "division_index")


INDEXED_FIXTURES_SQL = f"""{_ARCHIVE_VOCABULARIES_CTE}
SELECT match_id, {_TEAM_INDEX_EXPRS[0]} AS home_team_index, {_TEAM_INDEX_EXPRS[1]} AS away_team_index,
       (SELECT label_index FROM divisions WHERE label = division) AS division_index
FROM (SELECT DISTINCT * FROM upcoming_fixtures)"""


def index_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each archived match's teams, result and division as indexes. Both sides share the team vocabulary."""
    return encode.index_archive(
        spark,
        table_path(data_dir, "training_matches"),
        new_scratch_path(spark, "indexed"),
    )


INDEXED_MATCHES_SQL = f"""{_ARCHIVE_VOCABULARIES_CTE}
SELECT match_id, {_TEAM_INDEX_EXPRS[0]} AS home_team_index, {_TEAM_INDEX_EXPRS[1]} AS away_team_index,
       (SELECT label_index FROM results WHERE label = ftr) AS ftr_index,
       (SELECT label_index FROM divisions WHERE label = division) AS division_index
FROM archive WHERE ftr IS NOT NULL AND division IS NOT NULL"""


def index_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index both teams of each archived match using a vocabulary fitted on the home teams."""
    matches = read_table(spark, data_dir, "training_matches")
    team_vocabulary = vocabulary.fit_model_vocabularies(matches, "team")
    return vocabulary.with_team_indexes(
        matches.select("match_id", *TEAM_COLUMNS).distinct(), team_vocabulary
    )


TEAM_INDEXES_SQL = f"""{_ARCHIVE_VOCABULARIES_CTE}
SELECT match_id, home_team, away_team, {_TEAM_INDEX_EXPRS[0]} AS home_team_index, {_TEAM_INDEX_EXPRS[1]} AS away_team_index
FROM archive"""


def _fit_and_index(
    spark: SparkSession, data_dir: str, table: str, column: str
) -> DataFrame:
    return vocabulary.index_column(
        read_table(spark, data_dir, table).select("match_id", column).distinct(), column
    )


def _fit_and_index_sql(table: str, column: str) -> str:
    return f"""WITH {sql.vocabulary("own", table, column)}
SELECT DISTINCT match_id, {column}, label_index AS {column}_index FROM {table} JOIN own ON label = {column}"""


def index_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the recorded full-time result (`ftr`) of each archived match, skipping nulls."""
    return _fit_and_index(spark, data_dir, "training_matches", "ftr")


RESULT_INDEXES_SQL = _fit_and_index_sql("training_matches", "ftr")


def index_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the division of each archived match, skipping nulls. An unseen division would fail the query."""
    matches = (
        read_table(spark, data_dir, "training_matches")
        .select("match_id", "division")
        .dropna()
        .distinct()
    )
    return vocabulary.with_division_index(
        matches, vocabulary.fit_model_vocabularies(matches, "division")
    )


DIVISION_INDEXES_SQL = _fit_and_index_sql("training_matches", "division")


def unseen_division_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index upcoming fixtures with the stored divisions under each policy. A failed batch yields one `failed` row."""

    def index_with_policy(policy: str) -> DataFrame:
        fixtures_path = table_path(data_dir, "upcoming_fixtures")
        output_path = new_scratch_path(spark, "fixtures")
        try:
            return encode.index_fixtures(
                spark, fixtures_path, data_dir, output_path, policy
            ).withColumn("failed", F.lit(False))
        except vocabulary.UnseenDivisionError as error:
            return create_small_df(
                spark, [(error.division, True)], "division string, failed boolean"
            )

    outcomes = union_all(
        index_with_policy(policy).withColumn("policy_name", F.lit(policy))
        for policy in vocabulary.UNSEEN_POLICIES
    )
    return outcomes.select(
        "policy_name", "match_id", "division", "division_index", "failed"
    )


POLICY_OUTCOMES_SQL = f"""
WITH {sql.STORED_LABELS_CTE},
batch AS (
    SELECT DISTINCT match_id, division, label_index FROM upcoming_fixtures LEFT JOIN divisions ON label = division)
SELECT 'keep' AS policy_name, match_id, division,
       coalesce(label_index, (SELECT count(*) FROM divisions))::INT AS division_index, false AS failed FROM batch
UNION ALL SELECT 'skip', *, false FROM batch WHERE label_index IS NOT NULL
UNION ALL SELECT 'error', *, false FROM batch WHERE NOT EXISTS (FROM batch WHERE label_index IS NULL)
UNION ALL SELECT 'error', NULL, min(division), NULL, true FROM batch WHERE label_index IS NULL HAVING count(*) > 0"""


def index_column(
    spark: SparkSession, data_dir: str, column: str = "away_team"
) -> DataFrame:
    """Index one column of the raw results using a vocabulary fitted on that column."""
    return _fit_and_index(spark, data_dir, "match_results", column)


AWAY_TEAM_INDEXES_SQL = _fit_and_index_sql("match_results", "away_team")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both goal labels and the 19 feature vector values for each usable archived match."""
    examples = encode.assemble_archive(
        spark,
        table_path(data_dir, "training_matches"),
        new_scratch_path(spark, "examples"),
    )
    return examples.select(
        "match_id",
        *home_away_columns("label"),
        *vectors.vector_slot_columns(vectors.BASE_VECTOR_COLUMNS),
    )


FEATURE_VECTORS_SQL = f"""{_ARCHIVE_VOCABULARIES_CTE}, {sql.USABLE_CTE}
SELECT match_id, fthg::DOUBLE AS home_label, ftag::DOUBLE AS away_label, {_slots_sql("label_index", *NUMERIC_FEATURES)}
FROM usable JOIN divisions ON label = division"""


def assemble_extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 values of the extended vector, which adds both team indexes and the four form features."""
    examples = encode.assemble_extended(
        spark,
        table_path(data_dir, "training_matches"),
        new_scratch_path(spark, "examples"),
    )
    return examples.select(
        "match_id", *vectors.vector_slot_columns(vectors.EXTENDED_VECTOR_COLUMNS)
    )


EXTENDED_VECTORS_SQL = f"""{_ARCHIVE_VOCABULARIES_CTE}
SELECT match_id, {_slots_sql("SELECT label_index FROM divisions WHERE label = division", *_TEAM_INDEX_EXPRS, *FEATURES)}
FROM archive WHERE division IS NOT NULL AND {sql.all_finite(FEATURES)}"""


def assemble_odds_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five odds vector values (two team indexes and three odds) for each upcoming fixture."""
    results_path = table_path(data_dir, "match_results")
    fixtures_path = table_path(data_dir, "upcoming_fixtures")
    examples = encode.assemble_odds(
        spark, results_path, fixtures_path, new_scratch_path(spark, "examples")
    )
    return examples.select(
        "match_id", *vectors.vector_slot_columns(vectors.ODDS_VECTOR_COLUMNS)
    )


ODDS_VECTORS_SQL = f"""WITH {sql.vocabulary("teams", "match_results", "home_team")}
SELECT match_id, {_slots_sql(*_TEAM_INDEX_EXPRS, *ODDS_COLUMNS)}
FROM (SELECT DISTINCT * FROM upcoming_fixtures) WHERE {sql.all_finite(ODDS_COLUMNS)}"""


def bucketize_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketize the home, draw and away odds of each match result."""
    bucketed = vectors.with_odds_buckets(read_table(spark, data_dir, "match_results"))
    return bucketed.select("match_id", *vectors.ODDS_BUCKETS, "invalid_odds").distinct()


ODDS_BUCKETS_SQL = f"""
SELECT DISTINCT match_id,
       {", ".join(f"{sql.odds_bucket(odds)} AS {name}_odds_bucket" for name, odds in MARKET_ODDS.items())},
       ({" OR ".join(f"isnan({odds}) OR {odds} < 1" for odds in ODDS_COLUMNS)}) IS TRUE AS invalid_odds
FROM match_results"""


def label_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each archived match's goals into one regression `label` each for the home and away models."""
    matches = (
        read_table(spark, data_dir, "training_matches")
        .select("match_id", *GOAL_COLUMNS.values())
        .distinct()
    )
    return matches.unpivot(
        "match_id",
        [vectors.goal_label(side).alias(side) for side in SIDES],
        "side",
        "label",
    )


GOAL_LABELS_SQL = """
SELECT match_id, 'home' AS side, fthg::DOUBLE AS label FROM training_matches
UNION SELECT match_id, 'away', ftag FROM training_matches"""


def placeholder_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add zero-valued placeholder labels so requested fixtures have the same label columns as training rows."""
    fixtures = parse_fixtures(read_table(spark, data_dir, "prediction_requests"))
    return vectors.with_placeholder_labels(fixtures.drop(*NUMERIC_FEATURES))


PLACEHOLDER_LABELS_SQL = f"""
WITH {sql.FIXTURES_CTE}
SELECT request_id, fixture_no, division, home_team, away_team, 0::DOUBLE AS fthg, 0::DOUBLE AS ftag, 0::DOUBLE AS label
FROM fixtures"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived match to the train or test set. The split is deterministic and shared by both sides."""
    matches = (
        read_table(spark, data_dir, "training_matches")
        .select("match_id", "season", "division")
        .distinct()
    )
    return matches.withColumn("split_name", split_name())
