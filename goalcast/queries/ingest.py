"""Queries that ingest and validate league CSV files and JSON requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalcast.columns import HEADERS, NUMERIC_FEATURES
from goalcast.plans.ingest import load_league_files, quarantine_malformed
from goalcast.queries import sql_parts as sql
from goalcast.sources import league_csv
from goalcast.sources.request_json import parse_fixtures
from goalcast.sources.scratch import new_scratch_path
from goalcast.sources.tables import read_table, table_path, union_all


def _read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return league_csv.table_lines(read_table(spark, data_dir, "league_files"))


def league_season_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the league files listed in the manifest into one typed match table, dropping malformed records."""
    files_path = table_path(data_dir, "league_files")
    manifest_path = table_path(data_dir, "file_manifest")
    return load_league_files(
        spark, files_path, new_scratch_path(spark, "matches"), manifest_path
    )


LISTED_MATCHES_SQL = f"""
WITH {sql.LEAGUE_RECORDS_CTE} SELECT * FROM loaded WHERE file_path IN (SELECT file_path FROM file_manifest)"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records directly from every delivered file, whether or not it is in the manifest."""
    return league_csv.well_formed(
        league_csv.parse_lines(_read_delivered_lines(spark, data_dir))
    ).drop("line_no")


DELIVERED_MATCHES_SQL = f"WITH {sql.LEAGUE_RECORDS_CTE} SELECT * FROM loaded"


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file path, line number and raw text of each well-formed record."""
    parsed = league_csv.parse_lines(_read_delivered_lines(spark, data_dir))
    return parsed.filter(F.col("verdict") == "match").select(
        "file_path", "line_no", F.col("line").alias("record_text")
    )


SURVIVING_RECORDS_SQL = f"""
WITH {sql.LEAGUE_RECORDS_CTE} SELECT file_path, line_no, line AS record_text FROM records WHERE reason IS NULL"""


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed records to a quarantine directory for repair and return them with their rejection reasons."""
    quarantined = quarantine_malformed(
        spark,
        table_path(data_dir, "league_files"),
        new_scratch_path(spark, "malformed"),
    )
    return quarantined.drop("line_no")


MALFORMED_RECORDS_SQL = f"""
WITH {sql.LEAGUE_RECORDS_CTE}
SELECT file_path, line AS record_text, len(fields)::INT AS field_count, reason FROM records WHERE reason IS NOT NULL"""


def league_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered files with the manifest, reporting any that are missing, unlisted, empty or incomplete."""
    parsed = league_csv.parse_lines(_read_delivered_lines(spark, data_dir))
    return league_csv.file_report(parsed, read_table(spark, data_dir, "file_manifest"))


FILE_REPORT_SQL = f"""
WITH {sql.LEAGUE_RECORDS_CTE}
SELECT file_path, file_path IN (SELECT file_path FROM file_manifest) AS listed,
       CASE WHEN file_path NOT IN (SELECT file_path FROM league_files) THEN 'missing'
            WHEN complete IS NULL THEN 'empty' WHEN complete THEN 'complete' ELSE 'incomplete' END AS status,
       missing_columns::INT AS missing_columns,
       CASE WHEN complete THEN count(line) - count(reason) END AS good_records,
       CASE WHEN complete THEN count(reason) END AS bad_records
FROM (SELECT file_path FROM file_manifest UNION SELECT file_path FROM league_files)
LEFT JOIN layouts USING (file_path) LEFT JOIN records USING (file_path)
GROUP BY file_path, complete, missing_columns"""


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from its values, to detect schema drift between files."""
    return league_csv.column_types(_read_delivered_lines(spark, data_dir))


COLUMN_TYPES_SQL = f"""
WITH {sql.LEAGUE_RECORDS_CTE},
cells AS (
    SELECT file_path, is_record, (generate_subscripts(header, 1) - 1)::INT AS column_no,
           unnest(header) AS column_name, unnest(fields) AS cell
    FROM split_lines JOIN headers USING (file_path) WHERE len(fields) = len(header))
SELECT file_path, column_no, column_name,
       CASE WHEN bool_and({sql.is_of_type("cell", "int")}) FILTER (is_record AND cell <> '') THEN 'int'
            WHEN bool_and({sql.is_of_type("cell", "double")}) FILTER (is_record AND cell <> '') THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (is_record AND cell <> '') AS value_count,
       count(*) FILTER (is_record AND cell = '') AS empty_count
FROM cells GROUP BY ALL"""


def project_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive and select the 29 league file columns, in file order and with their header names."""
    return league_csv.file_layout(
        read_table(spark, data_dir, "training_matches").distinct()
    )


FILE_LAYOUT_SQL = f"""
SELECT {", ".join(f"{name} AS {header}" for name, header in HEADERS.items())}
FROM (SELECT DISTINCT * FROM training_matches)"""


def union_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archive and the delivered files into one training table, keeping duplicates."""
    return union_all(
        [read_table(spark, data_dir, "training_matches"), csv_scan(spark, data_dir)]
    )


ALL_MATCHES_SQL = f"WITH {sql.LEAGUE_RECORDS_CTE} SELECT * FROM training_matches UNION ALL BY NAME SELECT * FROM loaded"


def json_fixture_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable request bodies into a typed fixture table, including fixtures that cannot be scored."""
    return parse_fixtures(read_table(spark, data_dir, "prediction_requests"))


REQUESTED_FIXTURES_SQL = f"""
WITH {sql.FIXTURES_CTE} SELECT request_id, fixture_no, division, home_team, away_team, {", ".join(NUMERIC_FEATURES)} FROM fixtures"""
