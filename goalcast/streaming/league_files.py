"""Streaming ingestion of league-season CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalcast.columns import FILE_COLUMNS
from goalcast.sources.league_csv import (
    MATCH_TABLE,
    folder_season,
    parse_lines,
    table_lines,
)
from goalcast.sources.tables import is_table
from goalcast.sources.text_files import stream_text_files
from goalcast.streaming.runner import Pace, append_to_table

RECORD_SCHEMA = ", ".join(
    [
        "file_path string, season int",
        *(f"{column.name} {column.type}" for column in FILE_COLUMNS),
        "line_no bigint, line string, verdict string",
    ]
)


def stream_league_files(spark: SparkSession, path: str, pace: Pace) -> DataFrame:
    """Stream league files from a `.parquet` table or from a CSV directory with one subdirectory per season."""
    if is_table(path):
        return pace.read(spark, path, "league_files")
    files = stream_text_files(spark, path, pace.files_per_batch)
    return files.select(
        "file_path", F.col("text").alias("csv_text"), folder_season().alias("season")
    )


def parse_league_files(files: DataFrame) -> DataFrame:
    """Parse files into typed rows, dropping valid headers. Rows whose `verdict` is not `match` keep the raw line."""
    parsed = parse_lines(table_lines(files)).filter(F.col("verdict") != "header")
    raw_line = F.when(F.col("verdict") != "match", F.col("line")).alias("line")
    return parsed.select(*MATCH_TABLE, "line_no", raw_line, "verdict")


def start_loading(
    spark: SparkSession, files: str, output: str, checkpoint: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Append records from incoming league files to a match table, processing each file exactly once.

    The table is partitioned by `verdict` and season. The `match` partition holds valid records; the other
    partitions quarantine malformed records and empty or incomplete files.
    """
    records = parse_league_files(stream_league_files(spark, files, pace))
    return append_to_table(records, output, ["verdict", "season"], checkpoint, pace)


def read_matches(spark: SparkSession, output: str) -> DataFrame:
    """Return the matches loaded so far."""
    return (
        spark.read.schema(RECORD_SCHEMA)
        .parquet(output)
        .filter(F.col("verdict") == "match")
        .select(*MATCH_TABLE)
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Return the quarantined lines with their rejection `reason`."""
    rejected = (
        spark.read.schema(RECORD_SCHEMA)
        .parquet(output)
        .filter(F.col("verdict") != "match")
    )
    return rejected.select(
        "file_path", "line_no", "line", F.col("verdict").alias("reason")
    )


def compute_control_totals(matches: DataFrame) -> DataFrame:
    """Compute per-file control totals for reconciliation with the data supplier."""
    return matches.groupBy("file_path", "season").agg(
        F.count("*").alias("record_count"),
        F.coalesce(F.sum("fthg"), F.lit(0)).alias("home_goals"),
        F.coalesce(F.sum("ftag"), F.lit(0)).alias("away_goals"),
        F.count_distinct("home_team").alias("home_team_count"),
    )
