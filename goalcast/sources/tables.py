"""Schemas, readers and writers for the jobs' Parquet tables. Schemas are declared, never inferred."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from goalcast.columns import FEATURES, ODDS_COLUMNS, TYPES
from goalcast.sources import folders

FIXTURE_SCHEMA = "match_id bigint, season int, division string, match_date string, home_team string, away_team string"
RESULT_SCHEMA = f"{FIXTURE_SCHEMA}, fthg int, ftag int"
PLAYED_SCHEMA = RESULT_SCHEMA.replace("match_date string", "match_date date")
FEATURE_SCHEMA = ", ".join(f"{name} {TYPES[name]}" for name in FEATURES)
_ODDS_SCHEMA = ", ".join(f"{name} double" for name in ODDS_COLUMNS)

SCHEMAS = {
    "league_files": "file_path string, csv_text string, delivered_at timestamp_ntz",
    "file_manifest": "file_path string",
    "training_matches": f"{RESULT_SCHEMA}, ftr string, {FEATURE_SCHEMA}",
    "prediction_requests": "request_id bigint, caller_id bigint, received_at timestamp_ntz, body string",
    "stored_trees": (
        "side string, tree_no bigint, node_no bigint, prediction double, impurity double, node_rows bigint, "
        "gain double, left_child bigint, right_child bigint, "
        "split_rule struct<feature_index: int, left_values: array<double>, num_categories: int>"
    ),
    "stored_labels": "vocabulary string, label_list array<string>",
    "match_results": f"{RESULT_SCHEMA}, ftr string, {_ODDS_SCHEMA}, received_at timestamp_ntz",
    "result_updates": f"update_id bigint, change_kind string, {RESULT_SCHEMA}, issued_at timestamp_ntz",
    "upcoming_fixtures": f"{FIXTURE_SCHEMA}, {_ODDS_SCHEMA}",
    "promotion_overrides": "team string, division string, season int, promoted int",
    "goal_estimates": (
        "batch_id bigint, match_id bigint, side string, model_version string, home_team string, "
        "away_team string, prediction double, scored_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def is_table(location: str) -> bool:
    """Return whether `location` is a table rather than text files, based on a `.parquet` suffix."""
    return location.rstrip("/").endswith(".parquet")


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or folder with the schema of the named table."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` from `data_dir` with its declared schema."""
    return read_with_schema(spark, table_path(data_dir, table), table)


def read_stream_with_schema(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet file or folder as a stream with the schema of the named table."""
    if folders.is_file(spark, path):
        # The file stream source requires a folder or a glob, so express the file name as a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Write `df` to a new Parquet folder and return a DataFrame backed by the written files."""
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    quoted_columns = ["`" + name.replace("`", "``") + "`" for name in df.columns]
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*quoted_columns)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as per-model metrics, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as the divisions. Raise instead of truncating if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
