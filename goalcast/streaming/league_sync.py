"""Sync the match table with the latest complete delivery of each league file.

A redelivered file lands in the inbox under a directory that encodes the delivery time and an optional revision:
`delivery=20200301T120000r17/201920/VR3.csv`. The timestamp is UTC with optional fractional seconds, and the path
below that directory is percent-encoded. Files outside such a directory use their modification time instead.

Each micro-batch writes the records of the latest deliveries, then maps their file paths to them in a single merge.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalcast.columns import FILE_COLUMNS, HEADERS
from goalcast.sources import versions
from goalcast.sources.keyed_table import KeyedTable
from goalcast.sources.league_csv import folder_season, parse_lines, table_lines
from goalcast.sources.scratch import cached, materialize
from goalcast.sources.tables import create_small_df, write_table
from goalcast.sources.text_files import stream_text_files, strip_bom
from goalcast.streaming.runner import Pace, for_each_batch

DELIVERY_TIME_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"

_DELIVERY_PATH_PATTERN = r"(?s)\Adelivery=([0-9]{8}T[0-9.]+)(?:r(-?[0-9]+))?/(.*)"
_LATEST_DELIVERY_SCHEMA = (
    "file_path string, delivered_at timestamp_ntz, revision_id bigint, source string"
)
_CURRENT_FILES_SCHEMA = f"{_LATEST_DELIVERY_SCHEMA}, batch string"
_RECORD_SCHEMA = ", ".join(
    [
        "source string, record_no int",
        *(f"{column.name} {column.type}" for column in FILE_COLUMNS),
    ]
)
_QUARANTINE_SCHEMA = "source string, record_no int, line string, reason string"


def start_league_sync(
    spark: SparkSession, inbox: str, table: str, checkpoint: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Stream CSV files from an inbox, replacing each file path's records with its latest complete delivery.

    Deliveries may arrive out of order. Incomplete files and malformed records are quarantined.
    """
    files = stream_text_files(spark, inbox, pace.files_per_batch).withColumnRenamed(
        "file_path", "source"
    )
    return for_each_batch(
        files,
        lambda batch, tag: _apply(
            _current_files_table(spark, table), table, batch, tag
        ),
        checkpoint,
        pace,
    )


def read_synced_matches(spark: SparkSession, table: str) -> DataFrame:
    """Return the valid records of each path's current delivery, skipping batches with no current deliveries."""
    # The table spans many small files, so materialize it and collect its batch tags in a single pass.
    file_paths = (
        _current_files_table(spark, table).read().drop("delivered_at").hint("rebalance")
    )
    observation = Observation()
    current_files = materialize(
        file_paths.observe(observation, F.collect_set("batch").alias("live"))
    )
    active_tags = set(observation.get["live"])
    batches = [
        version
        for version in versions.list_published(spark, f"{table}/batches")
        if version.tag in active_tags
    ]
    records = _read(spark, batches, "records", _RECORD_SCHEMA).join(
        current_files, "source"
    )
    return records.select(
        "file_path",
        "record_no",
        "revision_id",
        folder_season().alias("season"),
        *HEADERS,
    )


def read_sync_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Return the quarantined lines from all deliveries with their source file and rejection `reason`."""
    return _read(
        spark,
        versions.list_published(spark, f"{table}/batches"),
        "quarantine",
        _QUARANTINE_SCHEMA,
    )


def _current_files_table(spark: SparkSession, table: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{table}/current", _CURRENT_FILES_SCHEMA, keys=("file_path",)
    )


def _read(
    spark: SparkSession, batches: list[versions.Version], dataset: str, schema: str
) -> DataFrame:
    paths = [f"{batch.folder}/{dataset}" for batch in batches]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_small_df(spark, [], schema)
    )


def _extract_delivery_metadata(files: DataFrame) -> DataFrame:
    raw_time, revision, encoded_path = (
        F.regexp_extract("source", _DELIVERY_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    parsed_time = F.from_csv(
        raw_time, "at timestamp_ntz", {"timestampNTZFormat": DELIVERY_TIME_FORMAT}
    )["at"]
    decoded_path = F.try_url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    path = F.when(parsed_time.isNotNull(), F.coalesce(decoded_path, encoded_path))
    return files.select(
        F.coalesce(path, "source").alias("file_path"),
        F.coalesce(parsed_time, "modified_at").alias("delivered_at"),
        revision.try_cast("bigint").alias("revision_id"),
        "source",
    )


def _delivery_sort_key() -> Column:
    return F.struct("delivered_at", "revision_id", "source")


def _apply(current_files: KeyedTable, table: str, files: DataFrame, tag: str) -> None:
    spark = current_files.spark
    batches_path = f"{table}/batches"
    if not versions.has_tag(spark, batches_path, tag):
        with versions.publishing(spark, batches_path, tag) as folder:
            _write_batch(files, current_files, folder)
    if not current_files.has_merged(tag):
        updates = spark.read.schema(_LATEST_DELIVERY_SCHEMA).parquet(
            f"{versions.find_by_tag(spark, batches_path, tag).folder}/winners"
        )
        current_files.merge(updates.withColumn("batch", F.lit(tag)), tag)


def _parse_files(files: DataFrame) -> DataFrame:
    """Parse files into typed rows with their `source` and `modified_at`. The raw line is null for valid records."""
    without_empty_lines = F.regexp_replace(
        strip_bom(F.col("text")), r"(?<![^\n])(?:\r?\n)++", ""
    )
    # Given a season column, the parser passes `file_path` through unchanged, so it can also carry `modified_at`.
    csv_files = files.select(
        F.struct("source", "modified_at").alias("file_path"),
        F.lit(None).cast("int").alias("season"),
        without_empty_lines.alias("csv_text"),
    )
    record_no = (F.col("line_no") - 1).cast("int").alias("record_no")
    raw_line = F.when(F.col("verdict") != "match", F.col("line")).alias("line")
    return parse_lines(table_lines(csv_files)).select(
        "file_path.*", record_no, *HEADERS, raw_line, "verdict"
    )


def _write_batch(files: DataFrame, current_files: KeyedTable, folder: str) -> None:
    """Write a micro-batch's newly current deliveries (`winners`), their `records` and its `quarantine` rows."""
    with cached(_parse_files(files)) as parsed:
        complete_deliveries = _extract_delivery_metadata(
            parsed.filter("verdict = 'header'")
        )
        existing = current_files.read(near=complete_deliveries).select(
            "file_path", _delivery_sort_key().alias("known")
        )
        latest = (
            complete_deliveries.groupBy("file_path")
            .agg(F.max(_delivery_sort_key()).alias("latest"))
            .join(existing, "file_path", "left")
        )
        updates = latest.filter("known IS NULL OR latest > known").select(
            "file_path", "latest.*"
        )
        updates = write_table(updates, f"{folder}/winners")
        records = parsed.filter("verdict = 'match'").join(
            updates, "source", "left_semi"
        )
        records.select("source", "record_no", *HEADERS).write.parquet(
            f"{folder}/records"
        )
        rejected = parsed.filter("verdict NOT IN ('match', 'header')")
        rejected.selectExpr(
            "source", "record_no", "line", "verdict AS reason"
        ).write.parquet(f"{folder}/quarantine")
