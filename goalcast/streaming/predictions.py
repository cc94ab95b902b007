"""Streaming jobs that score prediction requests and aggregate request traffic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalcast.operators.requests import (
    ACCEPTED,
    PREDICTION_COLUMNS,
    build_response_rows,
    check_requests,
)
from goalcast.operators.scoring import Scorer
from goalcast.sources.keyed_table import KeyedTable
from goalcast.sources.model_store import load_model
from goalcast.sources.request_json import extract_file_requests
from goalcast.sources.tables import is_table
from goalcast.sources.text_files import stream_text_files
from goalcast.streaming.runner import Pace, append_to_table, for_each_batch

RESPONSE_SCHEMA = (
    "request_id bigint, fixture_no int, home_team string, away_team string, home_team_score double, "
    "away_team_score double, match_id bigint, division string, status string, body string"
)


def stream_requests(
    spark: SparkSession, path: str, pace: Pace, body_per_file: bool
) -> DataFrame:
    """Stream requests from a `.parquet` table or from text files with one JSON body per line or per file."""
    if is_table(path):
        return pace.read(spark, path, "prediction_requests")
    requests = extract_file_requests(
        stream_text_files(spark, path, pace.files_per_batch), body_per_file
    )
    return requests.withColumnRenamed("modified_at", "received_at").withColumn(
        "caller_id", F.lit(None).cast("bigint")
    )


def start_predictions(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    checkpoint: str,
    pace: Pace = Pace(),
    body_per_file: bool = False,
) -> StreamingQuery:
    """Score incoming requests with a saved model and append the responses to a table.

    `requests` is read as in the predict job. The table is partitioned by `status`: `accepted` holds the predictions,
    and the other partitions quarantine rejected requests. Requests are deduplicated by ID with no watermark.
    """
    scorer = Scorer(load_model(spark, model))
    request_stream = stream_requests(spark, requests, pace, body_per_file).select(
        "request_id", "body"
    )
    validated = check_requests(request_stream, scorer.divisions).dropDuplicates(
        ["request_id"]
    )
    return append_to_table(
        build_response_rows(validated, scorer), output, ["status"], checkpoint, pace
    )


def read_predictions(
    spark: SparkSession, output: str, columns: Sequence[str] = PREDICTION_COLUMNS
) -> DataFrame:
    """Return the predictions that the stream has committed so far."""
    return (
        spark.read.schema(RESPONSE_SCHEMA)
        .parquet(output)
        .filter(F.col("status") == ACCEPTED)
        .select(*columns)
    )


def read_rejections(spark: SparkSession, output: str) -> DataFrame:
    """Return the quarantined requests with their rejection `reason`."""
    rejected = (
        spark.read.schema(RESPONSE_SCHEMA)
        .parquet(output)
        .filter(F.col("status") != ACCEPTED)
    )
    return rejected.select("request_id", F.col("status").alias("reason"), "body")


_HOURLY_KEYS = ("request_day", "request_hour")
_COUNT_COLUMNS = ("request_count", "rejected_count", "fixture_count")


def _traffic_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "request_day date, request_hour int, caller_id bigint, " + ", ".join(
        f"{name} bigint" for name in _COUNT_COLUMNS
    )
    return KeyedTable(spark, output, schema, keys=(*_HOURLY_KEYS, "caller_id"))


def start_traffic_counts(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    checkpoint: str,
    pace: Pace = Pace(),
    body_per_file: bool = False,
) -> StreamingQuery:
    """Count incoming requests, rejections and fixtures per hour and caller.

    Grouping by caller allows an exact distinct caller count. Each micro-batch upserts the
    cumulative totals for the keys it updated, so replays are idempotent.
    """
    request_stream = stream_requests(spark, requests, pace, body_per_file)
    validated = check_requests(request_stream, load_model(spark, model).divisions)
    is_accepted = F.col("status") == ACCEPTED
    counts = (
        validated.select(
            "request_id", "caller_id", "received_at", "status", "fixture_count"
        )
        .dropDuplicates(["request_id"])
        .withColumns(
            {
                "request_day": F.to_date("received_at"),
                "request_hour": F.hour("received_at"),
            }
        )
        .groupBy(*_HOURLY_KEYS, "caller_id")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(~is_accepted).alias("rejected_count"),
            F.sum(F.when(is_accepted, F.col("fixture_count")).otherwise(0)).alias(
                "fixture_count"
            ),
        )
    )
    return for_each_batch(
        counts, _traffic_table(spark, output).merge, checkpoint, pace, mode="update"
    )


def read_traffic(spark: SparkSession, output: str) -> DataFrame:
    """Return hourly traffic totals, including the number of distinct non-null callers."""
    totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return (
        _traffic_table(spark, output)
        .read()
        .groupBy(*_HOURLY_KEYS)
        .agg(*totals, F.count("caller_id").alias("caller_count"))
    )
