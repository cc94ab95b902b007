"""Retrain on incoming league files and serve each new model without downtime.

The two streams share only the model path. The retraining stream publishes complete model versions there. The
serving stream resolves the latest version once per micro-batch. A request never spans micro-batches, so each
response comes from a single model version.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalcast.functions.splits import is_held_out
from goalcast.operators.forests import ForestSettings
from goalcast.operators.requests import build_response_rows, check_requests
from goalcast.operators.scoring import Scorer
from goalcast.operators.vectors import filter_usable_matches
from goalcast.plans.train import train_into, with_record_ids
from goalcast.session import run_concurrently
from goalcast.sources import versions
from goalcast.sources.model_store import read_model_folder
from goalcast.sources.tables import create_small_df
from goalcast.streaming.league_files import (
    RECORD_SCHEMA,
    stream_league_files,
    parse_league_files,
)
from goalcast.streaming.predictions import RESPONSE_SCHEMA, stream_requests
from goalcast.streaming.runner import Pace, for_each_batch

logger = logging.getLogger(__name__)


def _append_once(df: DataFrame, path: str, tag: str) -> None:
    if not versions.has_tag(df.sparkSession, path, tag):
        with versions.publishing(df.sparkSession, path, tag) as folder:
            df.write.parquet(f"{folder}/rows")


def _read_appended_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    folders = [
        f"{version.folder}/rows" for version in versions.list_published(spark, path)
    ]
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_small_df(spark, [], schema)
    )


def _filter_usable_matches(records: DataFrame) -> DataFrame:
    return filter_usable_matches(
        with_record_ids(records.filter(F.col("verdict") == "match"))
    )


def start_retraining(
    spark: SparkSession,
    files: str,
    records: str,
    model: str,
    checkpoint: str,
    pace: Pace = Pace(),
    settings: ForestSettings = ForestSettings(),
) -> StreamingQuery:
    """Append each micro-batch of league files to `records`, then publish a model trained on the full history."""

    def retrain(batch: DataFrame, tag: str) -> None:
        _append_once(parse_league_files(batch), records, tag)
        if versions.has_tag(spark, model, tag):
            return
        matches = _filter_usable_matches(
            _read_appended_batches(spark, records, RECORD_SCHEMA)
        )
        batch_records = spark.read.schema(RECORD_SCHEMA).parquet(
            f"{versions.find_by_tag(spark, records, tag).folder}/rows"
        )
        is_training_row = ~is_held_out(settings.seed) & F.col("file_path").isNotNull()
        # The batch almost always contains a training row, which short-circuits the join against the full history.
        if (
            _filter_usable_matches(batch_records).filter(is_training_row).isEmpty()
            and matches.filter(is_training_row)
            .join(batch, "file_path", "left_semi")
            .isEmpty()
        ):
            logger.warning(
                "a delivery held nothing new to train on, so the model stays as it is"
            )
            return
        with versions.publishing(spark, model, tag) as folder:
            train_into(folder, matches, settings, folds=0)

    return for_each_batch(
        stream_league_files(spark, files, pace), retrain, checkpoint, pace
    )


class _LatestModelCache:
    """Cache the latest model at a path, rebroadcasting only when a newer version is published."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self._version = versions.get_latest(spark, location)
        self._scorer = Scorer(read_model_folder(spark, self._version.folder))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Score requests with the latest model and add its `model_version`.

        When the version changes, the scorer is loaded concurrently with planning the request validation.
        """
        latest_version = versions.get_latest(self._spark, self._location)
        if latest_version == self._version:
            validated = check_requests(requests, self._scorer.divisions)
        else:
            self._scorer.release()
            model = read_model_folder(self._spark, latest_version.folder)
            validate = partial(check_requests, requests, model.divisions)
            self._scorer, validated = run_concurrently(
                self._spark, partial(Scorer, model), validate
            )
            self._version = latest_version
        return build_response_rows(validated, self._scorer).withColumn(
            "model_version", F.lit(self._version.number)
        )


def start_serving(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    checkpoint: str,
    pace: Pace = Pace(),
    body_per_file: bool = False,
) -> StreamingQuery:
    """Score incoming requests with the latest model and record its version with each response."""
    model_cache = _LatestModelCache(spark, model)

    def score_batch(batch: DataFrame, tag: str) -> None:
        _append_once(model_cache.answer(batch), output, tag)

    request_stream = stream_requests(spark, requests, pace, body_per_file).select(
        "request_id", "body"
    )
    return for_each_batch(
        request_stream.dropDuplicates(["request_id"]), score_batch, checkpoint, pace
    )


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Return all responses: one row per accepted fixture or rejected request, with its `model_version`."""
    return _read_appended_batches(
        spark, output, f"{RESPONSE_SCHEMA}, model_version int"
    )
