"""Batch prediction job that reads JSON requests and writes expected goals and JSON responses."""

from pyspark.sql import DataFrame, SparkSession

from goalcast.operators.estimates import join_scores
from goalcast.operators.requests import (
    check_requests,
    predict_requests,
    get_rejected_requests,
)
from goalcast.operators.scoring import Scorer
from goalcast.sources.model_store import load_model
from goalcast.sources.request_json import (
    read_requests,
    build_responses,
    write_responses,
)
from goalcast.sources.scratch import cached
from goalcast.sources.tables import read_with_schema, write_table
from goalcast.sources.versions import publishing


def predict(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    body_per_file: bool = False,
) -> DataFrame:
    """Predict home and away expected goals for each request, and return one row per accepted fixture.

    `requests` points to a Parquet table or to text files with one JSON body per line (per file with `body_per_file`).
    `model` is a training job's output path, or a directory with `stored_trees` and `stored_labels` tables.
    Writes `predictions`, one JSON line per accepted request under `responses`, and a `quarantine` table.
    """
    scorer = Scorer(load_model(spark, model))
    requests_df = read_requests(spark, requests, body_per_file).select(
        "request_id", "body"
    )
    checked_df = check_requests(requests_df, scorer.divisions)
    with publishing(spark, output) as version_dir, cached(checked_df):
        predictions = write_table(
            predict_requests(checked_df, scorer), f"{version_dir}/predictions"
        )
        get_rejected_requests(checked_df).write.parquet(f"{version_dir}/quarantine")
        write_responses(
            build_responses(predictions, "request_id", "fixture_no"),
            "request_id",
            f"{version_dir}/responses",
        )
    scorer.release()
    return predictions


def export_responses(spark: SparkSession, estimates: str, output: str) -> DataFrame:
    """Write one JSON response per logged scoring batch, and return the saved responses."""
    scores = join_scores(
        read_with_schema(spark, estimates, "goal_estimates"), keep_other_sides=True
    )
    with publishing(spark, output) as version_dir:
        return write_responses(
            build_responses(scores, "batch_id", "match_id"),
            "batch_id",
            f"{version_dir}/responses",
        )
