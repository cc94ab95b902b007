"""Tests that streams converge to the batch result despite out-of-order rows, duplicates, restarts and replays."""

import json
import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery
from goalcast.plans.results import read_current_results, get_results_table
from goalcast.queries import ingest, scoring, streams
from goalcast.queries.results import CORRECTED_RESULTS_SQL
from goalcast.sources.tables import table_path
from goalcast.streaming import error_monitor, league_files, predictions, results
from goalcast.streaming.runner import Pace, await_termination, for_each_batch
from tests.odd_rows import make_fixture
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    run_sql,
    write_rows,
)

NUM_INPUT_BATCHES = 3


class StreamReplayHarness:
    """Feeds tables to a stream in batches, restarting it for each one and simulating one crash before a commit."""

    def __init__(self, data: str, work_dir: Path):
        self.data, self.folder = data, work_dir
        self.output = str(work_dir / "output")
        self.checkpoint = str(work_dir / "checkpoint")

    def run(self, start_query: Callable[..., StreamingQuery], *tables: str) -> None:
        rng = random.Random(9)
        shuffled_rows = {
            table: sorted(read_rows(self.data, table), key=lambda _: rng.random())
            for table in tables
        }
        for batch_no in range(NUM_INPUT_BATCHES):
            for table, rows in shuffled_rows.items():
                write_rows(
                    self.folder / f"{table}.parquet" / f"{batch_no}.parquet",
                    table,
                    rows[batch_no::NUM_INPUT_BATCHES],
                )
            source_paths = [table_path(str(self.folder), table) for table in tables]
            await_termination(start_query(*source_paths, self.output, self.checkpoint))
            if batch_no == 1:
                delete_last_commit(self.checkpoint)
                await_termination(
                    start_query(*source_paths, self.output, self.checkpoint)
                )


def delete_last_commit(checkpoint: str) -> None:
    last_commit = max(
        Path(checkpoint, "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def replay(odd_dir, tmp_path, configure) -> StreamReplayHarness:
    configure({"spark.sql.shuffle.partitions": 2})
    return StreamReplayHarness(odd_dir, tmp_path)


def test_predictions(spark, odd_dir, replay):
    def start_query(
        requests_path: str, output_path: str, checkpoint: str
    ) -> StreamingQuery:
        return predictions.start_predictions(
            spark, requests_path, odd_dir, output_path, checkpoint
        )

    replay.run(start_query, "prediction_requests")
    assert_matches_sql(
        predictions.read_predictions(spark, replay.output),
        odd_dir,
        scoring.PREDICTIONS_SQL,
    )
    rejections_sql = f"""SELECT DISTINCT request_id, status AS reason, body
        FROM ({scoring.REQUEST_STATUS_SQL}) JOIN prediction_requests USING (request_id) WHERE status <> 'accepted'"""
    assert_matches_sql(
        predictions.read_rejections(spark, replay.output), odd_dir, rejections_sql
    )


def test_traffic(spark, odd_dir, replay):
    def start_query(
        requests_path: str, output_path: str, checkpoint: str
    ) -> StreamingQuery:
        return predictions.start_traffic_counts(
            spark, requests_path, odd_dir, output_path, checkpoint
        )

    replay.run(start_query, "prediction_requests")
    assert_matches_sql(
        predictions.read_traffic(spark, replay.output),
        odd_dir,
        streams.HOURLY_TRAFFIC_SQL,
    )


def test_league_files(spark, odd_dir, replay):
    replay.run(lambda *paths: league_files.start_loading(spark, *paths), "league_files")
    assert_matches_sql(
        league_files.read_matches(spark, replay.output),
        odd_dir,
        ingest.DELIVERED_MATCHES_SQL,
    )
    quarantined_df = league_files.read_quarantine(spark, replay.output)
    assert_same_rows(
        quarantined_df.filter("reason NOT LIKE '%file'").selectExpr(
            "file_path", "line AS record_text", "reason"
        ),
        run_sql(odd_dir, ingest.MALFORMED_RECORDS_SQL).drop_columns("field_count"),
    )
    file_errors = dict(
        quarantined_df.filter("reason LIKE '%file'")
        .select("file_path", "reason")
        .collect()
    )
    assert (file_errors["201920/short.csv"], file_errors["201920/nothing.csv"]) == (
        "incomplete_file",
        "empty_file",
    )


def test_result_upserts(spark, odd_dir, replay):
    raw_path = table_path(odd_dir, "match_results")
    replay.run(
        lambda *paths: results.start_result_upserts(spark, raw_path, *paths),
        "result_updates",
    )
    assert_matches_sql(
        read_current_results(get_results_table(spark, replay.output)),
        odd_dir,
        CORRECTED_RESULTS_SQL,
    )


def test_team_form(spark, odd_dir, replay):
    replay.run(lambda *paths: results.start_team_form(spark, *paths), "match_results")
    assert_matches_sql(
        results.read_team_form(spark, replay.output), odd_dir, streams.CURRENT_FORM_SQL
    )
    assert "RocksDB" in Path(replay.checkpoint, "offsets", "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_error_monitor(spark, odd_dir, replay):
    replay.run(
        lambda *paths: error_monitor.start_error_monitor(spark, *paths),
        "goal_estimates",
        "match_results",
    )
    assert_matches_sql(
        error_monitor.read_daily_errors(spark, replay.output),
        odd_dir,
        streams.DAILY_ERRORS_SQL,
    )


def test_failed_batch_raises_and_is_replayed_with_same_tag(spark, odd_dir, replay):
    attempts = []

    def fail_once(batch_df, tag: str) -> None:
        attempts.append((tag, batch_df.count()))
        if len(attempts) == 1:
            raise OSError("the disk is full")

    updates_df = Pace().read(
        spark, table_path(odd_dir, "result_updates"), "result_updates"
    )
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        await_termination(
            for_each_batch(updates_df, fail_once, replay.checkpoint, Pace())
        )
    await_termination(for_each_batch(updates_df, fail_once, replay.checkpoint, Pace()))
    assert attempts == [("batch0", len(read_rows(odd_dir, "result_updates")))] * 2
