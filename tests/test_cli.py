"""Tests for the CLI and for chaining one job's output into the next job's input."""

import pytest

from goalcast import cli
from goalcast.sources import versions
from goalcast.sources.tables import table_path
from goalcast.streaming.predictions import read_predictions
from tests.support import data_dir


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0 and "--" in capsys.readouterr().out


def test_pipeline_runs_from_raw_results_to_predictions(spark, tmp_path):
    def run_job(job: str, **options) -> None:
        cli.main(
            [
                job,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )

    def get_latest_dir(name: str) -> str:
        return versions.get_latest(spark, str(tmp_path / name)).folder

    input_dir = data_dir("sf0.001")
    model_dir = tmp_path / "model"
    results_path = table_path(input_dir, "match_results")
    fixtures_path = table_path(input_dir, "upcoming_fixtures")
    overrides_path = table_path(input_dir, "promotion_overrides")
    run_job(
        "build-features",
        results=results_path,
        output=tmp_path / "features",
        overrides=overrides_path,
    )
    run_job(
        "train",
        files=f"{get_latest_dir('features')}/league_files",
        model=model_dir,
        trees=2,
        max_depth=3,
        folds=0,
    )
    run_job(
        "build-requests",
        results=results_path,
        fixtures=fixtures_path,
        output=tmp_path / "upcoming",
    )
    run_job(
        "predict",
        requests=f"{get_latest_dir('upcoming')}/requests",
        model=model_dir,
        output=tmp_path / "answers",
    )

    fixtures_df = spark.read.parquet(f"{get_latest_dir('upcoming')}/fixtures").dropna()
    predictions_df = spark.read.parquet(
        f"{get_latest_dir('answers')}/predictions"
    ).dropna()
    assert predictions_df.count() > 100
    expected = fixtures_df.select("match_id", "home_team").collect()
    assert sorted(predictions_df.select("request_id", "home_team").collect()) == sorted(
        expected
    )


def test_streams_and_queries_run_by_name(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    output_dir = str(tmp_path / "stream")
    requests_path = table_path(input_dir, "prediction_requests")
    checkpoint_dir = str(tmp_path / "checkpoint")
    path_args = [
        "--requests",
        requests_path,
        "--model",
        input_dir,
        "--output",
        output_dir,
        "--checkpoint",
        checkpoint_dir,
    ]
    cli.main(["stream-predictions", *path_args])
    cli.main(
        [
            "query",
            "--name",
            "predict",
            "--data",
            input_dir,
            "--output",
            str(tmp_path / "query"),
        ]
    )
    query_df = spark.read.parquet(
        f"{versions.get_latest(spark, str(tmp_path / 'query')).folder}/result"
    )
    assert read_predictions(spark, output_dir).count() == query_df.count() > 0
    with pytest.raises(ValueError, match="league_table"):
        cli.main(
            [
                "query",
                "--name",
                "nonsense",
                "--data",
                input_dir,
                "--output",
                str(tmp_path / "query"),
            ]
        )
