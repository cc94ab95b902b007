"""Command-line interface: `python -m goalcast <job> ...`.

Each job's options are generated from its function's parameters, so the function's signature and docstring
are the single source of truth.
"""

import argparse
import contextlib
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql.streaming import StreamingQuery

from goalcast.plans import (
    encode,
    features,
    forecast,
    ingest,
    predict,
    promote,
    results,
    train,
)
from goalcast.queries.catalog import save_query
from goalcast.session import build_session
from goalcast.streaming import (
    error_monitor,
    league_files,
    league_sync,
    predictions,
    retraining,
)
from goalcast.streaming import results as result_streams
from goalcast.streaming.runner import await_termination

JOBS: dict[str, Callable] = {
    "ingest": ingest.load_league_files,
    "find-malformed": ingest.quarantine_malformed,
    "clean-results": results.clean_results,
    "repair-results": results.repair_results,
    "upsert-results": results.upsert_results,
    "build-features": features.build_feature_files,
    "refresh-features": features.refresh_features,
    "build-requests": features.build_fixture_requests,
    "build-vocabularies": encode.build_vocabularies,
    "index": encode.index_archive,
    "index-fixtures": encode.index_fixtures,
    "assemble": encode.assemble_archive,
    "assemble-extended": encode.assemble_extended,
    "assemble-odds": encode.assemble_odds,
    "train": train.build_model,
    "train-on-archive": train.train_on_archive,
    "tune": train.tune_model,
    "promote": promote.promote_model,
    "export-forest": train.export_forest,
    "import-model": train.import_model,
    "predict": predict.predict,
    "export-responses": predict.export_responses,
    "forecast": forecast.forecast,
    "forecast-from-odds": forecast.forecast_from_odds,
    "simulate-season": forecast.simulate_season,
    "stream-predictions": predictions.start_predictions,
    "stream-traffic": predictions.start_traffic_counts,
    "stream-league-files": league_files.start_loading,
    "sync-league-folder": league_sync.start_league_sync,
    "stream-upserts": result_streams.start_result_upserts,
    "stream-team-form": result_streams.start_team_form,
    "stream-errors": error_monitor.start_error_monitor,
    "stream-retraining": retraining.start_retraining,
    "stream-serving": retraining.start_serving,
    "query": save_query,
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add one option per job parameter. A dataclass parameter, such as `ForestSettings`, gets one per field."""
    for parameter in _get_job_parameters(job):
        param_type = parameter.annotation
        flag = "--" + parameter.name.replace("_", "-")
        if dataclasses.is_dataclass(param_type):
            _add_job_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, required=True)
        else:
            parser.add_argument(
                flag,
                type=(get_args(param_type) or [param_type])[0],
                nargs="+" if get_origin(param_type) is Sequence else None,
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict:
    def resolve_value(parameter: inspect.Parameter):
        param_type = parameter.annotation
        return (
            param_type(**_build_job_kwargs(param_type, args))
            if dataclasses.is_dataclass(param_type)
            else getattr(args, parameter.name)
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_job_parameters(job)
    }


def build_parser(jobs: Mapping[str, Callable], program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Runs one job on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "goalcast",
) -> None:
    """Run one job. A batch job prints the first rows of its result; a stream runs until it ends or is interrupted."""
    args = build_parser(jobs, program).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("goalcast").setLevel(logging.INFO)
    job = jobs[args.job]
    result = job(build_session(args.master), **_build_job_kwargs(job, args))
    if isinstance(result, StreamingQuery):
        with contextlib.suppress(KeyboardInterrupt):
            await_termination(result)
    else:
        result.show()
