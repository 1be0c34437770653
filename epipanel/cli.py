"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from epipanel.jobs.build import build_panel, store_whole_week_panel
from epipanel.jobs.census import load_census_release
from epipanel.jobs.compare import compare_models, study_target
from epipanel.jobs.describe import describe_panel
from epipanel.jobs.hospital_reports import upsert_hospital_reports
from epipanel.jobs.ingest import ingest_feeds
from epipanel.jobs.refresh import refresh_panel
from epipanel.jobs.replay import WAIT_DAYS, replay_test_year
from epipanel.jobs.responses import load_response
from epipanel.jobs.scoring import score_year, train_models
from epipanel.jobs.whole_study import run_stored_study, run_study
from epipanel.plans.features import (
    FEATURES,
    FREQUENCIES,
    MONTHLY,
    TARGET,
    VARIABLE_NAMES,
)
from epipanel.queries.catalog import all_queries
from epipanel.session import build_session
from epipanel.sources.downloads import land_downloads
from epipanel.sources.feeds import FEEDS
from epipanel.sources.reports import write_report
from epipanel.streaming.distinct_cases import start_distinct_cases
from epipanel.streaming.excess_deaths import start_excess_deaths
from epipanel.streaming.hospital_totals import start_hospital_totals
from epipanel.streaming.inbox import FileStreamSource
from epipanel.streaming.latest_coverage import start_latest_coverage
from epipanel.streaming.live_panel import start_live_panel
from epipanel.streaming.model_scoring import start_model_scoring
from epipanel.study import Study


def run_query(spark: SparkSession, name: str, tables: str, output: str) -> DataFrame:
    """Run a predefined query and write the result as Parquet to ``<output>/<name>``."""
    return write_report(all_queries()[name](spark, tables), f"{output}/{name}")


def _build_feed_inboxes(folder: str) -> dict[str, FileStreamSource]:
    return {feed.name: FileStreamSource(f"{folder}/{feed.name}") for feed in FEEDS}


COMMANDS: dict[str, Callable[..., Any]] = {
    "land-downloads": land_downloads,
    "load-response": load_response,
    "build-panel": build_panel,
    "describe-panel": describe_panel,
    "compare-models": compare_models,
    "study-target": study_target,
    "run-study": run_study,
    "run-stored-study": run_stored_study,
    "replay-test-year": replay_test_year,
    "load-census": load_census_release,
    "store-panel": store_whole_week_panel,
    "refresh-panel": refresh_panel,
    "ingest-feeds": ingest_feeds,
    "upsert-hospital-reports": upsert_hospital_reports,
    "train-models": train_models,
    "score-year": score_year,
    "stream-panel": start_live_panel,
    "stream-hospital-totals": start_hospital_totals,
    "stream-distinct-cases": start_distinct_cases,
    "stream-excess-deaths": start_excess_deaths,
    "stream-latest-coverage": start_latest_coverage,
    "stream-scores": start_model_scoring,
    "query": run_query,
}

# Each command exposes the options that match its job function's parameter names.
_OPTIONS: dict[str, dict[str, Any]] = {
    "name": {
        "required": True,
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "tables": {"required": True, "help": "folder of <table>.parquet inputs"},
    "downloads": {
        "required": True,
        "help": "folder with the census CSV, the region JSON and the feed JSON",
    },
    "response": {
        "required": True,
        "help": "a file that holds one JSON array of flat objects",
    },
    "feed": {
        "required": True,
        "choices": [feed.name for feed in FEEDS],
        "help": "the feed that the response is of",
    },
    "lookups": {
        "required": True,
        "help": "folder with the code, label and exclusion tables",
    },
    "panel": {
        "required": True,
        "help": "a CSV panel, a stored panel, or a folder with area_weeks.parquet",
    },
    "census_csv": {
        "required": True,
        "help": "a census file as published, or a folder of its parts",
    },
    "release": {
        "required": True,
        "type": int,
        "help": "its year; the estimates of a later release win",
    },
    "saved_models": {"required": True, "help": "the output of train-models"},
    "inbox": {
        "required": True,
        "type": FileStreamSource,
        "help": "folder that Parquet files arrive in",
    },
    "inboxes": {
        "required": True,
        "type": _build_feed_inboxes,
        "help": "folder with one inbox per feed",
    },
    "output": {"required": True, "help": "where the job writes"},
    "until": {
        "required": True,
        "type": date.fromisoformat,
        "help": "take in what came before this day",
    },
    "epi_year": {"required": True, "type": int, "help": "the epi-year to score"},
    "frequency": {
        "choices": FREQUENCIES,
        "default": MONTHLY,
        "help": "whether the models work on months or on weeks",
    },
    "target": {
        "default": TARGET,
        "help": f"a numeric column of a CSV panel, or one of: {', '.join(VARIABLE_NAMES)}",
    },
    "features": {
        "default": FEATURES,
        "nargs": "+",
        "metavar": "NAME",
        "help": "likewise",
    },
    "wait_days": {
        "type": int,
        "default": WAIT_DAYS,
        "nargs": "+",
        "help": "the days after a week to estimate it at",
    },
    "interval": {
        "help": "keep running and look for files this often, such as '10 minutes'"
    },
}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="epipanel", description="Build, describe and model weekly health panels."
    )
    parser.add_argument(
        "--master", help="the Spark master, where spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in parameters:
            if parameter in _OPTIONS:
                subparser.add_argument(_to_cli_flag(parameter), **_OPTIONS[parameter])
        if "study" in parameters:
            for field in fields(Study):
                parse = date.fromisoformat if field.type is date else field.type
                default = field.default
                subparser.add_argument(
                    _to_cli_flag(field.name),
                    type=parse,
                    default=default,
                    help=f"default {default}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    args = vars(build_parser().parse_args(argv))
    job = COMMANDS[args.pop("command")]
    spark = build_session(args.pop("master"))
    if study_kwargs := {
        field.name: args.pop(field.name)
        for field in fields(Study)
        if field.name in args
    }:
        args["study"] = Study(**study_kwargs)
    result = job(spark, **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
