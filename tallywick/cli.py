"""Command-line interface. Each subcommand runs a job function and exposes its parameters."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallywick.operators.forecast.fitting import TrendModel, standard_model
from tallywick.operators.forecast.windows import SplitPlan
from tallywick.periods import Period
from tallywick.plans import (
    daily_load,
    dashboards,
    experiment,
    forecast_study,
    forecasts,
    ingest,
    morning_report,
    nightly,
    report_upkeep,
    sql_jobs,
    user_table,
)
from tallywick.queries.lookup import print_queries, run_query
from tallywick.session import build_session
from tallywick.sources.database import SETTINGS_PREFIX, Database
from tallywick.streaming.launch import run_live_job

COMMANDS: dict[str, Callable] = {
    "ingest-feed": ingest.ingest_feed,
    "ingest-messages": ingest.ingest_messages,
    "import-exports": ingest.import_exports,
    "extract-user-days": ingest.extract_user_days,
    "nightly": nightly.refresh_nightly,
    "load-yesterday": daily_load.load_yesterday,
    "load-days": daily_load.load_days,
    "catch-up": daily_load.catch_up,
    "rebuild-report": report_upkeep.rebuild_as_loaded,
    "merge-late-rows": report_upkeep.merge_late_rows,
    "reconcile-report": report_upkeep.reconcile_report,
    "publish-report": sql_jobs.publish_report,
    "read-database": sql_jobs.read_database,
    "run-sql": sql_jobs.run_statement,
    "morning-report": morning_report.write_morning_report,
    "service-overlap": dashboards.refresh_service_overlap,
    "campaign-retention": dashboards.refresh_campaign_retention,
    "weekly-lifecycle": dashboards.refresh_weekly_lifecycle,
    "sketch-users": dashboards.add_user_sketches,
    "upsert-users": user_table.upsert_users,
    "analyse-experiment": experiment.analyse_experiment,
    "analyse-all-experiments": experiment.analyse_all_experiments,
    "forecast-study": forecast_study.run_forecast_study,
    "build-series": forecasts.build_series,
    "fit-models": forecasts.fit_models,
    "forecast": forecasts.forecast_from_models,
    "backtest": forecasts.run_backtest,
    "compare-models": forecasts.compare_models,
    "tune-damping": forecasts.tune_damping,
    "tune-and-forecast": forecasts.tune_and_forecast,
    "refresh-states": forecasts.refresh_states,
    "live": run_live_job,
    "query": run_query,
    "list-queries": print_queries,
}

# Maps each parameter type to its argparse converter and metavar. DataFrame options remain paths
# until a Spark session is available to read them.
_OPTION_TYPES = {
    str: (str, None),
    int: (int, "N"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM:SS"),
    Period: (Period.parse, "FIRST_DAY..LAST_DAY"),
    TrendModel: (standard_model, "MODEL"),
    SplitPlan: (SplitPlan.parse, "TRAIN,STEP,HORIZON[,rolling]"),
    DataFrame: (str, "PARQUET_PATH"),
}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if hints[name] in (SparkSession, Database):
            continue
        # Unwrap ``Sequence[X]`` and ``X | None``, since both take values of type X.
        converter, metavar = _OPTION_TYPES[
            next(iter(typing.get_args(hints[name])), hints[name])
        ]
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=converter,
            metavar=metavar,
            nargs="*" if typing.get_origin(hints[name]) is Sequence else None,
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its subcommand's help text."""
    parser = argparse.ArgumentParser(
        prog="tallywick", description="Product analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result. Job exceptions propagate."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    job = COMMANDS[command]
    hints = typing.get_type_hints(job)
    parameters = inspect.signature(job).parameters
    spark = build_session(f"tallywick {command}") if parameters else None
    for name in parameters:
        if hints[name] is SparkSession:
            arguments[name] = spark
        elif hints[name] is DataFrame:
            arguments[name] = spark.read.parquet(arguments[name])
        elif hints[name] is Database:
            arguments[name] = Database.from_settings(spark)
            if arguments[name] is None:
                parser.error(f"{command} needs the Spark setting {SETTINGS_PREFIX}url")
    result = job(**arguments)
    if isinstance(result, DataFrame):
        result.show()
