"""Command-line interface. See ``python -m tellsign --help``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tellsign.analyses import (
    ANALYSES,
    Analysis,
    read_summary,
    run_analyses,
    run_analysis,
)
from tellsign.customers.incremental import CustomerMaster
from tellsign.ingest.deliveries import AccessTable, Ledger, LoginTable, Roster
from tellsign.insiders.incremental import AlertBook
from tellsign.logins.incremental import FlaggedLog
from tellsign.plans.catalog import JOBS
from tellsign.rules import Limits
from tellsign.session import build_session
from tellsign.sources import files
from tellsign.sources.csv import csv_sink
from tellsign.sources.inputs import InputCatalog
from tellsign.sources.parquet import write_table
from tellsign.sources.store import TableStore
from tellsign.streaming.change_points import ChangePointAlerts
from tellsign.streaming.customers import LiveAccounts
from tellsign.streaming.expiring import ExpiringBreaches, ExpiringTravel
from tellsign.streaming.insiders import WorkingSessions
from tellsign.streaming.job import UpsertJob
from tellsign.streaming.logins import (
    BreachAlerts,
    BruteForceWindows,
    FailureWatchlist,
    TravelAlerts,
)
from tellsign.streaming.sprays import SprayWaves

_ANALYSES_BY_NAME = {analysis.name: analysis for analysis in ANALYSES}
# Job-specific options of ``run``, named after the corresponding job parameters.
_JOB_OPTIONS = ("model_dir", "since", "load", "every", "horizon", "rebuild")
# Stores maintained by jobs, keyed by directory name.
_STORES = {
    "roster": Roster,
    "ledger": Ledger,
    "delivered_logins": LoginTable,
    "delivered_accesses": AccessTable,
    "flagged_log": FlaggedLog,
    "insider_alerts": AlertBook,
    "customer_totals": CustomerMaster,
    "live_watchlist": FailureWatchlist,
    "live_brute_force": BruteForceWindows,
    "live_travel": TravelAlerts,
    "live_breaches": BreachAlerts,
    "live_sprays": SprayWaves,
    "live_sessions": WorkingSessions,
    "live_shifts": ChangePointAlerts,
    "live_accounts": LiveAccounts,
}
# Job variants that write different tables to the same directories when run with a horizon.
_EXPIRING_STORES = {"live_travel": ExpiringTravel, "live_breaches": ExpiringBreaches}
# Methods that read each exportable store as a DataFrame.
_EXPORTS = {
    "roster": Roster.rows,
    "ledger": Ledger.rows,
    "delivered_logins": LoginTable.rows,
    "flagged_log": FlaggedLog.rows,
    "insider_alerts": AlertBook.alerts,
    "customer_totals": CustomerMaster.accounts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its summary or first rows."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run":
        job_params = inspect.signature(JOBS[args.job]).parameters
        for name in _get_provided_args(args, _JOB_OPTIONS).keys() - job_params.keys():
            parser.error(f"{args.job} does not take {_to_cli_flag(name)}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tellsign").setLevel(logging.INFO)
    spark = build_session(f"tellsign {args.command}")
    if args.command == "compact":
        print(*_compact(spark, args), sep="\n")
        return
    handlers = {"run": _run_job, "all": _run_analyses, "export": _export}
    handlers.get(args.command, _run_analysis)(spark, args).show(truncate=60)


def _run_analysis(spark: SparkSession, args: Namespace) -> DataFrame:
    run_analysis(
        spark,
        _ANALYSES_BY_NAME[args.command].under(_limits(args)),
        _build_inputs(args),
        args.output,
    )
    return read_summary(spark, args.output)


def _run_analyses(spark: SparkSession, args: Namespace) -> DataFrame:
    selected = [
        analysis.under(_limits(args))
        for analysis in ANALYSES
        if analysis.name in args.only
    ]
    return run_analyses(spark, _build_inputs(args), args.output, selected)


def _run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    job = JOBS[args.job]
    options = _get_provided_args(args, _JOB_OPTIONS)
    job_params = inspect.signature(job).parameters
    if "limits" in job_params and _get_provided_args(args, Limits().by_name()):
        options["limits"] = _limits(args)
    if "output_dir" in job_params:
        result = job(spark, args.input, args.output, **options)
    else:
        result = write_table(
            job(spark, args.input, **options), f"{args.output}/{args.job}"
        )
    return csv_sink(result, args.csv) if args.csv else result


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    job = _STORES[args.store](spark, _resolve_store_path(spark, args))
    return csv_sink(_EXPORTS[args.store](job), args.output)


def _compact(spark: SparkSession, args: Namespace) -> list[str]:
    path = _resolve_store_path(spark, args)
    job_cls = _STORES[args.store]
    expiring_cls = _EXPIRING_STORES.get(args.store)
    if expiring_cls and files.exists(spark, f"{path}/{expiring_cls.tables[0].name}"):
        return expiring_cls.reopen(spark, path).compact()
    if issubclass(job_cls, UpsertJob):
        return TableStore(spark, path, job_cls.tables).compact()
    return job_cls(spark, path).store.compact()


def _resolve_store_path(spark: SparkSession, args: Namespace) -> str:
    path = f"{args.input}/{args.store}"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{args.input} has no store {args.store}")
    return path


def _limits(args: Namespace) -> Limits:
    return Limits().changed(**_get_provided_args(args, Limits().by_name()))


def _build_inputs(args: Namespace) -> InputCatalog:
    tables = [table for analysis in ANALYSES for table in analysis.tables]
    return InputCatalog(args.input, _get_provided_args(args, tables))


def _get_provided_args(args: Namespace, names: Collection[str]) -> dict:
    return {
        name: value
        for name, value in vars(args).items()
        if name in names and value is not None
    }


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tellsign", description="Behavioural analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, description: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--output", required=True, help="folder to write to")
        return subparser

    for name, analysis in _ANALYSES_BY_NAME.items():
        _add_analysis_options(add_command(name, f"run the {name} analysis"), [analysis])
    all_parser = add_command(
        "all", "publish the three analyses, resuming a stopped run"
    )
    all_parser.add_argument(
        "--only", nargs="+", choices=_ANALYSES_BY_NAME, default=list(_ANALYSES_BY_NAME)
    )
    _add_analysis_options(all_parser, ANALYSES)
    run_parser = add_command("run", "run any job that 'list' shows, on Parquet tables")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--model-dir", help="score with this saved model instead of training"
    )
    run_parser.add_argument(
        "--since", type=date.fromisoformat, help="start of the new or held-out period"
    )
    run_parser.add_argument(
        "--load", help="add the input to a stored result under this name"
    )
    run_parser.add_argument(
        "--every", help="keep a stream running with this interval, such as '1 minute'"
    )
    run_parser.add_argument(
        "--horizon",
        type=_parse_seconds,
        help="seconds after which stream state expires",
    )
    run_parser.add_argument(
        "--rebuild", nargs="+", type=date.fromisoformat, help="snapshots to redo"
    )
    run_parser.add_argument(
        "--csv", metavar="PATH", help="also overwrite this folder with the result"
    )
    _add_limit_options(run_parser, Limits().by_name())
    export_parser = add_command(
        "export", "write a store's table as CSV; INPUT is its job's output folder"
    )
    export_parser.add_argument("store", choices=_EXPORTS)
    compact_parser = subparsers.add_parser(
        "compact", help="rewrite a store, and list what that supersedes"
    )
    compact_parser.add_argument("store", choices=_STORES)
    compact_parser.add_argument(
        "--input", required=True, help="the output folder of the store's job"
    )
    subparsers.add_parser("list", help="show all jobs")
    return parser


def _add_analysis_options(parser: ArgumentParser, analyses: Sequence[Analysis]) -> None:
    for analysis in analyses:
        for table in analysis.tables:
            parser.add_argument(
                _to_cli_flag(table), metavar="PATH", help=f"default: INPUT/{table}"
            )
        _add_limit_options(parser, asdict(analysis.rules))


def _add_limit_options(parser: ArgumentParser, limits: Mapping[str, float]) -> None:
    for name, default in limits.items():
        parser.add_argument(
            _to_cli_flag(name), type=type(default), help=f"default: {default}"
        )
