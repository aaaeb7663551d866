"""Run the daily collections job, or any other job in the package, from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from duewatch import catalog, schemas
from duewatch.config import Settings
from duewatch.plans.enrolment import extract_enrolment
from duewatch.plans.ingestion import read_landing_inputs, read_location
from duewatch.plans.report import (
    ReportInputs,
    export_manifest_path,
    export_report,
    list_superseded_reports,
    run_daily_job,
)
from duewatch.session import build_session
from duewatch.sources.database import DatabaseTable
from duewatch.sources.outputs import publish
from duewatch.sources.tables import Tables
from duewatch.sources.workbooks import scan_drop_folders
from duewatch.streaming.contacts import ContactSummaryJob
from duewatch.streaming.snapshots import list_obsolete_states


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
    elif args.command == "replaced":
        spark = build_session()
        for folder in list_superseded_reports(
            spark, args.output
        ) + list_obsolete_states(spark, args.output):
            print(folder)
    else:
        _execute_command(parser, args)


def _execute_command(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    try:
        settings = Settings.from_mapping(args.run_date, args.settings)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("duewatch").setLevel(logging.INFO)
    try:
        result = args.handler(build_session(args.master), args, settings)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.show:
        result.show(args.show)


def _list_jobs() -> None:
    for name, job in catalog.jobs().items():
        package = job.__module__.split(".")[1]
        description = inspect.getdoc(job).splitlines()[0]
        print(f"{package:10} {name:30} {description}")


def _run_daily(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    tables = Tables(spark, args.tables, dict(args.location))
    overrides = {}
    if args.drop_folders:
        files = scan_drop_folders(spark, args.drop_folders)
        overrides = read_landing_inputs(files, args.output, settings)
    overrides |= {
        name: read_location(spark, path, name, settings) for name, path in args.location
    }
    if args.database:
        columns = args.database.pop("columns", ("member_id", "joined_at"))
        overrides["enrolment"] = extract_enrolment(
            spark, DatabaseTable(**args.database), columns
        )
    inputs = ReportInputs.from_tables(tables, **overrides).current()
    if args.incremental:
        summary_df = ContactSummaryJob(tables, settings, args.output).catch_up()
        inputs = replace(inputs, contact_summary=summary_df)
    report_df = run_daily_job(inputs, args.output, settings)
    if args.export:
        export_report(report_df, args.output, settings)
        print(export_manifest_path(spark, args.output, settings))
    return report_df


def _run_job(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    job = catalog.jobs()[args.job]
    available_kwargs = {"settings": settings, "output_dir": args.output}
    job_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in available_kwargs
    }
    result = job(spark, args.tables, **job_kwargs)
    return (
        result
        if "output_dir" in job_kwargs
        else publish(result, f"{args.output}/{args.job}")
    )


def _run_stream(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    tables = Tables(spark, args.tables)
    job = catalog.discover_streaming_jobs()[args.stream](
        tables, settings, args.output, args.files_per_batch
    )
    job.start(args.every).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--tables", required=True, metavar="DIR", help="folder of the input tables"
    )
    common.add_argument(
        "--output", required=True, metavar="DIR", help="folder for results and state"
    )
    common.add_argument(
        "--run-date", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    common.add_argument(
        "--settings",
        type=_load_json_file,
        default={},
        metavar="FILE",
        help="policy, as JSON",
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--show", type=int, metavar="N", help="print the result's first N rows"
    )

    parser = argparse.ArgumentParser(prog="duewatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs")
    replaced_parser = subparsers.add_parser(
        "replaced", help="list report folders that are no longer read"
    )
    replaced_parser.add_argument("--output", required=True, metavar="DIR")

    daily_parser = subparsers.add_parser(
        "daily", parents=[common], help="extend the ledger and publish the report"
    )
    daily_parser.set_defaults(handler=_run_daily)
    daily_parser.add_argument(
        "--location",
        action="append",
        default=[],
        type=_parse_path_override,
        metavar="TABLE=PATH",
        help="an input that lies elsewhere: Parquet, a .csv or .xlsx file, a folder of workbooks,"
        " or 'FOLDER/*.csv' or 'FOLDER/*.parquet' for a drop folder's newest delivery",
    )
    contacts_group = daily_parser.add_mutually_exclusive_group()
    contacts_group.add_argument(
        "--drop-folders", metavar="GLOB", help="read the offices' workbooks"
    )
    contacts_group.add_argument(
        "--incremental", action="store_true", help="read only new contact files"
    )
    daily_parser.add_argument(
        "--database",
        type=_load_json_file,
        metavar="FILE",
        help="fetch enrolment over JDBC",
    )
    daily_parser.add_argument(
        "--export", action="store_true", help="also export the report as CSV"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[common], help="run one job and save its result"
    )
    run_parser.set_defaults(handler=_run_job)
    run_parser.add_argument(
        "job",
        choices=catalog.jobs(),
        metavar="JOB",
        help="a name from the list command",
    )

    follow_parser = subparsers.add_parser(
        "follow", parents=[common], help="run a stream"
    )
    follow_parser.set_defaults(handler=_run_stream)
    follow_parser.add_argument("stream", choices=catalog.discover_streaming_jobs())
    follow_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; default: catch up and stop",
    )
    follow_parser.add_argument("--files-per-batch", type=int, metavar="N")
    return parser


def _load_json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _parse_path_override(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in schemas.TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(schemas.TABLES)}"
        )
    return name, path
