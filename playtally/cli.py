"""Command-line interface for running the batch job, streaming jobs and predefined queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.reshaping import cast_decimals_to_double
from playtally.plans.cleansing import cleanse_catalog
from playtally.plans.etl import EtlJob, publish_dashboard, run_etl, run_etl_with_reports
from playtally.plans.reports import ReportOptions
from playtally.queries import (
    curation,
    estimates,
    loading,
    market,
    models,
    quality,
    reports,
    revisions,
    streams,
    titles,
)
from playtally.schema import LANDED_SCHEMA, REVISION_SCHEMA
from playtally.session import get_session
from playtally.sources.catalog import SAVE_MODES
from playtally.sources.watched import file_stream_reader
from playtally.streaming.ingest import start_ingest
from playtally.streaming.monitoring import DailyRevisions, RevisionAlerts
from playtally.streaming.releases import CurrentReleases, TopTitles
from playtally.streaming.totals import DimensionTotals, ReleasesPerYear

_Settings = TypeVar("_Settings", EtlJob, ReportOptions)

_QUERY_MODULES = (
    loading,
    curation,
    reports,
    quality,
    revisions,
    market,
    streams,
    estimates,
    models,
    titles,
)

_STREAM_JOBS = {
    "dimension_totals": DimensionTotals,
    "releases_per_year": ReleasesPerYear,
    "current_releases": CurrentReleases,
    "daily_revisions": DailyRevisions,
}
_STREAM_JOBS_WITH_LANDED_TABLE = {
    "top_titles": TopTitles,
    "revision_alerts": RevisionAlerts,
}


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _settings_from_args(
    settings_cls: type[_Settings], arguments: argparse.Namespace
) -> _Settings:
    return settings_cls(
        **{field.name: getattr(arguments, field.name) for field in fields(settings_cls)}
    )


def _etl(arguments: argparse.Namespace) -> None:
    spark = get_session()
    job = _settings_from_args(EtlJob, arguments)
    if arguments.reports is None:
        run_etl(spark, job)
        return
    report_dir = f"{arguments.reports}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}"
    for name, report in run_etl_with_reports(
        spark, job, _settings_from_args(ReportOptions, arguments)
    ).items():
        report.write.parquet(f"{report_dir}/{name}")
    print(f"Reports are in {report_dir}")


def _publish(arguments: argparse.Namespace) -> None:
    job = _settings_from_args(EtlJob, arguments)
    options = _settings_from_args(ReportOptions, arguments)
    publish_dashboard(
        get_session(), job, arguments.curated_table, arguments.folder, options
    )


def _cleanse(arguments: argparse.Namespace) -> None:
    landed_df = get_session().read.schema(LANDED_SCHEMA).parquet(arguments.landed)
    cleanse_catalog(landed_df, arguments.table, arguments.folder)


def _watch(arguments: argparse.Namespace) -> None:
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    start_ingest(
        get_session(), arguments.source, arguments.table, arguments.progress, **trigger
    ).awaitTermination()


def _stream(arguments: argparse.Namespace) -> None:
    if arguments.job in _STREAM_JOBS_WITH_LANDED_TABLE and not arguments.landed:
        raise SystemExit(f"playtally: error: {arguments.job} needs --landed")
    spark = get_session()
    if arguments.job in _STREAM_JOBS:
        job = _STREAM_JOBS[arguments.job](spark, arguments.folder)
    else:
        landed_df = spark.read.schema(LANDED_SCHEMA).parquet(arguments.landed)
        job = _STREAM_JOBS_WITH_LANDED_TABLE[arguments.job](
            spark, arguments.folder, landed_df
        )
    # The revision schema is a superset of the sales schema, and each job reads only the columns it needs.
    job.catch_up(file_stream_reader(spark, REVISION_SCHEMA).parquet(arguments.source))
    _write_or_show(cast_decimals_to_double(job.result()), arguments.output)


def _query(arguments: argparse.Namespace) -> None:
    _write_or_show(
        get_available_queries()[arguments.name](get_session(), arguments.data_dir),
        arguments.output,
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _list(_: argparse.Namespace) -> None:
    for name, query in get_available_queries().items():
        print(f"{name:32}{query.__doc__}")


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="folder of delivered CSV files")
    parser.add_argument("--table", required=True, help="name of the landed table")
    parser.add_argument(
        "--export",
        required=True,
        help="folder for the curated CSV files; it is replaced",
    )
    parser.add_argument("--location", help="folder for the landed table's files")
    parser.add_argument(
        "--mode",
        choices=SAVE_MODES,
        default="ignore",
        help="what to do if the landed table exists",
    )
    parser.add_argument(
        "--complete-rows-only",
        action="store_true",
        help="leave out rows that lack a value",
    )
    report_group = parser.add_argument_group("report options")
    for field in fields(ReportOptions):
        flag = f"--{field.name.replace('_', '-')}"
        report_group.add_argument(
            flag, type=field.type, default=field.default, help="default: %(default)s"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playtally", description="Video-game sales analytics on Spark."
    )
    commands = parser.add_subparsers(required=True)

    etl = commands.add_parser(
        "etl", help="land CSV files, curate the rows and export them"
    )
    etl.set_defaults(run=_etl)
    _add_job_arguments(etl)
    etl.add_argument(
        "--reports", help="folder in which each run adds its fifteen reports as Parquet"
    )

    publish = commands.add_parser(
        "publish",
        help="as etl, and keep the curated rows and the charts' data as tables",
    )
    publish.set_defaults(run=_publish)
    _add_job_arguments(publish)
    publish.add_argument(
        "--curated-table",
        required=True,
        help="name of the curated table and prefix of the charts",
    )

    cleanse = commands.add_parser(
        "cleanse",
        help="store a catalog with one row per release, and the rest for review",
    )
    cleanse.set_defaults(run=_cleanse)
    cleanse.add_argument(
        "--landed", required=True, help="Parquet folder of the landed sales"
    )
    cleanse.add_argument(
        "--table",
        required=True,
        help="name of the catalog table and prefix of the review table",
    )
    for command in (publish, cleanse):
        command.add_argument(
            "--folder",
            help="folder in which each table replaces a subfolder of its name",
        )

    watch = commands.add_parser(
        "watch", help="append new CSV files to a typed table, each exactly once"
    )
    watch.set_defaults(run=_watch)
    watch.add_argument(
        "--source", required=True, help="folder in which the files arrive"
    )
    watch.add_argument("--table", required=True, help="Parquet folder to append to")
    watch.add_argument(
        "--progress", required=True, help="folder in which progress is saved"
    )
    watch.add_argument(
        "--every",
        help="keep running, such as every '1 minute'; by default, catch up and stop",
    )

    stream = commands.add_parser(
        "stream", help="bring a streaming job up to date and give its result"
    )
    stream.set_defaults(run=_stream)
    stream.add_argument("job", choices=[*_STREAM_JOBS, *_STREAM_JOBS_WITH_LANDED_TABLE])
    stream.add_argument(
        "--source",
        required=True,
        help="folder in which Parquet files of sales or revisions arrive",
    )
    stream.add_argument(
        "--folder", required=True, help="folder for the job's progress and result"
    )
    stream.add_argument(
        "--landed",
        help="Parquet folder of the landed sales, for top_titles and revision_alerts",
    )

    query = commands.add_parser("query", help="run a ready-made query on a data folder")
    query.set_defaults(run=_query)
    query.add_argument(
        "name",
        choices=get_available_queries(),
        metavar="name",
        help="see the list command",
    )
    query.add_argument("data_dir", help="folder with the sales tables")
    for command in (stream, query):
        command.add_argument(
            "--output",
            help="new Parquet folder for the result; by default, print its first rows",
        )

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)
