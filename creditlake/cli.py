"""Command-line interface (`python -m creditlake --help`). Schedulers rely on these commands' exit codes."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditlake.operators.profiling import profile
from creditlake.plans.catalogue import jobs
from creditlake.session import build_session
from creditlake.sources import ingestion
from creditlake.sources.csv_files import read_csv
from creditlake.sources.lake import Lake
from creditlake.sources.manifests import audit_files
from creditlake.storage import checkpoint_dataframe
from creditlake.streaming import (
    customer_arrears,
    file_ingest,
    loan_state,
    monthly_rejections,
)
from creditlake.streaming.runner import FILES_PER_BATCH, read_parquet_stream

SOURCES = {
    "archive": ingestion.credit_archive,
    "unzipped": ingestion.credit_folder,
    "accepted": ingestion.accepted_extract,
    "rejected": ingestion.rejected_extract,
}
STREAMS = {
    "file_ingest": file_ingest,
    "monthly_rejections": monthly_rejections,
    "loan_state": loan_state,
    "customer_arrears": customer_arrears,
}

# Parsers for command-line job options, keyed by the type of the option's default value.
_OPTION_PARSERS = {int: int, date: date.fromisoformat, type(None): str}

# SQL predicates that identify failed rows, keyed by report column. The first column present in the report is used.
_FAILURE_CONDITIONS = {
    "outcome": "outcome = 'blocked'",
    "passed": "NOT passed",
    "is_fresh": "NOT is_fresh",
}


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(argv)
    return args.command(args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="creditlake", description="A consumer-credit lakehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("jobs", _list_jobs)

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=jobs(), metavar="JOB")
    run_parser.add_argument(
        "--tables",
        required=True,
        help="a lake's bronze folder, or a folder of <table>.parquet",
    )
    run_parser.add_argument(
        "--lake", help="where to publish the tables that the job writes"
    )
    run_parser.add_argument(
        "--save-as", metavar="TABLE", help="also publish the job's report in the lake"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="such as as_of=2019-06-30",
    )
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="exit with 1 if a check fails or a table is blocked",
    )
    run_parser.add_argument("--show", type=int, default=20, metavar="ROWS")

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument("--lake", required=True)
    ingest_parser.add_argument(
        "--run-id",
        required=True,
        help="give the same id again to retry only what failed",
    )
    ingest_parser.add_argument(
        "--allow-partial",
        action="store_true",
        help="load an archive or folder that lacks members",
    )
    for name, source in SOURCES.items():
        ingest_parser.add_argument(f"--{name}", metavar="PATH", help=source.__doc__)

    profile_parser = add_command("profile", _profile)
    profile_parser.add_argument("path")
    profile_parser.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet"
    )
    profile_parser.add_argument(
        "--key", action="append", default=[], metavar="COLUMN[,COLUMN]"
    )
    profile_parser.add_argument(
        "--category", action="append", default=[], metavar="COLUMN"
    )
    profile_parser.add_argument("--show", type=int, default=1000, metavar="ROWS")

    audit_parser = add_command("audit", _audit)
    audit_parser.add_argument(
        "manifest",
        help="a Parquet table with a path column, such as <lake>/manifests/accepted",
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="CSV files for file_ingest, Parquet files for the others",
    )
    stream_parser.add_argument("--lake", required=True)
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, metavar="FILES"
    )
    return parser


def _show_report(report: DataFrame, num_rows: int) -> None:
    report.show(num_rows, truncate=60)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the batch jobs."""
    for name, job in jobs().items():
        print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> int:
    """Run a batch job."""
    job = jobs()[args.job]
    parameters = inspect.signature(job).parameters
    options = {"lake_dir": args.lake} if "lake_dir" in parameters else {}
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        parse_option = (
            _OPTION_PARSERS.get(type(parameters[name].default))
            if name in parameters
            else None
        )
        if parse_option is None:
            raise SystemExit(f"{args.job} has no option {name} that can be set here")
        options[name] = parse_option(raw_value)
    if args.save_as and not args.lake:
        raise SystemExit("--save-as needs --lake")
    spark = build_session()
    report = job(spark, args.tables, **options)
    if args.save_as or args.strict:
        report = (
            Lake(spark, args.lake).write(args.save_as, report)
            if args.save_as
            else checkpoint_dataframe(report)
        )
    _show_report(report, args.show)
    is_failure = next(
        (
            condition
            for name, condition in _FAILURE_CONDITIONS.items()
            if name in report.columns
        ),
        "false",
    )
    return 1 if args.strict and not report.filter(is_failure).isEmpty() else 0


def _ingest(args: argparse.Namespace) -> int:
    """Load raw source files into Bronze. Exits with 1 if a source failed."""
    sources = [
        source(path)
        for name, source in SOURCES.items()
        if (path := getattr(args, name))
    ]
    if not sources:
        raise SystemExit(
            f"give at least one of {', '.join(f'--{name}' for name in SOURCES)}"
        )
    if args.allow_partial:
        sources = [
            (
                replace(src, strict=False)
                if isinstance(src, ingestion.ArchiveSource)
                else src
            )
            for src in sources
        ]
    report = ingestion.run_ingestion(
        Lake(build_session(), args.lake), sources, args.run_id
    )
    _show_report(report, sum(len(source.tables) for source in sources))
    return 0 if report.filter(col("outcome") == "failed").isEmpty() else 1


def _profile(args: argparse.Namespace) -> None:
    """Profile any flat Parquet or CSV table."""
    spark = build_session()
    df = (
        read_csv(spark, args.path)
        if args.format == "csv"
        else spark.read.parquet(args.path)
    )
    report = profile(
        df, keys=[key.split(",") for key in args.key], categories=args.category
    )
    _show_report(report.orderBy("metric", "item"), args.show)


def _audit(args: argparse.Namespace) -> None:
    """Check that every file in a manifest exists and is not empty. Fails otherwise."""
    audit_files(build_session().read.parquet(args.manifest), strict=True)


def _stream(args: argparse.Namespace) -> None:
    """Process the files that have arrived in the inbox directory since the last run."""
    spark, job = build_session(), STREAMS[args.name]
    if job is file_ingest:
        stream_df = file_ingest.read_delivery_stream(
            spark, args.inbox, args.files_per_batch
        )
    else:
        schema = spark.read.parquet(args.inbox, recursiveFileLookup=True).schema
        stream_df = read_parquet_stream(spark, args.inbox, schema, args.files_per_batch)
    job.start(stream_df, Lake(spark, args.lake), args.every).awaitTermination()
