"""Command-line interface: `python -m batchwright <job> --data <folder> ...`."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.errors import BatchwrightError, InputError
from batchwright.jobs import Job, discover_jobs, get_job_summary
from batchwright.plans.intake.crm import crm_database_extract
from batchwright.plans.launch.contacts import build_single_request
from batchwright.session import build_session
from batchwright.settings import (
    BATCH_ORDERS,
    BATCH_PICKS,
    DEFAULT_SETTINGS,
    BatchRule,
    ExportSettings,
)
from batchwright.sinks.manifest import get_manifest_table
from batchwright.sources.database import Database
from batchwright.sources.schemas import SCHEMAS
from batchwright.sources.sheets import read_sheet_folder, read_sheet_stream
from batchwright.sources.snapshot import snapshot_frames
from batchwright.sources.tables import Tables
from batchwright.streaming.runtime import AVAILABLE_NOW, Pace

# Only these jobs accept `--holds` and `--sheets`, so other jobs can't silently ignore the flags.
JOBS_USING_HOLDS = {
    "advancing_countries",
    "apply_batch_plan",
    "batch_number_collisions",
    "batch_plan",
    "case_export_rerun",
    "case_export_with_holds",
    "case_workbooks_from_sheets",
    "held_countries",
    "launch_run",
    "launch_workbooks",
    "next_batch",
}
JOBS_USING_APPROVAL_SHEETS = {
    "approval_csv_ingest",
    "approval_file_audit",
    "approval_workbook_ingest",
    "approvals_ingest",
    "approvals_upsert",
    "case_workbooks_from_sheets",
    "contact_export_from_key_sheets",
    "contact_workbooks_from_sheets",
    "stream_approval_files",
}
JOBS_USING_EXPORT_REQUESTS = {"contact_export_for_cases", "contact_request_files"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit status."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session(f"batchwright {args.job.__name__}")
    try:
        source = _build_database(args) if "url" in args else _build_tables(spark, args)
        _save_or_show_result(args.job(spark, source, **_get_job_options(args)), args)
    except BatchwrightError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword-only args as options."""
    parser = argparse.ArgumentParser(prog="batchwright")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in sorted(
        [*discover_jobs().values(), crm_database_extract], key=lambda job: job.__name__
    ):
        subparser = subparsers.add_parser(
            job.__name__, help=get_job_summary(job), description=job.__doc__
        )
        subparser.set_defaults(job=job, holds=None, sheets=None)
        subparser.add_argument(
            "--result", help="save the job's result as this new Parquet folder"
        )
        if job is crm_database_extract:
            _add_database_options(subparser)
        else:
            _add_table_options(subparser, job)
        for parameter in _get_keyword_only_parameters(job):
            _add_job_option(subparser, parameter)
    return parser


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="JDBC URL of the CRM database")
    parser.add_argument(
        "--options-file",
        type=Path,
        help="file of JDBC options such as user=... and password=...",
    )
    parser.add_argument("--connections", type=int, default=Database.connections)


def _add_table_options(parser: argparse.ArgumentParser, job: Job) -> None:
    inputs = parser.add_argument_group("inputs")
    inputs.add_argument(
        "--data", help="folder of <table>.parquet, for tables not given otherwise"
    )
    inputs.add_argument(
        "--snapshot", help="take the CRM tables from the latest snapshot here"
    )
    inputs.add_argument(
        "--countries", help="CSV file with a header, to use as the countries table"
    )
    if job.__name__ in JOBS_USING_APPROVAL_SHEETS:
        inputs.add_argument(
            "--sheets", help="folder of sheets to use as the approval_files table"
        )
    if job.__name__ in JOBS_USING_HOLDS:
        inputs.add_argument(
            "--holds",
            nargs="*",
            type=int,
            help="country numbers to use as the holds table",
        )
    if job.__name__ in JOBS_USING_EXPORT_REQUESTS:
        request = parser.add_argument_group(
            "one request instead of the export_requests table"
        )
        request.add_argument("--country")
        request.add_argument("--batch", type=int)
        request.add_argument("--cases", nargs="+", metavar="CASE_KEY")


def _add_job_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    def add_option(flag: str, default: object, **kwargs) -> None:
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )

    if parameter.name == "output":
        parser.add_argument(
            "--output", required=True, help="folder that the job writes to"
        )
    elif parameter.name == "settings":
        add_option("--product", DEFAULT_SETTINGS.product)
        add_option(
            "--launch-date", DEFAULT_SETTINGS.launch_date, type=date.fromisoformat
        )
        add_option("--term", DEFAULT_SETTINGS.term, type=int)
        add_option("--file-prefix", DEFAULT_SETTINGS.file_prefix)
        add_option(
            "--batch-order", DEFAULT_SETTINGS.batch_rule.order, choices=BATCH_ORDERS
        )
        add_option(
            "--batch-pick", DEFAULT_SETTINGS.batch_rule.pick, choices=BATCH_PICKS
        )
    elif parameter.name == "pace":
        parser.add_argument(
            "--every", help="keep running and poll at this interval: '5 minutes'"
        )
        add_option("--files-per-delivery", AVAILABLE_NOW.files_per_delivery, type=int)
    else:
        arg_type = {datetime: _instant, int: int, float: float}.get(
            type(parameter.default), str
        )
        add_option(
            f"--{parameter.name.replace('_', '-')}", parameter.default, type=arg_type
        )


def _get_keyword_only_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_job_options(args: argparse.Namespace) -> dict[str, object]:
    options = {
        p.name: getattr(args, p.name, None)
        for p in _get_keyword_only_parameters(args.job)
    }
    if "settings" in options:
        options["settings"] = ExportSettings(
            product=args.product,
            launch_date=args.launch_date,
            term=args.term,
            file_prefix=args.file_prefix,
            batch_rule=BatchRule(args.batch_order, args.batch_pick),
        )
    if "pace" in options:
        options["pace"] = Pace(args.every, args.files_per_delivery)
    return options


def _build_database(args: argparse.Namespace) -> Database:
    lines = args.options_file.read_text().splitlines() if args.options_file else []
    options = dict(line.split("=", 1) for line in lines if "=" in line)
    return Database(args.url, options, args.connections)


def _build_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    overrides = snapshot_frames(spark, args.snapshot) if args.snapshot else {}
    if args.sheets and "every" in args:
        overrides["approval_files"] = read_sheet_stream(
            spark, args.sheets, args.files_per_delivery
        )
    elif args.sheets:
        overrides["approval_files"] = read_sheet_folder(spark, args.sheets)
    if args.countries:
        reader = spark.read.options(
            header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
        overrides["countries"] = reader.csv(args.countries, SCHEMAS["countries"])
    if args.holds is not None:
        overrides["holds"] = spark.createDataFrame(
            [(country_no,) for country_no in args.holds], SCHEMAS["holds"]
        )
    if args.job.__name__ in JOBS_USING_EXPORT_REQUESTS:
        request = (args.country, args.batch, args.cases)
        if None not in request:
            overrides["export_requests"] = build_single_request(spark, *request)
        elif request != (None, None, None):
            raise InputError("--country, --batch and --cases must be given together")
    return Tables(spark, args.data, **overrides)


def _save_or_show_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    """Save or preview the result. For export jobs, show the manifest with the latest run first."""
    if args.result:
        result_df.write.parquet(args.result)
    manifest = (
        get_manifest_table(result_df.sparkSession, args.output)
        if "output" in args
        else None
    )
    if manifest is not None and manifest.exists():
        manifest.read().orderBy(F.desc("run"), "kind", "country").show(
            1000, truncate=False
        )
    elif not args.result:
        result_df.show(truncate=60)
