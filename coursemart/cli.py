"""Command-line interface with one subcommand per schedulable job."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from coursemart.errors import DataError
from coursemart.jobs import discover_table_jobs
from coursemart.plans import repairs, stages
from coursemart.plans.daily import run_daily_job
from coursemart.plans.feeds import Feeds
from coursemart.plans.loading import load_reports
from coursemart.plans.quarantine import QuarantineRun
from coursemart.plans.runs import RetryPolicy, read_run_history
from coursemart.plans.warehouse import Warehouse, fact_table
from coursemart.session import build_session, checkpoint
from coursemart.sources import delivered
from coursemart.sources.database import DatabaseTable
from coursemart.sources.report_csv import read_report_files
from coursemart.sources.services import LiveService, RecordedService, Service
from coursemart.sources.web import HOLIDAY_URL, POSTAL_URL, http_get
from coursemart.streaming.incremental import FileDropLoad

log = logging.getLogger(__name__)

# Read credentials from environment variables to keep them out of process listings.
_CREDENTIAL_ENV_VARS = {
    "user": "COURSEMART_DATABASE_USER",
    "password": "COURSEMART_DATABASE_PASSWORD",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its summary as JSON. Return exit code 1 for invalid paths or data."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coursemart").setLevel(logging.INFO)
    try:
        summary = args.command(args)
    except (DataError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    print(json.dumps(summary, indent=2))
    return 1 if summary.get("broken_rule") else 0


def _daily(args: argparse.Namespace) -> dict:
    """Clean, enrich, mask, load and audit delivered files."""
    warehouse = _warehouse(args)
    if args.bulk or args.line_delimited:
        feeds = Feeds.from_exports(
            warehouse.spark, args.sales, args.engagement, args.line_delimited
        )
    else:
        feeds = Feeds.from_folders(warehouse.spark, args.sales, args.engagement)
    now = datetime.now(UTC)
    run_id = args.run_id or f"{now:%Y%m%dT%H%M%S}"
    retry_policy = RetryPolicy(args.retries, args.retry_wait)
    if args.quarantine:
        summary = QuarantineRun(warehouse, run_id).run(
            feeds, now, retry_policy, args.recover_dates
        )
    else:
        run = run_daily_job(
            feeds, warehouse, run_id, now, retry_policy, args.strict, args.recover_dates
        )
        summary = run.summary
    return {"run_id": run_id} | summary


def _release(args: argparse.Namespace) -> dict:
    """Retry failed lookups and load the quarantined sales that depend on them."""
    return QuarantineRun(_warehouse(args), args.run_id).release()


def _history(args: argparse.Namespace) -> dict:
    """List the outcome of every run, including failed runs."""
    return {"runs": read_run_history(_warehouse(args))}


def _catch_up(args: argparse.Namespace) -> dict:
    """Run the daily load incrementally, processing only new sales files."""
    warehouse = _warehouse(args)
    files = delivered.list_delivered_files(warehouse.spark, args.engagement)
    parsed = checkpoint(delivered.parse_engagement_files(files))
    job = FileDropLoad(
        warehouse, delivered.as_engagement_feed(parsed, delivered.ARRIVAL_ORDER)
    )
    job.catch_up_with_folder(args.sales)
    skipped_count = delivered.skipped_files(parsed, "engagement").count()
    return {"skipped_engagement_files": skipped_count} | job.last_summary


def _load(args: argparse.Namespace) -> dict:
    """Upsert finished report CSVs and audit the fact table."""
    warehouse = _warehouse(args)
    reports = read_report_files(warehouse.spark, args.reports, args.by_folder)
    return load_reports(reports, warehouse.target, warehouse.folder) | _audit(args)


def _audit(args: argparse.Namespace) -> dict:
    """Audit the fact table."""
    warehouse = _warehouse(args)
    findings = stages.findings_table(warehouse.spark, warehouse.folder)
    return stages.audit_target(warehouse.target, findings)


def _repair_masks(args: argparse.Namespace) -> dict:
    """Mask or clear exposed tax IDs and audit the fact table."""
    return {"repaired": repairs.repair_masks(_warehouse(args).target).count()} | _audit(
        args
    )


def _redact_text(args: argparse.Namespace) -> dict:
    """Mask tax IDs in free-text fields."""
    return {"redacted": repairs.redact_free_text(_warehouse(args).target).count()}


def _backfill_locations(args: argparse.Namespace) -> dict:
    """Backfill missing locations for stored sales."""
    warehouse = _warehouse(args)
    return {
        "filled": repairs.backfill_locations(warehouse.target, warehouse.postal).count()
    }


def _correct_holidays(args: argparse.Namespace) -> dict:
    """Correct stored holiday flags using the holiday lookup."""
    warehouse = _warehouse(args)
    corrected = repairs.correct_holiday_flags(
        warehouse.target, warehouse.holidays.entries()
    )
    return {"corrected": corrected.count()}


def _locations(args: argparse.Namespace) -> dict:
    """List the current and superseded directories of the Parquet fact table."""
    target = fact_table(build_session(), args.warehouse)
    return {"current": target.locations(), "superseded": target.superseded_locations()}


def _jobs(_: argparse.Namespace) -> dict:
    """List the jobs available to the run command."""
    return {
        name: inspect.getdoc(job).partition("\n")[0]
        for name, job in discover_table_jobs().items()
    }


def _run(args: argparse.Namespace) -> dict:
    """Run a job on a directory of tables and write its result as Parquet."""
    job = discover_table_jobs()[args.job]
    accepts_work_dir = "work_dir" in inspect.signature(job).parameters
    job_kwargs = {"work_dir": args.work_dir} if accepts_work_dir else {}
    job(build_session(), args.tables, **job_kwargs).write.parquet(args.output)
    return {"output": args.output}


def _warehouse(args: argparse.Namespace) -> Warehouse:
    spark, target = build_session(), None
    if args.database:
        credentials = {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        target = DatabaseTable(spark, args.database, properties=credentials)
    services = (
        _service(spark, source)
        for source in (args.postal_service, args.holiday_service)
    )
    return Warehouse.open(spark, args.warehouse, *services, target)


def _service(spark: SparkSession, source: str) -> Service:
    if source.startswith(("http://", "https://")):
        return LiveService(http_get(source))
    return RecordedService(spark.read.parquet(source))


def _build_warehouse_parser() -> argparse.ArgumentParser:
    service_help = (
        "URL with {key}, or a Parquet table of recorded answers (default: %(default)s)"
    )
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse", required=True, help="folder for all that the jobs keep"
    )
    parser.add_argument(
        "--database", help="JDBC URL, to keep the fact table in a database"
    )
    parser.add_argument("--postal-service", default=POSTAL_URL, help=service_help)
    parser.add_argument("--holiday-service", default=HOLIDAY_URL, help=service_help)
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coursemart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    warehouse_parser = _build_warehouse_parser()

    def add_command(name: str, handler: Callable[[argparse.Namespace], dict], *parents):
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--sales", required=True, help="folder or glob of Latin-1 CSV"
    )
    input_parser.add_argument(
        "--engagement", required=True, help="folder or glob of JSON"
    )

    daily_parser = add_command("daily", _daily, warehouse_parser, input_parser)
    daily_parser.add_argument(
        "--bulk", action="store_true", help="large files that share their columns"
    )
    daily_parser.add_argument(
        "--line-delimited",
        action="store_true",
        help="bulk files with one record on each line",
    )
    error_mode_group = daily_parser.add_mutually_exclusive_group()
    error_mode_group.add_argument(
        "--quarantine", action="store_true", help="refuse rows, not deliveries"
    )
    error_mode_group.add_argument(
        "--strict", action="store_true", help="fail the run on any fault"
    )
    daily_parser.add_argument(
        "--recover-dates", action="store_true", help="read free-form dates too"
    )
    daily_parser.add_argument(
        "--run-id", help="give the id of a stopped run to resume it"
    )
    daily_parser.add_argument(
        "--retries", type=int, default=RetryPolicy.times, help="for each stage"
    )
    daily_parser.add_argument(
        "--retry-wait", type=float, default=RetryPolicy.wait_seconds, help="in seconds"
    )

    add_command("catch-up", _catch_up, warehouse_parser, input_parser)
    release_parser = add_command("release", _release, warehouse_parser)
    release_parser.add_argument(
        "--run-id", required=True, help="a run of daily --quarantine"
    )
    add_command("history", _history, warehouse_parser)

    load_parser = add_command("load", _load, warehouse_parser)
    load_parser.add_argument(
        "--reports", required=True, help="file, folder or glob of UTF-8 CSV"
    )
    load_parser.add_argument(
        "--by-folder", action="store_true", help="a folder's files are one report"
    )

    add_command("audit", _audit, warehouse_parser)
    add_command("repair-masks", _repair_masks, warehouse_parser)
    add_command("redact-text", _redact_text, warehouse_parser)
    add_command("backfill-locations", _backfill_locations, warehouse_parser)
    add_command("correct-holidays", _correct_holidays, warehouse_parser)
    add_command("locations", _locations).add_argument(
        "--warehouse", required=True, help="its folder"
    )

    add_command("jobs", _jobs)
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=discover_table_jobs(), metavar="job", help="see the command jobs"
    )
    run_parser.add_argument(
        "--tables", required=True, help="folder of the <name>.parquet input tables"
    )
    run_parser.add_argument("--output", required=True, help="new folder for the result")
    run_parser.add_argument(
        "--work-dir", help="folder for what the job keeps; reuse it to resume"
    )
    return parser
