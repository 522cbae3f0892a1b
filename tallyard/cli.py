"""Stage, validate and analyse commission data on Spark.

Every command exits with 0 on success and 1 if a load or report fails.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallyard.batch import Batch
from tallyard.catalog import WAREHOUSE, Catalog
from tallyard.database import Database
from tallyard.jobs import JOBS
from tallyard.plans.history.adjustments import CurrentAdjustments
from tallyard.plans.history.crm_versions import RecordHistory
from tallyard.plans.history.incremental import IncrementalLoad
from tallyard.plans.reporting import document, latest, render
from tallyard.plans.staging.area import StagingArea
from tallyard.plans.staging.extract import create_file_sources
from tallyard.plans.staging.live import LazyStaging
from tallyard.plans.staging.loads import load_results_to_df, stage_saved_responses
from tallyard.plans.staging.refresh import RefreshError, raise_on_errors, refresh
from tallyard.plans.staging.relational import DatabaseStaging
from tallyard.plans.staging.status import get_table_status
from tallyard.session import build_session
from tallyard.sinks.table import list_tables
from tallyard.sources.crm_pages import InvalidPagesError, import_pages
from tallyard.sources.files import read_stream, read_table
from tallyard.sources.warehouse import DatabaseWarehouse
from tallyard.streaming import crm_copy, intake, referral_match, rep_totals, staging

log = logging.getLogger("tallyard")

STREAMS = (
    "items",
    "crm",
    "rep-totals",
    "daily-intake",
    "import-sessions",
    "referral-match",
)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(args)
    except (RefreshError, InvalidPagesError, latest.UnreadableMetricsError) as error:
        log.error("%s", error)
        return 1
    return 0


def _refresh(args: Namespace) -> None:
    """Run a full refresh of all staging tables in the catalog."""
    spark = build_session()
    sources = create_file_sources(spark, args.data)
    if args.warehouse_database:
        sources[WAREHOUSE] = DatabaseWarehouse(Database(spark, args.warehouse_database))
    target = args.staging_database and DatabaseStaging(
        Database(spark, args.staging_database)
    )
    area = StagingArea(spark, args.staging, new_layouts=args.new_layouts)
    entries = Catalog.read(*args.catalog).entries
    results = refresh(
        entries, sources, area, _batch(args), target, partial=args.partial
    )
    print(render.markdown_table(load_results_to_df(spark, results).collect()))
    raise_on_errors(results)


def _create_tables(args: Namespace) -> None:
    """Create the catalog's staging tables in a database."""
    target = DatabaseStaging(Database(build_session(), args.database))
    target.create_tables(Catalog.read(*args.catalog).entries)


def _status(args: Namespace) -> None:
    """Show each staging table's status and whether it holds the latest load."""
    area = StagingArea(build_session(), args.staging)
    status_df = get_table_status(area, Catalog.read(*args.catalog).entries)
    print(render.markdown_table(sorted(status_df.collect())))


def _list_unused(args: Namespace) -> None:
    """List deletable directories from earlier loads. Run only when no writes are in progress."""
    spark = build_session()
    stores = [
        table for directory in args.output for table in list_tables(spark, directory)
    ]
    if args.staging:
        stores.append(StagingArea(spark, args.staging))
    for store in stores:
        for directory in store.unused_folders():
            print(directory)


def _report(args: Namespace) -> None:
    """Report on the latest load of a staging area."""
    spark = build_session()
    history = StagingArea(spark, args.staging).read_metrics()
    document.write_report(history, f"{args.output}/report.html")
    for job in (latest.latest_load_summary, latest.latest_load_report):
        report_df = job(
            spark, args.staging, history=history, output_dir=args.output, strict=True
        )
        print(render.markdown_table(report_df.collect()), end="\n\n")


def _list_jobs(args: Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(args: Namespace) -> None:
    """Run a job and show its first rows or save the full result."""
    spark, job = build_session(), JOBS[args.job]
    batch = _batch(args)
    options = {"batch": batch, "output_dir": args.output}
    if args.staging:
        area = StagingArea(spark, args.staging)
        options |= {"staging": area, "history": area.read_history()}
    else:
        options["staging"] = LazyStaging(spark, args.data, batch)
    job_params = inspect.signature(job).parameters
    result_df = job(
        spark, args.data, **{key: options[key] for key in options.keys() & job_params}
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def _import_pages(args: Namespace) -> None:
    """Add saved CRM API responses to the crm_records table in a data directory."""
    import_pages(build_session(), args.pages, args.data, filtered=args.filtered)


def _stage_pages(args: Namespace) -> None:
    """Overwrite the CRM staging tables directly from saved API responses."""
    options = dict(filtered=args.filtered, batch=_batch(args), output_dir=args.staging)
    stage_saved_responses(build_session(), args.pages, **options)


def _incremental(args: Namespace) -> None:
    """Append the items and adjustments that are newer than their high-water marks."""
    loader = IncrementalLoad(build_session(), args.output, args.first_mark)
    loader.load(args.data, args.load_no, args.before)


def _merge_crm_history(args: Namespace) -> None:
    """Merge CRM records into a history table that keeps every version of each record."""
    spark = build_session()
    RecordHistory(spark, args.output).merge(read_table(spark, args.data, "crm_records"))


def _merge_adjustments(args: Namespace) -> None:
    """Upsert adjustments into a table that keeps the latest version of each."""
    spark = build_session()
    adjustments_df = read_table(spark, args.data, "commission_adjustments")
    CurrentAdjustments(spark, args.output).merge(adjustments_df, _batch(args).batch_id)


def _stream(args: Namespace) -> None:
    """Run a streaming job on files arriving in the source table directories."""
    spark = build_session()
    output = args.output
    interval = args.every

    def read_source(table: str) -> DataFrame:
        return read_stream(
            spark, f"{args.data}/{table}.parquet", table, args.files_per_batch
        )

    if args.job == "crm":
        stream = crm_copy.start_crm_replication(
            read_source("crm_records"), output, every=interval
        )
    elif args.job == "items":
        stream = staging.start_item_staging(
            read_source("commission_items"),
            args.data,
            output,
            as_of=args.as_of,
            every=interval,
        )
    elif args.job == "rep-totals":
        stream = rep_totals.start_rep_totals(
            read_source("commission_items"), output, every=interval
        )
    elif args.job == "referral-match":
        join_inputs = read_source("referral_payments"), read_source("commission_items")
        stream = referral_match.start_referral_matching(
            *join_inputs, output, every=interval
        )
    else:
        is_daily = args.job == "daily-intake"
        start_stream = (
            intake.watch_daily_intake if is_daily else intake.watch_import_sessions
        )
        products_df = read_table(spark, args.data, "products")
        stream = start_stream(
            read_source("commission_items"), products_df, output, every=interval
        )
    stream.query.awaitTermination()


def _batch(args: Namespace) -> Batch:
    return Batch.starting(args.start or datetime.now(), args.as_of)


_OPTIONS = {
    "--data": dict(required=True, help="folder of the source tables"),
    "--staging": dict(required=True, help="folder of the staging area"),
    "--catalog": dict(
        action="append", default=[], help="catalog file; repeat to combine several"
    ),
    "--start": dict(
        type=datetime.fromisoformat, help="start time, which names the batch"
    ),
    "--as-of": dict(
        type=date.fromisoformat, help="day that decides which runs are current"
    ),
    "--pages": dict(
        required=True, help="folder of <object>/<request>/<page>.json files"
    ),
    "--filtered": dict(
        action="store_true", help="the CRM has left out the deleted records"
    ),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tallyard", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[[Namespace], None], *options: str
    ) -> Callable:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser.add_argument

    add_arg = add_command(
        "refresh", _refresh, "--data", "--staging", "--catalog", "--start", "--as-of"
    )
    add_arg("--warehouse-database", metavar="NAME", help="extract from this database")
    add_arg("--staging-database", metavar="NAME", help="stage in this database")
    add_arg(
        "--new-layouts", action="store_true", help="let tables take on changed columns"
    )
    add_arg(
        "--partial",
        action="store_true",
        help="the catalog is only a part of the night's",
    )

    add_arg = add_command("create-tables", _create_tables, "--catalog")
    add_arg("database", help="name of a configured database")

    add_command("status", _status, "--staging", "--catalog")

    add_arg = add_command("unused", _list_unused)
    add_arg("--staging", help="folder of a staging area")
    add_arg(
        "--output", action="append", default=[], help="output folder of a job or stream"
    )

    add_arg = add_command("report", _report, "--staging")
    add_arg("--output", required=True, help="folder for the report's pages and tables")

    add_command("list", _list_jobs)

    add_arg = add_command("run", _run, "--data", "--start", "--as-of")
    add_arg("job", choices=JOBS, metavar="job")
    add_arg(
        "--staging", help="read staged tables and load history from this staging area"
    )
    add_arg("--output", help="folder for the tables that the job keeps")
    add_arg("--save", help="new folder to write the result to, as Parquet")

    add_command("import-pages", _import_pages, "--pages", "--filtered", "--data")
    add_command(
        "stage-pages",
        _stage_pages,
        "--pages",
        "--filtered",
        "--staging",
        "--start",
        "--as-of",
    )

    add_arg = add_command("incremental", _incremental, "--data")
    add_arg(
        "--output", required=True, help="folder of the loaded tables and their marks"
    )
    add_arg(
        "--load-no", required=True, type=int, help="number to record with the new rows"
    )
    add_arg(
        "--first-mark",
        type=datetime.fromisoformat,
        default=datetime.min,
        help="first mark",
    )
    add_arg(
        "--before",
        type=datetime.fromisoformat,
        help="leave rows from this time on for later",
    )

    add_arg = add_command("merge-crm-history", _merge_crm_history, "--data")
    add_arg("--output", required=True, help="folder of the history and its quarantine")

    add_arg = add_command(
        "merge-adjustments", _merge_adjustments, "--data", "--start", "--as-of"
    )
    add_arg("--output", required=True, help="folder of the merged table")

    add_arg = add_command("stream", _stream, "--data", "--as-of")
    add_arg("job", choices=STREAMS)
    add_arg("--output", required=True, help="folder of the job's tables and checkpoint")
    add_arg("--every", help="keep running at this interval, such as '5 minutes'")
    add_arg("--files-per-batch", type=int, help="most files in one micro-batch")
    return parser
