"""The command line: one subcommand per job, for a scheduler or a person to call.

A job that fails ends with a non-zero status, and every job can simply be started again.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import SparkSession

from forecourt.plans import chain, compaction, gold_loads, ingest, serving, silver_loads
from forecourt.quality.gold_checks import gold_reconciliation
from forecourt.registry import find_queries
from forecourt.session import build_session
from forecourt.sources import bronze_files
from forecourt.sources.lake import Lake
from forecourt.sources.service import HttpService, PageSource, RecordedService, http_get
from forecourt.streaming import lake_feeds

Options = argparse.Namespace
Job = Callable[[SparkSession, Options], None]


def download(spark: SparkSession, options: Options) -> None:
    """Download the registry into bronze, replacing the days that get records."""
    source = _build_page_source(spark, options)
    protect = not options.replace
    ingest.require_records(
        ingest.ingest_to_bronze(source, options.lake.bronze, protect)
    )


def resume_download(spark: SparkSession, options: Options) -> None:
    """Start or go on with a named download, asking only for its unfinished pages."""
    source = _build_page_source(spark, options)
    ingest.require_records(
        ingest.ResumableDownload(source, options.lake.bronze, options.name).run()
    )


def run_all(spark: SparkSession, options: Options) -> None:
    """Download, then rebuild silver and gold, skipping the stages that this run has finished."""
    source = _build_page_source(spark, options)
    protect = not options.replace
    chain.api_to_gold(source, options.lake.root, options.name, protect)


def load_silver(spark: SparkSession, options: Options) -> None:
    """Replace all of silver by one bronze day."""
    silver_loads.bronze_to_silver(
        spark, options.lake.bronze, options.day, options.lake.silver
    )


def merge_silver(spark: SparkSession, options: Options) -> None:
    """Merge one bronze day into silver, keeping its history."""
    records = silver_loads.read_records(spark, options.lake.bronze, [options.day])
    silver_loads.merge_into_silver(records, options.lake.silver)


def reload_snapshot(spark: SparkSession, options: Options) -> None:
    """Replace the silver partitions of one snapshot date from one bronze day."""
    records = silver_loads.read_records(spark, options.lake.bronze, [options.day])
    silver_loads.reload_snapshot(records, options.lake.silver, options.snapshot)


def backfill_silver(spark: SparkSession, options: Options) -> None:
    """Load the bronze days that silver does not have yet."""
    silver_loads.backfill_from_bronze(
        spark,
        options.lake.bronze,
        options.lake.silver,
        options.first_day,
        options.last_day,
    )


def stream_silver(spark: SparkSession, options: Options) -> None:
    """Upsert the bronze files that have arrived since the last call into silver."""
    lake = options.lake
    lines = bronze_files.stream_days(spark, lake.bronze, options.files_per_batch)
    checkpoint = f"{lake.root}/_streams/silver"
    stream = lake_feeds.start_bronze_to_silver(
        lines, lake.silver, checkpoint, options.interval
    )
    stream.awaitTermination()


def compact_silver(spark: SparkSession, options: Options) -> None:
    """Merge the small files of silver's partitions, without changing a row."""
    compaction.compact_silver(spark, options.lake.silver, options.rows_per_file)


def build_gold(spark: SparkSession, options: Options) -> None:
    """Rebuild all seven gold tables from silver."""
    gold_loads.silver_to_gold(spark, options.lake.silver, options.lake.gold)
    gold_loads.silver_to_market_gold(spark, options.lake.silver, options.lake.gold)


def refresh_capacity(spark: SparkSession, options: Options) -> None:
    """Bring the capacity table up to date, redoing only what merges into silver touched."""
    gold_loads.refresh_capacity(spark, options.lake.silver, options.lake.gold)


def daily_refresh(spark: SparkSession, options: Options) -> None:
    """Rebuild the five dashboard tables and publish their views for one state."""
    serving.daily_refresh(
        spark,
        options.lake.root,
        options.state,
        options.database,
        retry_delay=options.retry_delay,
    )


def check_gold(spark: SparkSession, options: Options) -> None:
    """Fail if any gold table's groups, stations or capacities differ from those of silver."""
    report = gold_reconciliation(spark, options.lake.silver, options.lake.gold)
    if stale := sorted(row.table_name for row in report.filter("NOT agrees").collect()):
        raise SystemExit(f"Out of step with silver: {', '.join(stale)}")


def query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query on a folder of input tables."""
    result = find_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each sets `job`, except `list`, which needs no session."""
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(job: Job, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=shared
        )
        command.set_defaults(job=job)
        return command

    today = datetime.now(timezone.utc).date()
    lake, service, named, day, anew = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument(
        "--lake", type=Lake, required=True, help="holds bronze, silver and gold"
    )
    origin = service.add_mutually_exclusive_group(required=True)
    origin.add_argument("--url", help="address of the paged service")
    origin.add_argument(
        "--replay", metavar="FOLDER", help="use recorded answers instead"
    )
    service.add_argument("--states", nargs="+", default=[serving.DEFAULT_STATE])
    service.add_argument(
        "--connections", type=int, default=8, help="requests open at once"
    )
    service.add_argument(
        "--header", type=_header, action="append", default=[], metavar="NAME=VALUE"
    )
    anew.add_argument(
        "--replace", action="store_true", help="also if the day holds other states"
    )
    named.add_argument(
        "--name", default=str(today), help="names the run; default: today (UTC)"
    )
    day.add_argument(
        "--day", type=date.fromisoformat, default=today, help="default: today (UTC)"
    )

    add(download, lake, service, anew)
    add(resume_download, lake, service, named)
    add(run_all, lake, service, named, anew)
    add(load_silver, lake, day)
    add(merge_silver, lake, day)
    command = add(reload_snapshot, lake, day)
    command.add_argument("--snapshot", type=date.fromisoformat, required=True)
    command = add(backfill_silver, lake)
    command.add_argument("--first-day", type=date.fromisoformat, default=date.min)
    command.add_argument("--last-day", type=date.fromisoformat, default=date.max)
    command = add(stream_silver, lake)
    command.add_argument("--interval", help="such as '1 minute', to keep running")
    command.add_argument("--files-per-batch", type=int)
    command = add(compact_silver, lake)
    command.add_argument("--rows-per-file", type=int, default=compaction.ROWS_PER_FILE)
    add(build_gold, lake)
    add(refresh_capacity, lake)
    command = add(daily_refresh, lake)
    command.add_argument("--state", default=serving.DEFAULT_STATE)
    command.add_argument("--database", default=serving.DEFAULT_DATABASE)
    command.add_argument(
        "--retry-delay", type=float, default=serving.RETRY_DELAY, metavar="SECONDS"
    )
    add(check_gold, lake)
    command = add(query)
    command.add_argument(
        "name", choices=find_queries(), metavar="name", help="see `list`"
    )
    command.add_argument(
        "--data", required=True, help="holds the input tables as <name>.parquet"
    )
    command.add_argument(
        "--output", help="a new folder for the result; else its top is shown"
    )
    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the subcommand that the arguments name, in the active session if there is one."""
    options = build_parser().parse_args(arguments)
    if options.command == "list":
        for name, function in find_queries().items():
            print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session(
        f"forecourt-{options.command}"
    )
    options.job(spark, options)


def _header(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_page_source(spark: SparkSession, options: Options) -> PageSource:
    if options.replay:
        return RecordedService.from_folder(spark, options.replay)
    transport = partial(http_get, headers=dict(options.header))
    return HttpService(
        spark, options.url, options.states, transport, options.connections
    )
