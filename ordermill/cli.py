"""The command line. It exits with 0 on success, 1 if the data fails a check, and 2 for a missing or bad input."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ordermill.operators.calendar import calendar_sort_keys
from ordermill.operators.landing import names_without_whole_delivery
from ordermill.operators.reconciliation import RowsUnaccountedError
from ordermill.plans.bronze import ingest, store_audit, store_profile, verify_load
from ordermill.plans.end_to_end import FAILED, STAGES, FullRun
from ordermill.plans.export import export_star, export_summary, load_star
from ordermill.plans.feeds import FEED_FORMATS, open_feed
from ordermill.plans.incremental import apply_loads, withdraw_load
from ordermill.plans.warehouse import Warehouse, check_gold, describe_refresh, refresh
from ordermill.queries.catalog import all_queries
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.semantic import (
    MEASURES,
    TIME_CALCULATIONS,
    StoredSalesModel,
    query_star,
    rollup,
)
from ordermill.semantic.query import resolve_output_names
from ordermill.semantic.security import as_user
from ordermill.session import build_session
from ordermill.sources.schemas import BRONZE_TABLE
from ordermill.sources.tables import MissingTableError, scan_table, stream_table
from ordermill.streaming.extract_monitor import ExtractMonitor
from ordermill.streaming.file_ingest import FileIngest
from ordermill.streaming.line_router import LineRouter
from ordermill.streaming.market_sales import DailyMarketSales
from ordermill.streaming.reversals import ReversedSales

SUCCESS, CHECK_FAILED, BAD_INPUT = 0, 1, 2

# A command returns whether the data passed its checks.
Command = Callable[[SparkSession, argparse.Namespace], bool]

# Each streaming job and the table that it follows.
_STREAMS = {
    "files": (FileIngest, "extract_files"),
    "lines": (LineRouter, "incoming_lines"),
    "daily-sales": (DailyMarketSales, BRONZE_TABLE),
    "extracts": (ExtractMonitor, BRONZE_TABLE),
    "reversals": (ReversedSales, "incoming_lines"),
}


def _show_result(rows: DataFrame, options: argparse.Namespace) -> None:
    rows.show(options.show, truncate=False)


def _save_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        rows.write.parquet(options.save)
    else:
        _show_result(rows, options)


def _audit(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Fingerprint the delivered files. Fails if a file name has no whole delivery."""
    audit = store_audit(
        open_feed(spark, options.source, options.format), options.output, options.rules
    )
    _show_result(audit.groupBy("status").count().orderBy("status"), options)
    never_whole = names_without_whole_delivery(audit)
    passed = never_whole.isEmpty()
    if not passed:
        _show_result(
            never_whole.withColumnRenamed("file_name", "never_delivered_whole"), options
        )
    return passed


def _ingest(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load the accepted deliveries into bronze, with a manifest. Fails if a recount of a file differs."""
    feed = open_feed(spark, options.source, options.format)
    loaded = verify_load(
        feed, ingest(feed, options.output, options.rules), options.rules
    )
    _show_result(
        loaded.agg(count("*").alias("files"), F.sum("row_count").alias("rows")), options
    )
    return True


def _profile(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Profile bronze and save the report. Fails if the rows differ from the control totals."""
    control_totals = scan_table(
        spark, options.control_totals or options.source, "control_totals"
    )
    bronze = scan_table(spark, options.source, BRONZE_TABLE)
    metrics = store_profile(bronze, control_totals, options.output, options.rules)
    _show_result(metrics, options)
    return metrics.first()["reconciles"]


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rebuild and check the warehouse from bronze. Fails if a check does."""
    warehouse = Warehouse(spark, options.warehouse, options.rules)
    bronze = scan_table(spark, options.source, BRONZE_TABLE)
    results = refresh(warehouse, bronze, stop_on_failure=not options.keep_going)
    _show_result(describe_refresh(warehouse, results), options)
    return options.keep_going or not any(result.failed for result in results.values())


def _merge(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Take the loads that the warehouse lacks into silver and gold. With --check, fails if a gold check does."""
    warehouse = Warehouse(spark, options.warehouse, options.rules)
    apply_loads(warehouse, scan_table(spark, options.source, options.table))
    return not (options.check and check_gold(warehouse).failed)


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Take one load out of silver and gold, keeping later loads. The source must still hold its rows."""
    loaded_at = (
        options.loaded_at
        if options.loaded_at.tzinfo
        else options.loaded_at.replace(tzinfo=UTC)
    )
    warehouse = Warehouse(spark, options.warehouse, options.rules)
    withdraw_load(
        warehouse, scan_table(spark, options.source, options.table), loaded_at
    )
    return True


def _unused(spark: SparkSession, options: argparse.Namespace) -> bool:
    """List the folders of superseded table versions. They may be deleted while no job uses the warehouse."""
    print(*Warehouse(spark, options.warehouse).unused_folders(), sep="\n")
    return True


def _export(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Export the five gold tables as ZSTD Parquet."""
    export_star(spark, Warehouse(spark, options.warehouse).star(), options.output)
    _show_result(export_summary(spark, options.output), options)
    return True


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Go from delivered files to an exported star, resuming an earlier run. Fails if a stage does."""
    feed = open_feed(spark, options.source, options.format)
    stages = FullRun(feed, options.output, options.rules).run(options.stop_after)
    _show_result(stages, options)
    return stages.where(col("status") == FAILED).isEmpty()


def _query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Evaluate measures on a warehouse or on an exported star."""
    folder = options.star
    model = (
        StoredSalesModel(load_star(spark, folder))
        if options.exported
        else Warehouse(spark, folder).model()
    )
    if options.markets is not None:
        model = model.restrict_to_markets(options.markets)
    if options.as_user:
        user_id, grants_folder = options.as_user
        model = as_user(
            model, scan_table(spark, grants_folder, "market_access"), int(user_id)
        )

    def is_one_of(values: Sequence[str]) -> Callable[[Column], Column]:
        return lambda column: column.cast("string").isin(*values)

    where = {attribute: is_one_of(values) for attribute, *values in options.where}
    if len(where) < len(options.where):
        raise ValueError(
            "Give each attribute one --where, with all the values that it may have"
        )
    columns = list(resolve_output_names(options.by, options.measures))
    levels = rollup(*columns) if options.totals else None
    result = query_star(
        model,
        options.measures,
        options.by,
        where,
        levels,
        options.time_calc,
        options.as_text,
    )
    in_order = [key.asc_nulls_last() for key in calendar_sort_keys(*columns)]
    _save_or_show(result.orderBy(*in_order) if columns else result, options)
    return True


def _report(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a ready-made query on a folder of input tables."""
    query = all_queries()[options.name]
    folders = {
        name: folder
        for name in ("output_dir", "warehouse_dir")
        if (folder := getattr(options, name))
    }
    if unused := folders.keys() - inspect.signature(query).parameters:
        raise ValueError(
            f"{options.name} takes no --{unused.pop().removesuffix('_dir')}"
        )
    _save_or_show(query(spark, options.source, **folders), options)
    return True


def _stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Follow an input table with a streaming job, resuming from its checkpoint."""
    kind, table = _STREAMS[options.job]
    extra = (
        {"control_totals": scan_table(spark, options.source, "control_totals")}
        if kind is ExtractMonitor
        else {}
    )
    job = kind(spark, options.output, rules=options.rules, **extra)
    source = stream_table(
        spark, options.source, table, options.files_per_batch, options.bytes_per_batch
    )
    job.start(source, options.every).awaitTermination()
    _show_result(job.result(), options)
    return True


def _read_rules(path: str) -> Rules:
    try:
        settings = json.loads(
            Path(path).read_text(encoding="utf-8"), parse_float=Decimal
        )
        return Rules(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in settings.items()
            }
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *folders: str, feed: bool = False, rules: bool = True
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for folder in folders:
            subparser.add_argument(folder, help=f"the {folder} folder")
        subparser.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        if feed:
            subparser.add_argument(
                "--format",
                choices=FEED_FORMATS,
                default="table",
                help="how extracts are delivered",
            )
        if rules:
            subparser.add_argument(
                "--rules",
                type=_read_rules,
                default=DEFAULT_RULES,
                help="a JSON file of rules",
            )
        return subparser

    add(_audit, "source", "output", feed=True)
    add(_ingest, "source", "output", feed=True)
    profile = add(_profile, "source", "output")
    profile.add_argument(
        "--control-totals",
        metavar="FOLDER",
        help="where the control totals are, if not in source",
    )
    build = add(_build, "source", "warehouse")
    build.add_argument(
        "--keep-going",
        action="store_true",
        help="build everything and only report failed checks",
    )
    merge = add(_merge, "source", "warehouse")
    merge.add_argument(
        "--check", action="store_true", help="run the gold checks afterwards"
    )
    withdraw = add(_withdraw, "source", "warehouse")
    withdraw.add_argument(
        "loaded_at",
        type=datetime.fromisoformat,
        help="the load's time, in UTC unless it has a zone",
    )
    for subparser in (merge, withdraw):
        subparser.add_argument(
            "--table",
            choices=("incoming_lines", BRONZE_TABLE),
            default="incoming_lines",
        )
    add(_unused, "warehouse", rules=False)
    add(_export, "warehouse", "output", rules=False)
    run = add(_run, "source", "output", feed=True)
    run.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])

    query = add(_query, "star", rules=False)
    query.add_argument(
        "--exported",
        action="store_true",
        help="the folder is an export, not a warehouse",
    )
    query.add_argument(
        "--measures",
        nargs="+",
        choices=list(MEASURES),
        metavar="MEASURE",
        help="default: all",
    )
    query.add_argument("--by", nargs="+", default=[], metavar="TABLE.COLUMN")
    query.add_argument(
        "--where",
        nargs="+",
        action="append",
        default=[],
        metavar=("TABLE.COLUMN", "VALUE"),
    )
    query.add_argument(
        "--totals", action="store_true", help="add subtotals and a grand total"
    )
    query.add_argument("--time-calc", choices=list(TIME_CALCULATIONS))
    query.add_argument(
        "--as-text",
        action="store_true",
        help="show the figures in their report formats",
    )
    query.add_argument(
        "--markets", nargs="*", metavar="COUNTRY", help="see only these markets"
    )
    query.add_argument(
        "--as-user",
        nargs=2,
        metavar=("ID", "FOLDER"),
        help="see what the folder's grants allow a user",
    )

    report = add(_report, "source", rules=False)
    report.add_argument(
        "name",
        choices=list(all_queries()),
        metavar="name",
        help="one of the queries below",
    )
    report.add_argument(
        "--output",
        dest="output_dir",
        metavar="FOLDER",
        help="keep the tables or model that it stores",
    )
    report.add_argument(
        "--warehouse",
        dest="warehouse_dir",
        metavar="FOLDER",
        help="read this star instead of bronze",
    )
    report.epilog = "\n".join(
        f"  {name}: {function.__doc__}" for name, function in all_queries().items()
    )
    for subparser in (query, report):
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write Parquet to this new folder instead of printing",
        )

    stream = add(_stream, "source", "output")
    stream.add_argument("job", choices=list(_STREAMS))
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running at this interval, like '5 minutes'",
    )
    batch_size = stream.add_mutually_exclusive_group()
    batch_size.add_argument("--files-per-batch", type=int)
    batch_size.add_argument(
        "--bytes-per-batch", type=int, help="default: 64 MB for each core"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        return SUCCESS if options.command(spark, options) else CHECK_FAILED
    except (MissingTableError, RowsUnaccountedError, ValueError) as error:
        print(f"ordermill: {error}", file=sys.stderr)
        return CHECK_FAILED if isinstance(error, RowsUnaccountedError) else BAD_INPUT
