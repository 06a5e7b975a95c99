"""The command line: one subcommand per job. Run ``python -m metricboard --help``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date, datetime, timezone
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from metricboard.columns import RESULT_KEY_COLUMNS
from metricboard.errors import DataError, SchemaError, SettingError, SyncError
from metricboard.functions.literals import as_utc
from metricboard.metrics import METRICS_BY_NAME
from metricboard.operators.facts import Audience
from metricboard.operators.filters import Bots
from metricboard.operators.results import lookup_board
from metricboard.plans import history, ingest, requests
from metricboard.plans.entry import (
    Entry,
    Output,
    Workload,
    entries_from_file,
    entries_from_table,
)
from metricboard.plans.maintenance import read_project
from metricboard.plans.refresh import refresh
from metricboard.plans.sync import sync, task_log
from metricboard.reports.health import audit_stored_boards
from metricboard.reports.progress import summarize_recent_progress, summarize_runs
from metricboard.session import build_session
from metricboard.sources.inputs import Sources
from metricboard.sources.jdbc import Database
from metricboard.sources.warehouse import Warehouse
from metricboard.streaming.backlog import update_retry_backlog
from metricboard.streaming.boards import follow_changes
from metricboard.streaming.late_arrivals import update_late_arrivals
from metricboard.streaming.rolling import update_rolling_totals
from metricboard.streaming.weekly import emit_weekly_counts


@dataclass(frozen=True)
class _Run:
    options: argparse.Namespace
    sources: Sources
    warehouse: Warehouse
    now: datetime

    def entry(self) -> Entry:
        """The entry that the options describe."""
        settings = {
            field.name: getattr(self.options, field.name, None)
            for field in fields(Entry)
        }
        settings.update(
            name=self.options.table, parameters=dict(settings["parameters"] or ())
        )
        return Entry(
            **{name: value for name, value in settings.items() if value is not None}
        )

    def results(self) -> DataFrame:
        """The rows of the result table that the options name, whichever way it is laid out."""
        return self.warehouse.stored_results(self.options.table).read()


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("metricboard").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    try:
        sources, warehouse = Sources(spark, options.data), Warehouse(
            spark, options.warehouse, buckets=options.buckets
        )
        if options.source_database:
            sources = sources.replace(
                **Database.from_file(spark, options.source_database).core_tables()
            )
        if options.stored_activities:
            sources = ingest.with_stored_activities(sources, warehouse)
        report = options.command(
            _Run(
                options,
                sources,
                warehouse,
                as_utc(options.now or datetime.now(timezone.utc)),
            )
        )
        if report is not None:
            report.show(options.show, truncate=False)
    except (
        SettingError,
        SchemaError,
        DataError,
        SyncError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _calculate(run: _Run) -> DataFrame:
    """Calculate metrics for some projects and ranges, unless they are stored already."""
    return _summarize_outcomes(
        refresh(
            run.sources,
            run.warehouse,
            run.entry(),
            run.now,
            rebuild=run.options.rebuild,
        )
    )


def _sync(run: _Run) -> DataFrame:
    """Run every entry that is due, and record it in the ledger."""
    options = run.options
    if options.settings:
        entries = entries_from_file(options.settings)
    else:
        entries = entries_from_table(run.sources.table("calc_entries"))
    choices = (
        "projects",
        "time_ranges",
        "dry_run",
        "rebuild",
        "metrics_per_pass",
        "retries",
        "run_id",
    )
    report = sync(
        run.sources,
        run.warehouse,
        entries,
        run.now,
        **{name: getattr(options, name) for name in choices},
    )
    return (
        report.sizes.orderBy("entry_name")
        if options.dry_run
        else _summarize_outcomes(report.outcomes)
    )


def _follow(run: _Run) -> None:
    """Calculate what a table lacks, then apply the new part of the change feed to it."""
    follow_changes(
        run.sources, run.warehouse, run.entry(), run.now, reload=run.options.reload
    )


def _stream(run: _Run) -> None:
    """Let a streaming job catch up with its input."""
    options = run.options
    sources = (
        run.sources.replace(task_runs=task_log(run.warehouse).stream())
        if options.own_log
        else run.sources
    )
    tables = (sources, run.warehouse)
    if options.job in ("weekly", "rolling") and options.tenant_id is None:
        raise SettingError(f"the {options.job} stream needs --tenant")
    counted = (METRICS_BY_NAME[options.metric], Audience(options.tenant_id))
    jobs = {
        "weekly": partial(emit_weekly_counts, *tables, *counted, run.now),
        "rolling": partial(update_rolling_totals, *tables, *counted),
        "late-arrivals": partial(update_late_arrivals, *tables),
        "backlog": partial(update_retry_backlog, *tables),
    }
    jobs[options.job](files_per_batch=options.files_per_batch)


def _backfill(run: _Run) -> None:
    """Store the boards of every past week, month, quarter and year."""
    entry = run.entry()
    metrics = list(Workload(run.sources, entry, run.now).checked().metrics.values())
    table = entry.table_in(run.warehouse)
    audience = Audience(entry.tenant_id, entry.bots)
    history.backfill(
        run.sources,
        table,
        metrics,
        audience,
        run.options.start,
        run.now,
        limit=entry.limit,
    )


def _serve(run: _Run) -> None:
    """Answer the table calc_requests."""
    requests.serve_requests(
        run.sources,
        run.warehouse,
        run.sources.table("calc_requests"),
        run.options.tenant_id,
    )


def _delete(run: _Run) -> None:
    """Apply the delete requests in calc_requests to a result table."""
    table = run.warehouse.results(
        run.options.table, per_project=run.options.per_project
    )
    requests.apply_delete_requests(
        table, run.warehouse, run.sources.table("calc_requests"), run.now
    )


def _load(run: _Run) -> None:
    """Validate the sources and copy the activities into the warehouse."""
    ingest.load_activities(run.sources, run.warehouse)


def _apply_changes(run: _Run) -> None:
    """Merge the table activity_changes into the warehouse's activities."""
    ingest.apply_changes(
        run.sources, run.warehouse, run.sources.table("activity_changes")
    )


def _publish(run: _Run) -> None:
    """Publish a result table to a relational database."""
    database = Database.from_file(run.sources.spark, run.options.database)
    database.publish(
        run.results(),
        run.options.table,
        RESULT_KEY_COLUMNS,
        batch_size=run.options.batch_size,
    )


def _board(run: _Run) -> DataFrame:
    """Show the newest stored board of one metric, project and range."""
    options = run.options
    rows = read_project(
        run.warehouse.stored_results(options.table),
        options.project,
        [options.time_range],
    )
    return lookup_board(rows, options.metric, options.project, options.time_range)


def _progress(run: _Run) -> DataFrame:
    """Show what was calculated last."""
    return summarize_recent_progress(run.results(), run.options.show)


def _runs(run: _Run) -> DataFrame:
    """Show how the warehouse's own syncs went, newest first."""
    return summarize_runs(task_log(run.warehouse).read()).orderBy(
        "run_id", "metric_name", ascending=[False, True]
    )


def _audit(run: _Run) -> DataFrame:
    """Show the stored boards that are damaged."""
    return audit_stored_boards(run.results(), run.options.limit).where("NOT sound")


def _summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    counts = outcomes.selectExpr(
        "entry_name", "outcome", "1 AS contexts", "rows_written"
    )
    summary = counts.groupBy("entry_name", "outcome").sum().toDF(*counts.columns)
    return summary.orderBy("entry_name", "outcome")


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="metricboard", description="Period metrics over activity data, on Spark."
    )
    parser.add_argument(
        "--data", help="the folder with the input tables, as <name>.parquet"
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder with the tables that jobs write"
    )
    parser.add_argument(
        "--buckets",
        type=int,
        metavar="N",
        help="the hash buckets of new and rebuilt tables",
    )
    parser.add_argument(
        "--source-database",
        metavar="TOML",
        help="read the three sources from this database",
    )
    parser.add_argument(
        "--stored-activities",
        action="store_true",
        help="read the warehouse's copy of the activities",
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="the clock, in UTC; by default the real one",
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=60,
        metavar="ROWS",
        help="how many rows of a report to print",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Callable[[_Run], DataFrame | None], *, table: bool = False
    ) -> Callable[..., object]:
        name = function.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(command=function)
        if table:
            subparser.add_argument("--table", required=True, help="the result table")
        return subparser.add_argument

    option = command(_calculate, table=True)
    _add_metric_options(option)
    _add_entry_options(option)
    option(
        "--rebuild", action="store_true", help="replace the whole table and its schema"
    )

    option = command(_sync)
    option(
        "--settings",
        metavar="TOML",
        help="the entries; by default those of the table calc_entries",
    )
    option("--projects", help="override every entry's projects")
    option("--time-ranges", help="override every entry's ranges")
    option("--dry-run", action="store_true", help="size the work up and write nothing")
    option(
        "--rebuild",
        action="store_true",
        help="replace the entries' tables and their schemas",
    )
    option(
        "--metrics-per-pass",
        type=int,
        metavar="N",
        help="store and record N metrics at a time",
    )
    option(
        "--retries",
        type=int,
        default=0,
        metavar="N",
        help="try a failing metric N more times",
    )
    option(
        "--run-id",
        type=int,
        help="the run's number in the task log; by default the time in microseconds",
    )

    option = command(_follow, table=True)
    _add_metric_options(option)
    _add_entry_options(option)
    option(
        "--reload",
        action="store_true",
        help="read the activities again, as they changed outside the feed",
    )

    option = command(_stream)
    option("job", choices=["weekly", "rolling", "late-arrivals", "backlog"])
    option("--metric", choices=list(METRICS_BY_NAME), default="activities")
    option("--tenant", dest="tenant_id")
    option(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="by default all new files make one batch",
    )
    option(
        "--own-log",
        action="store_true",
        help="take the backlog from the warehouse's syncs, not from task_runs",
    )

    option = command(_backfill, table=True)
    _add_metric_options(option)
    option(
        "--start",
        type=date.fromisoformat,
        required=True,
        help="the first day of the history",
    )

    command(_serve)("--tenant", dest="tenant_id", required=True)
    command(_delete, table=True)(
        "--per-project", action="store_true", help="the table has a folder per project"
    )
    command(_load)
    command(_apply_changes)

    option = command(_publish, table=True)
    option("--database", metavar="TOML", required=True, help="the connection")
    option("--batch-size", type=int, default=1000)

    option = command(_board, table=True)
    for name in ("--metric", "--project", "--time-range"):
        option(name, required=True)
    command(_progress, table=True)
    command(_runs)
    command(_audit, table=True)(
        "--limit", type=int, required=True, help="the limit the boards were stored with"
    )
    return parser


def _add_metric_options(option: Callable[..., object]) -> None:
    option("--metrics", required=True, help="a comma list of metric names")
    option("--tenant", dest="tenant_id", required=True)
    option("--bots", type=Bots, metavar="|".join(mode.value for mode in Bots))
    option("--limit", type=int, help="the rows to keep per context; by default all")


def _add_entry_options(option: Callable[..., object]) -> None:
    option("--projects", required=True, help="all, top:N, sql:<query> or a comma list")
    option("--time-ranges", required=True, help="all, all-current or a comma list")
    option("--rolling", help="a comma list of the ranges that end today")
    option("--date-from", help="the start of range c")
    option("--date-to", help="the excluded end of range c")
    option("--output", type=Output, metavar="|".join(kind.value for kind in Output))
    option("--offset", type=int, help="the rows to skip per context")
    option("--force", action="store_true", help="calculate stored contexts again")
    option(
        "--merge",
        action="store_true",
        help="merge by row number instead of replacing contexts",
    )
    option(
        "--delete-keys",
        help="first delete the rows that match in these of tr, ps, df and dt",
    )
    option("--cleanup", action="store_true", help="remove older periods")
    option("--per-project", action="store_true", help="keep a folder per project")
    option("--indexed-columns", help="a comma list of more columns to cluster by")
    option(
        "--decimals",
        metavar="DIGITS,SCALE",
        help="store floating-point columns as decimals, such as 38,12",
    )
    option(
        "--all-contexts",
        action="store_true",
        help="the SQL metrics join the table contexts and run only once",
    )
    option("--sql-folder", help="where the SQL metrics are")
    option(
        "--parameter",
        dest="parameters",
        type=_pair,
        action="append",
        metavar="NAME=VALUE",
        help="for SQL metrics",
    )
    option(
        "--guess-types",
        action="store_true",
        help="let SQL metrics store arrays, maps and structs",
    )
