"""Command-line interface: `python -m smeltery <command>`, or `spark-submit` on `__main__.py`."""

import argparse
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.catalog import AREAS, get_all_queries, get_area_queries
from smeltery.monitoring.dashboard import (
    LOOKBACK_DAYS,
    DashboardFilters,
    refresh_dashboard,
)
from smeltery.plans.backfill import backfill_summary_history
from smeltery.plans.comparison import compare_environments
from smeltery.plans.erasure import IncompleteErasureError, erase_customers
from smeltery.plans.evolution import AddedColumnRegistry
from smeltery.plans.formats import FILE_FORMATS, FormatMismatchError
from smeltery.plans.inspection import inspect_deliveries
from smeltery.plans.refresh import refresh, run_daily_job
from smeltery.plans.validation import ValidationError, raise_on_failed_checks, validate
from smeltery.runtime.scratch import materialize
from smeltery.runtime.session import get_cluster_session
from smeltery.sources.datasets import read_dataset
from smeltery.sources.feeds import FEEDS
from smeltery.sources.inventory import inventory
from smeltery.sources.warehouse import Warehouse


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.root, args.environment)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _print_rows(df: DataFrame) -> None:
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land one day's records as CSV deliveries, refresh all tables and validate them."""
    records = {feed: spark.read.parquet(getattr(args, feed.name)) for feed in FEEDS}
    options = {"full_refresh": args.full_refresh, "merge": args.merge}
    run_daily_job(_create_warehouse(spark, args), records, F.lit(args.day), **options)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new files from the landing directory, and refresh the silver and gold tables."""
    refresh(
        _create_warehouse(spark, args),
        args.format,
        full_refresh=args.full_refresh,
        merge=args.merge,
    )


def _widen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Infer the columns added upstream, and expose them in views of the bronze tables."""
    for feed in FEEDS:
        registry = AddedColumnRegistry(_create_warehouse(spark, args), feed)
        registry.update()
        for name, inferred_type in registry.types().items():
            print(feed.name, name, inferred_type, sep="\t")


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the validation report for the stored tables, and fail if any check fails."""
    report = materialize(validate(_create_warehouse(spark, args)))
    report.show(truncate=False)
    raise_on_failed_checks(report)


def _inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the files in the landing directory with their byte sizes and row counts."""
    _print_rows(
        inventory(spark, _create_warehouse(spark, args).landing).orderBy("file_name")
    )


def _deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """List each daily delivery's row count, loaded row count and size, and preview the latest."""
    _print_rows(inspect_deliveries(_create_warehouse(spark, args)))


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the four materialized views of a monitoring dashboard."""
    task_job_names = args.task_job_names or args.job_names
    filters = DashboardFilters(
        args.job_names, task_job_names, args.flow_names, args.job_ids, args.flow_ids
    )
    read_log = partial(read_dataset, spark, args.logs)
    refresh_dashboard(
        _create_warehouse(spark, args),
        args.name,
        read_log,
        filters,
        args.as_of,
        args.days,
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store and count the rows that differ between this environment and production."""
    prod = Warehouse(spark, args.root, args.production)
    differences = compare_environments(prod, _create_warehouse(spark, args))
    _print_rows(
        differences.groupBy("table_name", "difference")
        .count()
        .orderBy("table_name", "difference")
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a snapshot of the sales summary for every past day."""
    backfill_summary_history(_create_warehouse(spark, args))


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase customers from all five tables, and show the erasure receipt."""
    _print_rows(
        erase_customers(
            _create_warehouse(spark, args), spark.read.parquet(args.ids), args.request
        )
    )


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the table directories that are no longer in use, for a cleanup job to remove."""
    for directory in _create_warehouse(spark, args).superseded():
        print(directory)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a dataset directory."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _print_queries() -> None:
    for area in AREAS:
        print(area)
        for name, query in get_area_queries(area).items():
            print(f"  {name:32}{query.__doc__.splitlines()[0]}")


def _parser() -> argparse.ArgumentParser:
    warehouse_options = argparse.ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--root", required=True, help="the folder that holds all environments"
    )
    warehouse_options.add_argument(
        "--environment", required=True, help="such as dev or prod"
    )
    refresh_options = argparse.ArgumentParser(add_help=False)
    refresh_options.add_argument(
        "--full-refresh", action="store_true", help="load all landed files anew"
    )
    refresh_options.add_argument(
        "--merge", action="store_true", help="clean and sum only the new loads"
    )

    parser = argparse.ArgumentParser(prog="smeltery")
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )

    def add_command(name, handler, *parents) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    daily = add_command("daily", _daily, warehouse_options, refresh_options)
    for feed in FEEDS:
        daily.add_argument(
            f"--{feed.name}", required=True, help="the day's records, as Parquet"
        )
    today = datetime.now(UTC).date()
    daily.add_argument(
        "--day", type=date.fromisoformat, default=today, help="today by default"
    )
    add_command("refresh", _refresh, warehouse_options, refresh_options).add_argument(
        "--format",
        choices=FILE_FORMATS,
        help="needed only the first time, and only for standard files, which may quote fields",
    )
    add_command("validate", _validate, warehouse_options)
    add_command("widen", _widen, warehouse_options)
    add_command("inventory", _inventory, warehouse_options)
    add_command("deliveries", _deliveries, warehouse_options)
    add_command("compare", _compare, warehouse_options).add_argument(
        "--production", default="prod"
    )
    add_command("backfill", _backfill, warehouse_options)
    add_command("superseded", _superseded, warehouse_options)
    erase = add_command("erase", _erase, warehouse_options)
    erase.add_argument("--ids", required=True, help="Parquet with a column customer_id")
    erase.add_argument(
        "--request", required=True, help="a name; give it again to resume"
    )
    dashboard = add_command("dashboard", _dashboard, warehouse_options)
    dashboard.add_argument("name")
    dashboard.add_argument(
        "--logs", required=True, help="the folder of the log datasets"
    )
    dashboard.add_argument(
        "--as-of", type=_parse_timestamp, help="in UTC unless stated; now by default"
    )
    dashboard.add_argument("--days", type=int, default=LOOKBACK_DAYS)
    dashboard.add_argument("--job-names", default="%", help="a LIKE pattern")
    dashboard.add_argument(
        "--task-job-names", help="another one for the task durations"
    )
    dashboard.add_argument("--flow-names", default="%", help="a LIKE pattern")
    dashboard.add_argument(
        "--job-ids", nargs="*", default=[], help="whose usage to sum"
    )
    dashboard.add_argument(
        "--flow-ids", nargs="*", default=[], help="whose usage to sum"
    )
    query = add_command("query", _query)
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="a new folder for the result; else its start is shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, returning 1 on failed validation, format mismatch or incomplete erasure."""
    args = _parser().parse_args(argv)
    if args.run is None:
        _print_queries()
        return 0
    try:
        args.run(SparkSession.getActiveSession() or get_cluster_session(), args)
    except (ValidationError, FormatMismatchError, IncompleteErasureError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
