"""Command-line interface to list, describe and run jobs, and to list, query and compact their stored tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, is_dataclass
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame

from shelfcast.jobs import JOBS
from shelfcast.operators.roles import RoleError
from shelfcast.plans import feeds
from shelfcast.session import get_spark
from shelfcast.settings import CHOICES, Settings
from shelfcast.sources import tables
from shelfcast.sources.catalog import Catalog
from shelfcast.sources.schemas import SchemaError
from shelfcast.sources.warehouse import TableNotFound, Warehouse

Options = TypeVar("Options")

# Arguments that only some jobs take.
_JOB_OPTIONS = {
    "store_id": {"help": "series_drilldown: show this store only"},
    "sku_id": {"help": "series_drilldown: show this SKU only"},
    "trials": {"type": int, "help": "model_search: configurations to try"},
    "folds": {"type": int, "help": "rolling_backtest: holdouts to test on"},
    "days": {"type": int, "help": "daily_forecast_weekly_retrain: run dates to cover"},
    "segment_by": {
        "nargs": "+",
        "help": "quantile_models_by_segment: static attributes to split by",
    },
    "first_day": {
        "type": date.fromisoformat,
        "help": "predict_planned_days, promotion_uplift: first planned day",
    },
}
_OUTPUT_HELP = (
    "write the result to this new Parquet folder instead of showing its first rows"
)


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _argument_kwargs(name: str, default: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a setting, based on its name and default value."""
    if name in CHOICES:
        return {"choices": CHOICES[name]}
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"type": float, "nargs": "+"}
    if isinstance(default, date):
        return {"type": date.fromisoformat}
    return {} if default is None else {"type": type(default)}


def _add_settings(parser: argparse.ArgumentParser, options: type) -> None:
    """Add one flag per field, including the fields of nested options."""
    group = parser.add_argument_group(
        options.__name__, inspect.getdoc(options).splitlines()[0]
    )
    for field in fields(options):
        if is_dataclass(field.default):
            _add_settings(parser, type(field.default))
        else:
            kwargs = _argument_kwargs(field.name, field.default)
            group.add_argument(
                _to_cli_flag(field.name),
                default=field.default,
                help="default: %(default)s",
                **kwargs,
            )


def _read_settings(args: argparse.Namespace, options: type[Options]) -> Options:
    values = {}
    for field in fields(options):
        value = (
            _read_settings(args, type(field.default))
            if is_dataclass(field.default)
            else getattr(args, field.name)
        )
        values[field.name] = tuple(value) if isinstance(value, list) else value
    return options(**values)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _list_jobs(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _describe(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    print(inspect.getdoc(JOBS[args.job]))


def _run(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    options = {
        name: getattr(args, name)
        for name in _JOB_OPTIONS
        if getattr(args, name) is not None
    }
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take {_to_cli_flag(name)}")
    try:
        settings = _read_settings(args, Settings)
    except ValueError as error:
        parser.error(str(error))
    _write_or_show(job(get_spark(), args.data_dir, settings, **options), args.output)


def _list_tables(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    for table in Warehouse(get_spark(), args.warehouse_dir).stored(tables.ALL_TABLES):
        version = table.version()
        print(
            f"{table.spec.view_name:32} {version.written_at[:19]}  {version.description}"
        )


def _compact(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    for table in Warehouse(get_spark(), args.warehouse_dir).stored(tables.COMPACTABLE):
        n_folders_before = len(table.version().folders)
        print(
            f"{table.spec.view_name:32} {n_folders_before} folders, now {len(table.compact().version().folders)}"
        )


def _query(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    spark = get_spark()
    statement = args.statement.lower()
    warehouse = Warehouse(spark, args.warehouse_dir)
    # Opening a table triggers a file listing, so only open the tables referenced in the statement.
    warehouse.create_views(
        spec for spec in tables.ALL_TABLES if spec.view_name in statement
    )
    if feeds.LATEST_VIEW in statement:
        feeds.create_latest_view(warehouse.table(tables.PREDICTION_RUNS))
    catalog = Catalog(warehouse)
    for name in catalog.names():
        if name in statement:
            catalog.attach(name)
    _write_or_show(spark.sql(args.statement), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail demand forecasting on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(handler=_list_jobs)

    describe_cmd = subparsers.add_parser(
        "describe", help="explain what a job does and returns"
    )
    describe_cmd.add_argument("job", choices=JOBS, metavar="job")
    describe_cmd.set_defaults(handler=_describe)

    run_cmd = subparsers.add_parser("run", help="run a job")
    run_cmd.add_argument("job", choices=JOBS, metavar="job")
    run_cmd.add_argument("data_dir", help="folder of the input tables")
    run_cmd.add_argument("--output", help=_OUTPUT_HELP)
    for name, kwargs in _JOB_OPTIONS.items():
        run_cmd.add_argument(_to_cli_flag(name), **kwargs)
    _add_settings(run_cmd, Settings)
    run_cmd.set_defaults(handler=_run)

    tables_cmd = subparsers.add_parser("tables", help="list a warehouse's tables")
    tables_cmd.add_argument("warehouse_dir")
    tables_cmd.set_defaults(handler=_list_tables)

    compact_cmd = subparsers.add_parser(
        "compact",
        help="merge the small files of the growing facts, while no job writes",
    )
    compact_cmd.add_argument("warehouse_dir")
    compact_cmd.set_defaults(handler=_compact)

    sql_cmd = subparsers.add_parser(
        "sql", help="query a warehouse's tables with Spark SQL"
    )
    sql_cmd.add_argument("warehouse_dir")
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument("--output", help=_OUTPUT_HELP)
    sql_cmd.set_defaults(handler=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input, exit with an error message instead of a traceback."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.handler(parser, args)
    except (RoleError, SchemaError, TableNotFound) as error:
        parser.exit(1, f"shelfcast {args.command} failed: {error}\n")
