"""Argument parsing for the CLI commands."""

import argparse
import importlib
from collections.abc import Callable
from datetime import date

from bibliomart.cli import commands
from bibliomart.functions.ids import ID_PREFIX
from bibliomart.schemas import TARGET_WORKS
from bibliomart.sources.database import Database
from bibliomart.sources.harvest import PAGES_PER_ROUND
from bibliomart.sources.service import FetchPolicy

Parser = argparse.ArgumentParser


def build_parser() -> Parser:
    parser = Parser(
        prog="bibliomart", description="A warehouse of scholarly works on Spark."
    )
    parser.add_argument("--log-level", default="INFO")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arg_builders: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_args in arg_builders:
            add_args(subparser)
        return subparser

    sync = add_command(
        "sync",
        commands.harvest_and_load,
        _add_warehouse_args,
        _add_fetch_args,
        _add_merge_args,
    )
    sync.add_argument(
        "--target",
        type=int,
        default=TARGET_WORKS,
        help="stop once this many works are stored",
    )

    add_command("harvest", commands.harvest, _add_fetch_args)

    load = add_command(
        "load",
        commands.load,
        _add_warehouse_args,
        _add_batch_input_args,
        _add_merge_args,
    )
    load.add_argument("--target", type=int, help="stop once this many works are stored")
    load.add_argument(
        "--commits",
        type=int,
        default=1,
        help="split the load, so that a failure loses less work",
    )

    follow = add_command(
        "follow",
        commands.follow,
        _add_warehouse_args,
        _add_stream_input_args,
        _add_merge_args,
    )
    follow.set_defaults(target=None)

    watch = add_command(
        "watch", commands.watch, _add_stream_input_args, _add_id_prefix_arg
    )
    watch.add_argument("stream", choices=commands.STREAMS)
    watch.add_argument(
        "--output", required=True, help="location of the stream's tables and progress"
    )
    watch.add_argument(
        "--warehouse",
        help="where affiliation-changes finds the affiliations known so far",
    )

    add_command(
        "backfill",
        commands.backfill,
        _add_warehouse_args,
        _add_batch_input_args,
        _add_id_prefix_arg,
    )
    add_command("repair", commands.repair_faults, _add_warehouse_args)
    add_command("merge-duplicates", commands.merge_duplicates, _add_warehouse_args)
    add_command("compact", commands.compact, _add_warehouse_args)

    delete = add_command("delete", commands.delete, _add_warehouse_args)
    delete.add_argument(
        "--requests", required=True, help="Parquet table of delete requests"
    )

    verify = add_command("verify", commands.verify, _add_warehouse_args)
    verify.add_argument("--target", type=int, default=TARGET_WORKS)

    report = add_command("report", commands.report, _add_warehouse_args)
    report.add_argument("--output", required=True)
    report.add_argument("--as-of-year", type=int, default=date.today().year)

    add_command(
        "import-jdbc",
        commands.import_from_database,
        _add_warehouse_args,
        _add_database_args,
    )
    export = add_command(
        "export-jdbc",
        commands.export_to_database,
        _add_warehouse_args,
        _add_database_args,
    )
    export.add_argument(
        "--keys",
        action="store_true",
        help="give new tables primary keys and required columns",
    )
    add_command(
        "refresh-jdbc",
        commands.refresh_in_database,
        _add_batch_input_args,
        _add_merge_args,
        _add_database_args,
    ).set_defaults(target=None)

    add_command(
        "export-documents", commands.export_documents, _add_warehouse_args
    ).add_argument("--output", required=True)
    add_command(
        "run", commands.run_job, _add_warehouse_args, _add_output_args
    ).add_argument("job", type=_resolve_job)
    add_command(
        "sql", commands.run_sql, _add_warehouse_args, _add_output_args
    ).add_argument("statement")
    return parser


def _add_warehouse_args(parser: Parser) -> None:
    parser.add_argument("--warehouse", required=True, help="location of the tables")


def _add_fetch_args(parser: Parser) -> None:
    parser.add_argument("--url", required=True, help="the service's endpoint for works")
    parser.add_argument(
        "--slices",
        help="text file with one filter per line; without it, the catalog is one slice",
    )
    parser.add_argument(
        "--landing", required=True, help="folder that receives the pages"
    )
    parser.add_argument("--call-log", help="folder that receives one row per call")
    parser.add_argument(
        "--contact", help="e-mail address that identifies the caller to the service"
    )
    parser.add_argument(
        "--connections", type=int, help="most calls under way at a time"
    )
    parser.add_argument("--page-size", type=int, default=FetchPolicy.page_size)
    parser.add_argument(
        "--max-calls",
        type=int,
        default=FetchPolicy.max_calls,
        help="calls per page before giving up",
    )
    parser.add_argument(
        "--base-wait",
        type=float,
        default=FetchPolicy.base_wait_seconds,
        help="in seconds",
    )
    parser.add_argument(
        "--max-pages", type=int, help="pause each slice after this many pages"
    )
    parser.add_argument(
        "--round",
        type=int,
        default=PAGES_PER_ROUND,
        help="pages per slice between two landings",
    )


def _add_input_args(parser: Parser) -> None:
    parser.add_argument("--input", required=True, help="the landing folder")
    parser.add_argument(
        "--format",
        choices=["parquet", "json"],
        default="parquet",
        help="of the landed files",
    )


def _add_batch_input_args(parser: Parser) -> None:
    _add_input_args(parser)
    parser.add_argument(
        "--decoded",
        action="store_true",
        help="the input holds decoded records instead of pages",
    )


def _add_stream_input_args(parser: Parser) -> None:
    _add_input_args(parser)
    parser.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, stop when nothing is waiting",
    )


def _add_id_prefix_arg(parser: Parser) -> None:
    parser.add_argument(
        "--id-prefix", default=ID_PREFIX, help="start of the service's entity URLs"
    )


def _add_merge_args(parser: Parser) -> None:
    _add_id_prefix_arg(parser)
    parser.add_argument(
        "--harvest", default="default", help="name of this series of page numbers"
    )
    parser.add_argument(
        "--citation-scope", choices=["warehouse", "batch"], default="warehouse"
    )
    parser.add_argument(
        "--reject-overlong",
        action="store_true",
        help="quarantine over-long ids instead of failing",
    )
    parser.add_argument(
        "--trust-page-numbers",
        action="store_true",
        help="skip loaded pages without comparing them",
    )


def _add_database_args(parser: Parser) -> None:
    parser.add_argument("--url", required=True, help="the database's JDBC address")
    parser.add_argument(
        "--user", help=f"the password is taken from ${commands.PASSWORD_ENV_VAR}"
    )
    parser.add_argument("--connections", type=int, default=Database.connections)


def _add_output_args(parser: Parser) -> None:
    parser.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )


def _resolve_job(name: str) -> Callable:
    module_name, _, function_name = f"bibliomart.{name}".rpartition(".")
    try:
        return getattr(importlib.import_module(module_name), function_name)
    except (ModuleNotFoundError, AttributeError) as exc:
        raise argparse.ArgumentTypeError(f"there is no job {name}") from exc
