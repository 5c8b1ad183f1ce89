"""Command-line interface with one subcommand per job or report, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from ledgermart.cli.commands import COMMANDS
from ledgermart.jobs.loads import DeliveriesRejectedError, LoadOutcome
from ledgermart.periods import Period
from ledgermart.schemas import TABLES, Table
from ledgermart.session import build_session
from ledgermart.sources.snapshot import Snapshot
from ledgermart.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if a delivery was rejected and skipping was not enabled."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    warehouse = Warehouse(
        spark, args.warehouse, Snapshot(spark, args.snapshot) if args.snapshot else None
    )
    command, command_args = COMMANDS[args.command], []
    for parameter in _get_command_parameters(command):
        value = getattr(args, parameter.name)
        command_args += value if parameter.kind is parameter.VAR_POSITIONAL else [value]
    try:
        result = command(warehouse, *command_args)
    except DeliveriesRejectedError as error:
        _print_outcomes(error.outcomes)
        return 1
    if isinstance(result, list):
        _print_outcomes(result)
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgermart", description="Run a job or a report on a ledger warehouse."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--snapshot",
        help="a read-only folder of <table>.parquet for tables the warehouse lacks",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_command_parameters(command):
            _add_argument(subparser, parameter)
    return parser


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the leading warehouse parameter."""
    return list(inspect.signature(command, eval_str=True).parameters.values())[1:]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add ``parameter`` as a flag if it is boolean, an option if it has a default, or else a positional argument."""
    converter = {
        date: date.fromisoformat,
        Period: _parse_period,
        Table: _resolve_table,
    }.get(parameter.annotation, str)
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.default is not parameter.empty:
        parser.add_argument(option, type=converter, default=parameter.default)
    else:
        nargs = "*" if parameter.kind is parameter.VAR_POSITIONAL else None
        parser.add_argument(parameter.name, type=converter, nargs=nargs)


def _parse_period(text: str) -> Period:
    first, _, last = text.partition("..")
    try:
        return Period(date.fromisoformat(first), date.fromisoformat(last))
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{error}; write a period as 2018-01-01..2018-01-31"
        ) from error


def _resolve_table(name: str) -> Table:
    if name not in TABLES:
        raise argparse.ArgumentTypeError(f"{name} is not one of {', '.join(TABLES)}")
    return TABLES[name]


def _print_outcomes(outcomes: Sequence[LoadOutcome]) -> None:
    for outcome in outcomes:
        print(outcome, file=sys.stderr if outcome.error else sys.stdout)
