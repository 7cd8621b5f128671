"""Command-line interface. Each function in `commands.COMMANDS` is a subcommand of the same name."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from assaylake.commands import COMMANDS
from assaylake.quality.gate import GateFailure
from assaylake.schemas import MissingColumnsError
from assaylake.session import build_session, discarding_intermediates
from assaylake.sources.jdbc import LoadMismatchError

# Input errors, reported as a one-line message instead of a stack trace.
_EXPECTED_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    GateFailure,
    LoadMismatchError,
    MissingColumnsError,
)


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add each parameter after `spark` as a positional argument, or an option if it has a default."""
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.default is False:
            parser.add_argument(option, action="store_true")
        else:
            arg_type = str if parameter.default is None else type(parameter.default)
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser(
    commands: Sequence[Callable] = COMMANDS, program: str = "assaylake"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run one job.")
    subcommands = parser.add_subparsers(required=True, metavar="job")
    for command in commands:
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subcommands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one job. Return 0 on success, or 1 if the input is rejected or fails the quality gate."""
    options = vars((parser or build_parser()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("assaylake").setLevel(logging.INFO)
    spark = build_session()
    try:
        with discarding_intermediates(spark):
            options.pop("command")(spark, **options)
    except _EXPECTED_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    return 0
