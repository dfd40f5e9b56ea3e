"""Command-line interface."""

import argparse
import logging
from collections.abc import Sequence

from logwarden.cli import batch, live
from logwarden.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="logwarden", description="Log, security and telemetry analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or this machine",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*live.commands, *batch.commands):
        subparser = subparsers.add_parser(
            command.name,
            help=command.run.__doc__,
            description=command.run.__doc__,
            epilog=command.epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=command.run)
        for name, options in command.arguments:
            subparser.add_argument(name, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("logwarden").setLevel(logging.INFO)
    return args.run(build_session(master=args.master), args) or 0
