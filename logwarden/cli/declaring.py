"""Helpers for declaring CLI commands and their arguments alongside their handlers."""

from argparse import Namespace
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

type Argument = tuple[str, dict[str, Any]]
type Runner = Callable[[SparkSession, Namespace], int | None]

RECEIVER_HELP = (
    "base URL to post messages to, or URI or absolute path of a folder to write them to"
)


class Command(NamedTuple):
    """A subcommand. The docstring of ``run`` is the help text, and its return value is the exit status."""

    name: str
    run: Runner
    arguments: tuple[Argument, ...]
    epilog: str | None


class CommandRegistry(list[Command]):
    """Registry of the commands defined in a module."""

    def add(
        self, name: str, *arguments: Argument, epilog: str | None = None
    ) -> Callable[[Runner], Runner]:
        """Return a decorator that registers a function as a command handler."""

        def register(handler: Runner) -> Runner:
            self.append(Command(name, handler, arguments, epilog))
            return handler

        return register


def argument(name: str, help_text: str, **options: Any) -> Argument:
    """Define an ``argparse`` argument, appending its default value, if any, to the help text."""
    return name, {
        "help": (
            f"{help_text} (default: %(default)s)" if "default" in options else help_text
        ),
        **options,
    }


def flag(name: str, help_text: str) -> Argument:
    """Define a boolean flag."""
    return argument(name, help_text, action="store_true")
