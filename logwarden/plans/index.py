"""Registry of reports by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from logwarden.plans import (
    activity,
    attack_model,
    cpu,
    detection,
    forecast,
    growing_files,
    markets,
    operations,
    requests,
    suspects,
    traffic,
)

_MODULES = (
    traffic,
    requests,
    markets,
    attack_model,
    detection,
    suspects,
    cpu,
    activity,
    forecast,
    growing_files,
    operations,
)


def available_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the report modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
