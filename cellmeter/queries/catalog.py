"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cellmeter.queries import batch, models, reports, streaming


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in (batch, streaming, reports, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
