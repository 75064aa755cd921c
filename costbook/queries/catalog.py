"""Look up query functions by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from costbook.queries import (
    analytics,
    documents,
    inbound,
    months,
    outbound,
    periods,
    purchasing,
    reports,
    streams,
    valuation,
)

_QUERY_MODULES = (
    documents,
    periods,
    inbound,
    outbound,
    valuation,
    months,
    reports,
    purchasing,
    streams,
    analytics,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
