"""Catalog of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stumpline.queries import documents, forecasts, loads, play, players, quality, teams


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for module in (loads, documents, quality, teams, players, play, forecasts)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
