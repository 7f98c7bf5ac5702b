"""Catalog of queries that can be run by name against a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans.logs import queries as logs
from tallyhouse.plans.sales import queries as sales
from tallyhouse.plans.text import queries as text
from tallyhouse.plans.users import queries as users
from tallyhouse.streaming import queries as streams


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the `queries` modules, keyed by name.

    Each function takes a SparkSession and a data directory.
    """
    return {
        name: query_fn
        for module in (sales, text, logs, users, streams)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }
