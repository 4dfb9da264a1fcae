"""Registry of the predefined queries, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "releases",
    "tables",
    "facts",
    "history",
    "durations",
    "revenue",
    "gaps",
    "members",
    "index",
    "companies",
    "periods",
    "statements",
    "prices",
    "taxonomy",
    "quality",
    "profiling",
    "updates",
    "streams",
    "models",
)

Query = Callable[..., DataFrame]


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the public functions defined in a topic's module, keyed by name."""
    module = importlib.import_module(f"{__package__}.{topic}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
