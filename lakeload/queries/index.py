"""Look up built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeload.queries import (
    basics,
    deliveries,
    figures,
    loads,
    processed,
    quality,
    raw_zone,
    runs,
    streams,
)

_JOB_MODULES = (
    loads,
    raw_zone,
    processed,
    basics,
    deliveries,
    quality,
    figures,
    runs,
    streams,
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
