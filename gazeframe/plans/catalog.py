"""Registry of all batch queries and jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gazeframe.plans import (
    figures,
    full_run,
    growth,
    growth_checks,
    load,
    looking,
    looking_statistics,
    participants,
    pupillometry,
    report,
    screening,
    tracking_quality,
)

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    screening,
    load,
    tracking_quality,
    looking,
    looking_statistics,
    participants,
    growth,
    growth_checks,
    figures,
    pupillometry,
    report,
    full_run,
)


def _is_query(function: Query) -> bool:
    signature = inspect.signature(function)
    leading_params = list(signature.parameters)[:2]
    return (
        leading_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def accepts_output_dir(query: Query) -> bool:
    """Return whether a query is a job that takes an ``output_dir``."""
    return "output_dir" in inspect.signature(query).parameters


QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and _is_query(member)
}
