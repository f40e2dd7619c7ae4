"""All warehouse queries by name, and a way to run many small ones without waiting for each in turn."""

import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from martloom.plans.finance import queries as finance
from martloom.plans.general import queries as general
from martloom.plans.operations import queries as operations
from martloom.plans.payroll import queries as payroll
from martloom.plans.quality import queries as quality
from martloom.plans.serving import queries as serving
from martloom.plans.workforce import queries as workforce
from martloom.streaming import queries as streaming

QUERIES = {
    name: query
    for module in (
        streaming,
        operations,
        serving,
        workforce,
        finance,
        general,
        payroll,
        quality,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def submit_selected_queries(
    request: pytest.FixtureRequest, test: Callable, job: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``job`` for each ``name`` with which ``test`` was selected. A failure is raised by its own future.

    Queries that register views take turns, since views belong to the session.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test
    ]
    with ThreadPoolExecutor(4) as together, ThreadPoolExecutor(1) as in_turn:
        return {
            name: (in_turn if "sql" in name or "domain" in name else together).submit(
                job, name
            )
            for name in names
        }
