"""Run parametrized test cases concurrently, since Spark scheduling overhead dominates on small tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

MAX_CONCURRENT_JOBS = 6


@contextmanager
def run_ahead(request: pytest.FixtureRequest, work: Callable) -> Iterator[Callable]:
    """Submit ``work`` for every selected test that uses the calling fixture, and yield a getter for the results."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            frozenset(params.items()): pool.submit(work, **params) for params in cases
        }
        try:
            yield lambda **params: futures[frozenset(params.items())].result()
        finally:
            pool.shutdown(cancel_futures=True)
