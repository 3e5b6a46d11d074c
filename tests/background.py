"""Helpers for running independent Spark checks concurrently, so that each test waits only for its own result."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

import shelfcast.queries


@contextmanager
def started(
    compute: Callable, keys: Iterable[Hashable]
) -> Iterator[dict[Hashable, Future]]:
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {key: pool.submit(compute, key) for key in keys}
    finally:
        pool.shutdown(cancel_futures=True)


def get_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Look up a query function by name in the ``shelfcast.queries`` package."""
    modules = pkgutil.iter_modules(shelfcast.queries.__path__, "shelfcast.queries.")
    candidates = (
        getattr(importlib.import_module(module.name), name, None) for module in modules
    )
    return next(filter(callable, candidates))
