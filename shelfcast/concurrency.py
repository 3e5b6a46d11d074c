"""Submitting independent Spark actions side by side, so that small jobs do not leave the cluster idle."""

from __future__ import annotations

import functools
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import FIRST_EXCEPTION, Future, ThreadPoolExecutor, wait
from typing import Any, Generic, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Value = TypeVar("Value")

# The driver holds the plans and the broadcast tables of all running actions, so only a few run at a time. One that
# needs a shared result computes it on its own thread if nobody else is, and so never waits for a queued action.
MAX_CONCURRENT_ACTIONS = 4

_MAINTENANCE_INTERVAL_SECONDS = 2


def run_named_in_parallel(
    spark: SparkSession,
    actions: Mapping[Key, Callable[[], Value]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> dict[Key, Value]:
    """Start the actions in their order, so many at once, in the caller's job group, and wait for all of them."""
    if len(actions) <= 1:
        return {key: action() for key, action in actions.items()}
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        running = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in running.items()}


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """``in_parallel`` for actions that need no names; the results come back in order."""
    return list(run_named_in_parallel(spark, dict(enumerate(actions))).values())


def run_fail_fast(
    spark: SparkSession,
    *actions: Callable[[], Any],
    upkeep: Callable[[], object] = lambda: None,
) -> list[Any]:
    """``together``, but once an action fails, the others are not started, or have their Spark jobs cancelled.

    While it waits, the calling thread does its ``upkeep`` every few seconds.
    """
    context = spark.sparkContext
    tag = f"shelfcast-{uuid.uuid4().hex}"

    def tagged(action: Callable[[], Any]) -> Any:
        context.addJobTag(tag)
        return action()

    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(tagged), action)
            for action in actions
        ]
        try:
            unfinished = set(running)
            while unfinished:
                finished, unfinished = wait(
                    unfinished, _MAINTENANCE_INTERVAL_SECONDS, FIRST_EXCEPTION
                )
                for future in finished:
                    future.result()
                if unfinished:
                    upkeep()
        finally:
            started = [future for future in running if not future.cancel()]
            while wait(started, timeout=0.2).not_done:
                context.cancelJobsWithTag(tag)
    return [future.result() for future in running]


class Once(Generic[Value]):
    """A call that runs a single time; every caller, on any thread, gets its result or its error."""

    def __init__(self, compute: Callable[[], Value]):
        self._compute = compute
        self._claimed = threading.Lock()
        self._outcome: Future[Value] = Future()

    def __call__(self) -> Value:
        if self._claimed.acquire(blocking=False):
            try:
                self._outcome.set_result(self._compute())
            except BaseException as error:
                self._outcome.set_exception(error)
        return self._outcome.result()


def shared_property(method: Callable[[Any], Value]) -> property:
    """Like ``functools.cached_property``, but concurrent readers wait for one computation."""
    slot = f"_shared_{method.__name__}"

    @functools.wraps(method)
    def read(self: Any) -> Value:
        return vars(self).setdefault(slot, Once(functools.partial(method, self)))()

    return property(read)
