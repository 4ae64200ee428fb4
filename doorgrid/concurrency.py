"""Submitting independent Spark jobs at the same time, so that one's tail doesn't idle the rest."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run all jobs to their end, even if some fail, and return their results in order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    raise_if_errors([future.exception() for future in futures if future.exception()])
    return [future.result() for future in futures]


def raise_if_errors(errors: Sequence[Exception]) -> None:
    """Raise a single error as it is and several as a group; do nothing if there are none."""
    if len(errors) > 1:
        raise ExceptionGroup("several parts of the run failed", errors)
    if errors:
        raise errors[0]


def computed_by_one_thread(compute: Callable) -> property:
    """Like ``cached_property``, but a thread waits if another is computing the value already."""
    name = f"_computed_{compute.__name__}"

    @wraps(compute)
    def value(owner: object) -> object:
        with vars(owner).setdefault(f"{name}_lock", Lock()):
            if name not in vars(owner):
                vars(owner)[name] = compute(owner)
        return vars(owner)[name]

    return property(value)
