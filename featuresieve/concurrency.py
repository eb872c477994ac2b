"""Run independent Spark jobs concurrently to keep executors busy during query planning."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8


def submit(pool: ThreadPoolExecutor, spark: SparkSession, task: Callable) -> Future:
    """Submit a task to the pool, inheriting the caller's job group and scratch space."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(task))


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable], max_threads: int = MAX_THREADS
) -> list:
    """Run tasks and return results in submission order, or raise the first error in that order."""
    with ThreadPoolExecutor(max_threads) as pool:
        futures = [submit(pool, spark, task) for task in tasks]
    return [future.result() for future in futures]
