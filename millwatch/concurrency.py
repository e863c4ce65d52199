"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class SideBySide:
    """Context manager that runs actions in a thread pool. On exit, it waits for them and raises the first failure.

    Actions inherit the caller's job group, so stopping a stream or cancelling a job also cancels them.
    """

    def __init__(self, spark: SparkSession, max_workers: int | None = None):
        self._spark = spark
        self._threads = ThreadPoolExecutor(max_workers, thread_name_prefix="millwatch")
        self._started: list[Future] = []

    def __enter__(self) -> "SideBySide":
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._threads.shutdown(cancel_futures=exc_type is not None)
        if exc_type is None:
            for future in self._started:
                future.result()

    def start(self, action: Callable, *args) -> Future:
        future = self._threads.submit(
            inheritable_thread_target(self._spark)(action), *args
        )
        self._started.append(future)
        return future
