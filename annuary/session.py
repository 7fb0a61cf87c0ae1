"""Helpers for Spark session configuration, concurrent jobs and task serialization."""

import re
import sys
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")
TaskCode = TypeVar("TaskCode", bound=Callable)


def session_builder(app_name: str = "annuary") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Library results do not depend on them."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def running_ahead(
    spark: SparkSession, job: Callable[[str], Result], names: Collection[str]
) -> Iterator[dict[str, Future[Result]]]:
    """Submit an independent background job per name, yield the futures and wait for all on exit."""
    with ThreadPoolExecutor() as pool:
        yield {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }


def run_concurrently(
    spark: SparkSession, job: Callable[[str], Result], names: Collection[str]
) -> dict[str, Result]:
    """Run an independent job per name concurrently, so stragglers don't leave the cluster idle.

    If any job fails, the first error is raised after all jobs have finished.
    """
    with running_ahead(spark, job, names) as futures:
        return {name: future.result() for name, future in futures.items()}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def portable(task_code: TaskCode) -> TaskCode:
    """Register a callable's module for pickling by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[task_code.__module__])
    return task_code
