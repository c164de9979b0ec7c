"""Spark session setup and concurrent execution of independent actions."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_TASK_ROWS_SETTING = "spark.wardline.maxTaskRows"
MAX_TASK_ROWS = 250_000

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs that repeat their plans per batch or period exceed the default cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_CONCURRENT_ACTIONS = 8
_MIN_TASK_ROWS = 20_000


def build_session(
    app_name: str = "wardline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces any."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate a partition count that limits the number of rows each task holds in memory."""
    max_task_rows = int(spark.conf.get(MAX_TASK_ROWS_SETTING, str(MAX_TASK_ROWS)))
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_TASK_ROWS + 1
    )
    return max(parallelism, math.ceil(n_rows / max_task_rows))


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it when the block exits."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Results are returned in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
