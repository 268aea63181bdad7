"""Spark session setup and concurrent execution of independent Spark actions."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates hundreds of classes; with the default cache size, most would be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Errors already quote the SQL text; recording Python call sites only slows planning down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen produces for the
# wide snapshot. This limit makes Spark fall back to per-operator code, running several times faster.
METHOD_SIZE_SETTING = "spark.sql.codegen.hugeMethodLimit"
METHOD_SIZE_LIMIT = "8000"


def tune_session(spark: SparkSession) -> SparkSession:
    """Set the performance-critical codegen method size limit unless it is already configured."""
    if spark.conf.get(METHOD_SIZE_SETTING, None) is None:
        spark.conf.set(METHOD_SIZE_SETTING, METHOD_SIZE_LIMIT)
    return spark


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName("stayscope").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return tune_session((builder.master(master) if master else builder).getOrCreate())


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 8,
) -> list[Result]:
    """Apply ``action`` to every item, running up to ``workers`` Spark jobs concurrently.

    Small writes and iterative fits leave most executors idle when they run sequentially.
    The jobs inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)


def register_pickle_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so its functions are serialized with their tasks.

    Executors then need NumPy, pandas and PyArrow, but no installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
