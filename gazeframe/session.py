"""Spark session configuration and concurrent job execution."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    # Favour throughput over short GC pauses for batch jobs.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Gaze logs compress to a few bytes per row, so split even small files across several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Each analysis compiles a few hundred classes, most of which the next one can reuse.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reduce per-stage plan explain and validation overhead, as an analysis runs about a hundred short stages.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.lightweightPlanChangeValidation": "false",
    # With a single session, tasks do not need to fetch the classes referenced by generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming joins hold weeks of samples in state, so keep it off the JVM heap.
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each task holds about four off-heap copies of an Arrow batch, and Spark's default limit is 64 MB per batch.
    ARROW_BATCH_SETTING: "7000000",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``conf``.

    Leave ``master`` unset under ``spark-submit``. Sessions created elsewhere produce the same results.
    """
    builder = SparkSession.builder.appName("gazeframe").config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Apply the library's Arrow batch size limit to an externally created session, unless one is already set."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, _DEFAULT_CONF[ARROW_BATCH_SETTING])


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless a provider is already set."""
    is_unset = spark.conf.get(STATE_STORE_SETTING, None) is None
    if is_unset:
        spark.conf.set(STATE_STORE_SETTING, _DEFAULT_CONF[STATE_STORE_SETTING])
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(STATE_STORE_SETTING)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as '10m', '64MB' or '-1', in bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle.

    Jobs inherit the caller's job group, scheduler pool and context. Results are returned in submission order.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
