"""SparkSession setup for the CLI, with configuration and concurrency helpers."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# A failed Spark call raises one of these, depending on whether PySpark converts the JVM exception.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet has no usable statistics for INT96, which prevents row group pruning on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One symbol can hold a third of all ticks, so splitting skewed joins is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let streams and their micro-batches reuse generated code instead of recompiling it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from `spark-submit`."""
    options = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep the overrides."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    jobs: Sequence[Callable[[], Result]],
    at_once: int | None = None,
) -> list[Result]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle.

    If set, `at_once` limits the number of concurrent jobs and the rest are queued.
    """
    with ThreadPoolExecutor(at_once or max(1, len(jobs))) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
