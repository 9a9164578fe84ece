"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import atexit
import tempfile
import uuid
from collections.abc import Callable
from contextlib import suppress
from functools import cache

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ticklake.storage.files import ManagedFolder


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp dir."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is not None:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()


def make_unique_name(prefix: str) -> str:
    """Generate a directory or schema name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared scratch space, cleaned up at process exit."""
    return (
        f"{_get_run_folder(spark, get_shared_root(spark))}/{make_unique_name(prefix)}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so joins broadcast the result when it is below the session's
    broadcast threshold and shuffle it otherwise.
    """
    spark = df.sparkSession
    path = make_scratch_folder(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, such as keys and counts, with one file per core.

    The extra shuffle is cheaper than writing and reading one small file per partition.
    """
    return materialize(df.repartition(df.sparkSession.sparkContext.defaultParallelism))


def make_scratch_schema_name(spark: SparkSession) -> str:
    """Return a catalog schema name unique to this run. The schema is dropped at process exit."""
    name = make_unique_name("scratch")
    _register_cleanup(lambda: spark.sql(f"DROP SCHEMA IF EXISTS {name} CASCADE"))
    return name


@cache
def _get_run_folder(spark: SparkSession, root: str) -> str:
    run_dir = ManagedFolder(spark, f"{root}/{make_unique_name('ticklake')}")
    _register_cleanup(run_dir.remove)
    return run_dir.path


def _register_cleanup(cleanup: Callable[[], object]) -> None:
    @atexit.register
    def try_cleanup() -> None:
        with suppress(Py4JError, PySparkException, ConnectionError):
            cleanup()
