"""Utilities for Spark session setup, shared scratch storage and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Hot-key rows compress so well that the default threshold would miss skewed partitions with
    # millions of rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # The jobs share most of their query plans, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default config. `spark-submit` sets `master` if omitted."""
    builder = SparkSession.builder.appName("doorstep").config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root directory for intermediate data, which all executors must be able to access.

    Uses the session's `spark.checkpoint.dir`. The setting is optional only in local mode, which
    falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="doorstep-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Generate a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/doorstep-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path and delete it on exit. Intended for long-running jobs."""
    temp_dir = new_scratch_path(spark)
    try:
        yield temp_dir
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared scratch directory so it survives executor loss.

    Upstream shuffle files are no longer needed afterwards and are cleaned up immediately.
    """
    get_scratch_root(df.sparkSession)
    # A DataFrame captures this setting at creation, so the caller's DataFrame is unaffected.
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df_with_cleanup = df.filter("true")
    return df_with_cleanup.checkpoint()


def concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], workers: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool to improve cluster utilization."""
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
