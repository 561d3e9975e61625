"""Spark session setup and helpers for configuration, size estimation and execution."""

import sys
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SCAN_BYTES_PER_TASK = 128 << 20
MIN_CLUSTER_PARALLELISM = 200
UNKNOWN_BYTES = 2**63 - 1

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_override_lock = Lock()
_override_ref_counts: WeakKeyDictionary[SparkSession, Counter[str]] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI. Job results do not depend on the session's settings."""
    builder = SparkSession.builder.appName("herdflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_path(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="herdflow-"))
    return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the target parallelism, with a minimum on clusters, as executors may not be up yet."""
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism if is_local(spark) else max(parallelism, MIN_CLUSTER_PARALLELISM)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df``. Unknown sizes are treated as very large."""
    if df.isStreaming:
        return UNKNOWN_BYTES
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def leaves_cores_idle(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is too small to produce one scan task per core."""
    return (
        estimate_input_bytes(df)
        < get_parallelism(df.sparkSession) * SCAN_BYTES_PER_TASK
    )


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Whether the optimizer puts ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def parallel_listing_config(spark: SparkSession) -> dict[str, str]:
    """Return the config that limits file listing to one task per core instead of one per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        )
    }


@contextmanager
def unless_chosen(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark defaults, preserving values set explicitly on the session.

    Overrides are reference-counted, so a default is restored when the last thread exits.
    """
    with _override_lock:
        ref_counts = _override_ref_counts.setdefault(spark, Counter())
        keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in keys:
            spark.conf.set(key, settings[key])
        ref_counts.update(keys)
    try:
        yield
    finally:
        with _override_lock:
            ref_counts.subtract(keys)
            for key in keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across actions, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
