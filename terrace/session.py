"""Spark session builder with recommended settings, plus session utilities."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Adaptive query execution (AQE) splits a skewed join key across tasks, but by default only when
# the skew is severe, and never if that would add a shuffle after the join.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# By default an Arrow batch can reach 64 MB, and the JVM and Python each hold several copies.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# By default a task sorts all its rows before a partitioned write, even for only a few partitions.
WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# These settings improve performance and stability; they do not affect results.
RECOMMENDED_SETTINGS = {
    **SKEW_SETTINGS,
    **BATCH_SETTINGS,
    **WRITE_SETTINGS,
    # Prefer a shuffled hash join to sort-merge when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep streaming state off-heap and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
STARTUP_SETTINGS = {
    # Avoid recompiling generated code: a micro-batch needs more classes than the default cache
    # holds, and artifact isolation would give each streaming query a separate cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Joined rows are mostly text, which zstd compresses far better in shuffles than the default.
    "spark.io.compression.codec": "zstd",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `spark-submit` can set the master and override recommendations."""
    builder = SparkSession.builder.appName("terrace")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    return _with_defaults(spark, RECOMMENDED_SETTINGS)


def with_task_limits(spark: SparkSession) -> SparkSession:
    """Apply any skew, Arrow batch and write settings not already set, and return the session."""
    return _with_defaults(spark, SKEW_SETTINGS | BATCH_SETTINGS | WRITE_SETTINGS)


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Apply a setting until the last thread exits the context, unless the user already set it."""
    key = spark, name
    with _setting_ref_counts_lock:
        owns_setting = key in _setting_ref_counts or spark.conf.get(name, None) is None
        if owns_setting:
            _setting_ref_counts[key] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        if owns_setting:
            with _setting_ref_counts_lock:
                _setting_ref_counts[key] -= 1
                if not _setting_ref_counts[key]:
                    del _setting_ref_counts[key]
                    spark.conf.unset(name)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `func` to independent items concurrently, so straggler tasks don't idle the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently[R](spark: SparkSession, *funcs: Callable[[], R]) -> list[R]:
    """Run independent callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small local relation. Spark knows its size and reads it without Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def _with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
