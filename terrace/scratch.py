"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from terrace.session import temporary_setting
from terrace.sources.storage import Storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for all executors, valid until its scope or the application ends."""
    folder = _scoped_scratch_folder.get() or _get_run_folder(
        spark.sparkContext, _get_shared_folder(spark)
    )
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so they don't accumulate in long-running jobs."""
    storage = Storage(
        spark.sparkContext,
        _get_run_folder(spark.sparkContext, _get_shared_folder(spark)),
    )
    with storage.staging() as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins
    the actual data size instead of an estimate. Upstream shuffle files are no longer needed, so
    they are removed from executor disks immediately.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "rows"))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete its intermediate scratch files."""
    path = scratch_path(spark, "rows")
    with short_lived_scratch(spark):
        return _write_and_reload(build_df(), path)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with temporary_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


@cache
def _get_run_folder(context: SparkContext, shared_folder: str) -> str:
    return Storage(context, shared_folder).make_temporary_folder("terrace")
