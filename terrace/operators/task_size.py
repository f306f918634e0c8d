"""Limit task size for data that is much larger in memory than in files and shuffles."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame

from terrace.session import shuffle_partitions, temporary_setting
from terrace.sources.storage import Storage

# Narrow rows of a few keys expand more than 10x when sorted or hashed.
TASK_BYTES = 8 * 2**20
# Approximate ratio of shuffle size to Parquet size.
_SHUFFLE_EXPANSION_FACTOR = 2


@contextmanager
def small_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily scale the partition count with input file size to keep tasks small.

    Settings explicitly configured on the session are not overridden.
    """
    num_tasks = (
        sum(map(_get_input_bytes, inputs)) * _SHUFFLE_EXPANSION_FACTOR // TASK_BYTES
    )
    with ExitStack() as stack:
        for spark in {df.sparkSession for df in inputs}:
            num_partitions = max(num_tasks, shuffle_partitions(spark))
            settings = {
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
                "spark.sql.files.maxPartitionBytes": 4 * TASK_BYTES,
            }
            for name, value in settings.items():
                stack.enter_context(temporary_setting(spark, name, str(value)))
        yield


def _get_input_bytes(rows: DataFrame) -> int:
    context = rows.sparkSession.sparkContext
    return sum(
        Storage(context, path).total_size(path)
        for path in map(unquote, rows.inputFiles())
    )
