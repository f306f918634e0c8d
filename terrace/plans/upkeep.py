"""Lake maintenance: catalog recovery and file compaction."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from terrace.functions.types import column_named
from terrace.operators.ordering import with_running_totals
from terrace.scratch import materialize
from terrace.session import create_local_df
from terrace.sources.lake import Lake
from terrace.sources.storage import escape_glob
from terrace.streaming.batches import BATCH, BatchLog

TARGET_FILE_BYTES = 128 * 2**20

_SUMMARY_SCHEMA = (
    "table_name string, column_count int, row_count bigint, max_key bigint"
)


def restore_catalog(lake: Lake, layer: str) -> DataFrame:
    """Register a layer's table folders, then verify each by reading it through the catalog.

    `max_key` is the maximum of a table's first column if it has an integer type, otherwise null.
    """
    summaries = [create_local_df(lake.spark, [], _SUMMARY_SCHEMA)]
    for table in lake.register_layer(layer):
        df = lake.table(layer, table)
        key_col = (
            df[0] if isinstance(df.schema[0].dataType, IntegralType) else F.lit(None)
        )
        summaries.append(
            df.select(
                F.lit(table), F.lit(len(df.columns)), F.count("*"), F.max(key_col)
            )
        )
    return reduce(DataFrame.union, summaries)


def compact_table(
    lake: Lake, layer: str, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a table to at most `ceil(bytes / target_bytes)` files per partition.

    Already compact tables are skipped. Partitioning is preserved, except for streaming batches.
    """
    df = lake.require(layer, table)
    partition_cols = lake.partition_columns(layer, table)
    if partition_cols == [BATCH]:
        return BatchLog(lake, layer, table).compact()
    target_file_count = F.least("files", F.ceil(F.col("bytes") / target_bytes))
    folder_stats = materialize(
        folder_sizes(lake, layer, table).withColumn("needed", target_file_count)
    )
    files_before, files_after = folder_stats.agg(
        F.sum("files"), F.sum("needed")
    ).first()
    if files_before == files_after:
        return df
    # Give each output file an ID and a task, and hash a partition's rows evenly across its files.
    folder_stats = with_running_totals(
        folder_stats, ["folder"], {"through": F.col("needed")}
    )
    hashed_df = df.select(
        F.struct(*map(column_named, df.columns)).alias("row"),
        file_folder().alias("folder"),
        F.xxhash64(
            "_metadata.file_name", F.shiftright("_metadata.row_index", 10)
        ).alias("draw"),
    ).join(materialize(folder_stats), "folder", "left")
    file_id = F.col("through") - 1 - F.pmod("draw", "needed")
    repartitioned_df = hashed_df.repartitionById(
        files_after, file_id.cast("int")
    ).select("row.*")
    return lake.store(
        repartitioned_df, layer, table, partition_cols, lake.deliveries(layer, table)
    )


def folder_sizes(lake: Lake, layer: str, table: str) -> DataFrame:
    """Return the number of data `files` and their total `bytes` for each `folder` of a table."""
    location = escape_glob(lake.location(layer, table))
    files = lake.spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    return files.groupBy(file_folder().alias("folder")).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def file_folder() -> Column:
    """Return the parent folder of each row's input file."""
    return F.replace("_metadata.file_path", F.concat(F.lit("/"), "_metadata.file_name"))
