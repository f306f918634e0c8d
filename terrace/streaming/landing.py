"""Streaming ingestion of stock files from the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from terrace.plans.capture import validate_stock_files
from terrace.plans.stock import COUNTS
from terrace.session import run_concurrently
from terrace.sources.decoding import decode_as
from terrace.sources.lake import Lake
from terrace.streaming.batches import (
    UNTIL_CAUGHT_UP,
    Trigger,
    checkpointed,
    for_each_batch,
)

STOCK_FILE_SCHEMA = "produto string, estoque_atual string"
QUARANTINE_TABLE = ("quarantine", "estoque")
FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stock_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream file metadata from a folder, skipping in-progress files prefixed with `_` or `.`."""
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    files = reader.load(folder, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr("path AS file_name", "path", "length AS size_bytes")


def append_stock_files(
    lake: Lake, files: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Append each CSV file to `bronze.estoque` exactly once, using `STOCK_FILE_SCHEMA`.

    Each file is parsed using its own header. Files that are corrupt or missing a column add no rows
    and do not block the stream; they are recorded in `quarantine.estoque` with the reason.
    """
    if lake.find(*COUNTS) is not None and not lake.holds(*COUNTS, _make_delivery_id(0)):
        raise ValueError(
            "bronze.estoque was published by a batch job; a stream would add to it"
        )
    expected_columns = StructType.fromDDL(STOCK_FILE_SCHEMA).names

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records, validation_results = validate_stock_files(
            decode_as(batch_df, "csv", expected_columns)
        )
        rejected_files = validation_results.where("NOT accepted").select(
            "file_name", "reason"
        )
        run_concurrently(
            lake.spark,
            lambda: lake.append(
                records.select(expected_columns), *COUNTS, _make_delivery_id(batch_id)
            ),
            lambda: lake.append(
                rejected_files, *QUARANTINE_TABLE, _make_delivery_id(batch_id)
            ),
        )

    return for_each_batch(
        checkpointed(lake, files, "stock_files", trigger), process_batch
    )


def _make_delivery_id(batch_id: int) -> str:
    return f"stream_batch_{batch_id}"
