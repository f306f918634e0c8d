"""Start streaming jobs by name, each monitoring its input folders for new files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from terrace.shop import Shop
from terrace.sources.database import Database
from terrace.sources.lake import Lake
from terrace.streaming import landing, orders, stock
from terrace.streaming.batches import Trigger

# Expected contents of each job's input folders. All inputs except the stock files are Parquet.
JOB_INPUT_FOLDERS = {
    "stock-files": ["CSV files"],
    "sales": ["order lines"],
    "order-statuses": ["order messages"],
    "line-matches": ["order messages", "line messages"],
    "stock-value": ["stock counts"],
    "feed-health": ["stock counts"],
    "stockout-spells": ["stock counts"],
}


def start_job(
    lake: Lake,
    job: str,
    folders: Sequence[str],
    trigger: Trigger,
    open_database: Callable[[], Database],
) -> StreamingQuery:
    """Start or resume a job. Static tables for stream-static joins are read from bronze."""
    if len(folders) != len(JOB_INPUT_FOLDERS[job]):
        raise ValueError(
            f"{job} follows a folder of {' and one of '.join(JOB_INPUT_FOLDERS[job])}"
        )
    read_stream = (
        landing.stock_file_stream if job == "stock-files" else _read_parquet_stream
    )
    streams = [read_stream(lake.spark, folder) for folder in folders]
    match job:
        case "stock-files":
            return landing.append_stock_files(lake, *streams, trigger)
        case "sales":
            return orders.start_sales_stream(
                lake, Shop.from_bronze(lake), *streams, trigger
            )
        case "order-statuses":
            customers = lake.require("bronze", "customers")
            return orders.start_status_counts_stream(lake, *streams, customers, trigger)
        case "line-matches":
            return orders.start_line_matches_stream(lake, *streams, trigger)
        case "stock-value":
            static_args = lake.require("bronze", "products"), open_database()
            return stock.keep_stock_value_current(lake, *streams, *static_args, trigger)
        case "feed-health":
            return stock.keep_feed_health_current(lake, *streams, trigger)
        case _:
            return stock.keep_stockout_spells_current(lake, *streams, trigger)


def _read_parquet_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Parquet files from a folder, inferring the schema from the existing files."""
    schema = spark.read.parquet(folder, recursiveFileLookup=True).schema
    reader = spark.readStream.option("maxFilesPerTrigger", landing.FILES_PER_BATCH)
    return reader.schema(schema).parquet(folder, recursiveFileLookup=True)
