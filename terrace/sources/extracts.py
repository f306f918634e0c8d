"""Parquet extracts of the shop's relational source, read-only or as a writable copy."""

import uuid
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from terrace.scratch import scratch_path
from terrace.session import with_task_limits
from terrace.sources.storage import Storage


class Source(Protocol):
    """Interface for reading full tables by name, from extracts or a live database."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame: ...


class WritableSource(Source, Protocol):
    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a table atomically."""


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder `<data_dir>/<name>.parquet`."""
    return with_task_limits(spark).read.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class Extracts:
    """A source backed by a folder that stores each table as `<prefix><table>.parquet`."""

    spark: SparkSession
    folder: str
    prefix: str = "shop_"

    def read(self, table: str) -> DataFrame:
        return read_input(self.spark, self.folder, self.prefix + table)


class WritableCopy:
    """A copy-on-write overlay that accepts inserts without modifying the original source.

    Only inserted rows are stored in `folder`, and reads union them with the original rows.
    Creating the overlay therefore copies no data, regardless of the source's size.
    """

    def __init__(self, original: Source, folder: str):
        self.spark = original.spark
        self._original = original
        self._storage = Storage(self.spark.sparkContext, folder)

    @classmethod
    def scratch(cls, original: Source) -> Self:
        return cls(original, scratch_path(original.spark, "source"))

    def read(self, table: str) -> DataFrame:
        df = self._original.read(table)
        folder = f"{self._storage.root}/{table}"
        if not self._storage.exists(folder):
            return df
        inserted_df = self.spark.read.schema(df.schema).parquet(
            folder, recursiveFileLookup=True
        )
        return df.unionByName(inserted_df)

    def append(self, df: DataFrame, table: str) -> None:
        with self._storage.staging() as staging_dir:
            df.to(self._original.read(table).schema.toNullable()).write.parquet(
                staging_dir, "append"
            )
            self._storage.swap_in(
                staging_dir, f"{self._storage.root}/{table}/{uuid.uuid4().hex}"
            )
