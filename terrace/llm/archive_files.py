"""Read and write archives as byte streams through Spark's text data source.

The text source passes arbitrary bytes through unchanged, so archives work on any storage Spark
supports, are never fully loaded into memory, and are committed once even if a task runs twice.
"""

import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.arrays import get_byte_buffer
from terrace.llm.rows import arrow_schema, batch_rows
from terrace.sources.storage import Storage

# A gzip member ends with its size as four little-endian bytes; up to this size the last is zero.
_MAX_MEMBER_BYTES = 2**24 - 1
_MEMBER_DELIMITER = "\0"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def parse_archives(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterable[tuple]],
    ddl: str,
) -> DataFrame:
    """Run `parse` on each file, returning `archive` (the file path) and the columns in `ddl`.

    Files named `*.gz` are decompressed on read; a corrupt gzip stream fails the job. `parse`
    doesn't receive a file's trailing newline, which in an archive only follows the last record.
    """
    ddl = f"archive string, {ddl}"
    schema = arrow_schema(ddl)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (archive, *row)
            for archive, blocks in groupby(_blocks(batches), itemgetter(0))
            for row in parse(
                io.BufferedReader(_LineBlockStream(map(itemgetter(1), blocks)))
            )
        )
        return batch_rows(rows, schema)

    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("archive"),
        F.col("_metadata.file_block_start").alias("split"),
        F.concat(F.lit(b"\n"), F.col("value").cast("binary")).alias("line"),
    )
    # Gzip files aren't splittable, but Spark may split plain files, so reassemble those in order.
    is_gzipped = F.col("archive").endswith(".gz")
    plain = lines.where(~is_gzipped).withColumn("nth", F.monotonically_increasing_id())
    plain = plain.repartition("archive").sortWithinPartitions("archive", "split", "nth")
    gzipped, plain = (
        df.select("archive", "line").mapInArrow(parse_files, ddl)
        for df in (lines.where(is_gzipped), plain)
    )
    return gzipped.union(plain)


def write_archives(
    df: DataFrame,
    serialize: Callable[[Iterator[dict]], Iterable[bytes]],
    output_dir: str,
    extension: str,
    level: int,
) -> None:
    """Write one file per partition to a new directory, gzipping each record separately."""
    schema = arrow_schema("member binary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = serialize(row for batch in batches for row in batch.to_pylist())
        # Strip each member's trailing zero byte; the writer restores it as the line separator.
        members = (
            (
                zlib.compress(
                    record[start : start + _MAX_MEMBER_BYTES], level, _GZIP_WBITS
                )[:-1],
            )
            for record in records
            for start in range(0, len(record), _MAX_MEMBER_BYTES)
        )
        return batch_rows(members, schema)

    members = df.mapInArrow(compress, "member binary").select(
        F.col("member").cast("string")
    )
    storage = Storage(df.sparkSession.sparkContext, output_dir)
    members.write.text(storage.root, compression="none", lineSep=_MEMBER_DELIMITER)
    storage.name_parts(storage.root, f"{extension}.gz")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, memoryview]]:
    """Yield consecutive lines from the same archive as one block of bytes."""
    for batch in batches:
        content, offsets = get_byte_buffer(batch["line"])
        runs = pc.run_end_encode(batch["archive"])
        byte_ranges = pairwise(offsets[[0, *runs.run_ends.to_pylist()]])
        for archive, (start, stop) in zip(runs.values.to_pylist(), byte_ranges):
            yield archive, memoryview(content[start:stop])


class _LineBlockStream(io.RawIOBase):
    """A readable stream that reconstructs a file from blocks of newline-prefixed lines."""

    def __init__(self, blocks: Iterator[memoryview]):
        self._blocks = blocks
        self._block = next(blocks)[1:]
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        block = self._block or next(self._blocks, b"")
        size = min(len(buffer), len(block))
        buffer[:size], self._block = block[:size], block[size:]
        self._position += size
        return size
