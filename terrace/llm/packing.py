"""Pack document pieces into training sequences with little padding.

`patterns` builds a plan from the length histogram, with one numbered slot for each piece of each
length. Pieces are placed by numbering them within their length and joining them to the slots.
"""

import math
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from terrace.functions.types import column_named
from terrace.llm.documents import nest_row, unnest_row
from terrace.llm.patterns import Layout, plan_layouts
from terrace.operators.key_ranges import long_array
from terrace.scratch import materialize
from terrace.session import create_local_df, shuffle_partitions

_BUCKETS_PER_PARTITION = 8
_HASHED_TYPES = (NumericType, StringType, BinaryType)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a zero-based `sequence_id` and an `offset` (contiguous from 0) within it.

    `pieces` must have a `length` from 1 to `capacity`, as produced by `tokenize`; any other length
    raises `ValueError`. Duplicate rows and rows with nulls in other columns are packed normally.
    Placement within a length depends only on row values. Existing output columns are overwritten.
    """
    hash_cols = [
        field.name
        for field in pieces.schema
        if isinstance(field.dataType, _HASHED_TYPES)
    ]
    df = nest_row(
        pieces,
        length=F.col("length").cast("bigint"),
        draw=F.xxhash64(*map(column_named, hash_cols)),
        # Materialized below so that task retries break ties the same way.
        serial=F.monotonically_increasing_id(),
    )
    df = materialize(df)
    histogram = _compute_length_histogram(df, capacity)
    slots = _build_slots(pieces.sparkSession, plan_layouts(histogram))
    # Safe to broadcast: the plan has a bounded number of layouts per length, up to the capacity.
    packed = (
        _number_within_length(df, histogram)
        .join(F.broadcast(slots), "length")
        .where("first_number <= number AND number < stop_number")
    )
    return unnest_row(
        packed,
        sequence_id=F.expr("first_sequence + (number - first_number) div each"),
        offset=F.expr("first_offset + (number - first_number) % each * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize` output into one row per sequence, ready for a trainer to pad.

    `ids` holds the concatenated token ids; `doc_ids` and `lengths` identify the individual pieces.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.repartition("sequence_id").groupBy("sequence_id")
    return sequences.agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    ).select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


def _compute_length_histogram(df: DataFrame, capacity: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for value, count in df.groupBy(length).count().collect():
        histogram[value] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _number_within_length(df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based row `number` within each length, salting frequent lengths to avoid skew."""
    target_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    buckets_per_length = (
        histogram // max(1, math.ceil(histogram.sum() / target_buckets)) + 1
    )
    num_buckets = long_array(buckets_per_length.tolist())[F.col("length").cast("int")]
    df = df.withColumn("lane", F.pmod("draw", num_buckets))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_sizes = df.groupBy("length", "lane").count()
    offsets = bucket_sizes.select(
        "length", "lane", (running_total - F.col("count")).alias("lane_start")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy("draw", "serial")
    # Safe to broadcast: there are at most `target_buckets` buckets plus one per length.
    return (
        df.withColumn("in_lane", F.row_number().over(bucket_window) - 1)
        .join(F.broadcast(offsets), ["length", "lane"])
        .withColumn("number", F.col("lane_start") + F.col("in_lane"))
    )


def _build_slots(spark: SparkSession, layouts: Counter[Layout]) -> DataFrame:
    """Map each length in each layout to a row number range and its first sequence and offset."""
    slots, assigned, sequence_id = [], Counter(), 0
    for layout, repeats in layouts.items():
        offset = 0
        for length, count in layout:
            stop = assigned[length] + count * repeats
            slots.append((length, assigned[length], stop, count, sequence_id, offset))
            assigned[length], offset = stop, offset + count * length
        sequence_id += repeats
    return create_local_df(
        spark,
        slots,
        "length bigint, first_number bigint, stop_number bigint, each bigint, "
        "first_sequence bigint, first_offset bigint",
    )
