"""An exact similarity join on Levenshtein distance.

If a name is split into k + 1 segments, k edits must leave one intact, near its original position
(Li et al., "Pass-Join", 2011). Only strings that share such a segment are compared.

Catalog names share long substrings, so one segment can still match millions of strings. However,
after removing the shared segment from both strings, the remainders are still within k edits.
Oversized blocks are therefore split recursively by the same rule, without losing any pairs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.operators.skew import prepare_skew_join
from terrace.scratch import materialize
from terrace.session import map_concurrently

# A block is compared directly once either of its sides has at most this many strings.
MAX_BLOCK_SIDE = 64


def edit_distance_join(
    queries: DataFrame,
    names: DataFrame,
    max_distance: int,
    max_block_side: int = MAX_BLOCK_SIDE,
) -> DataFrame:
    """Return `query`, `name` and `distance` for all pairs within `max_distance` code point edits.

    Each input is a single column of distinct strings. A pair appears once per shared segment.
    """
    spark = queries.sparkSession
    queries, names = _assign_single_block(queries, "query"), _assign_single_block(
        names, "name"
    )
    candidates = []
    while True:
        queries = _block_by_segment(
            queries, _probe_segments(max_distance), max_distance
        ).distinct()
        names = _block_by_segment(names, _index_segments(max_distance), max_distance)
        blocks = materialize(
            _find_shared_blocks(queries, names, max_distance, max_block_side)
        )
        oversized_blocks = blocks.where("crowded")
        ready_queries = queries.join(blocks.where("NOT crowded"), "block", "left_semi")
        # Force a sort-merge join: size estimates ignore the explode and could trigger a broadcast.
        ready_queries = prepare_skew_join(ready_queries, "block").hint("merge")
        candidates.append(ready_queries.join(names, "block").select("query", "name"))
        if oversized_blocks.isEmpty():
            break
        remaining = [
            side.join(oversized_blocks, "block", "left_semi")
            for side in (queries, names)
        ]
        queries, names = map_concurrently(spark, materialize, remaining)
    return (
        reduce(DataFrame.union, candidates)
        .withColumn("distance", F.levenshtein("query", "name", max_distance))
        .where(F.col("distance") >= 0)
    )


def _assign_single_block(df: DataFrame, column: str) -> DataFrame:
    return df.toDF(column).withColumns({"block": F.lit(0), "rest": F.col(column)})


def _index_segments(max_distance: int) -> list[tuple[int, int, int]]:
    return [(0, segment, 0) for segment in range(max_distance + 1)]


def _probe_segments(max_distance: int) -> list[tuple[int, int, int]]:
    """List where a name's segment may occur in a query, as (length difference, segment, shift).

    Some intact segment i has at most i edits before it and at most k - i after it.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]


def _block_by_segment(
    df: DataFrame, positions: list[tuple[int, int, int]], max_distance: int
) -> DataFrame:
    """Assign each string to one sub-block per position, removing that segment from `rest`."""
    name_length = F.length("rest") - F.col("place")[0]
    segment = F.col("place")[1]
    shift = F.col("place")[2]

    def get_boundary(index: Column) -> Column:
        return (index * name_length / (max_distance + 1)).cast("int") + shift

    start = get_boundary(segment)
    end = get_boundary(segment + 1)
    segment_text = F.substring("rest", start + 1, end - start)
    return (
        df.withColumn(
            "place", F.explode(F.lit([list(position) for position in positions]))
        )
        .where((name_length >= 0) & (start >= 0) & (end <= F.length("rest")))
        .select(
            *df.drop("block", "rest").columns,
            F.xxhash64("block", name_length, segment, segment_text).alias("block"),
            F.concat(F.left("rest", start), F.substr("rest", end + 1)).alias("rest"),
        )
    )


def _find_shared_blocks(
    queries: DataFrame, names: DataFrame, max_distance: int, max_block_side: int
) -> DataFrame:
    """Return the blocks present on both sides, flagging those to split as `crowded`.

    A remainder of `max_distance` characters or fewer can't be split further.
    """
    query_stats = queries.groupBy("block").agg(F.count("*").alias("queries"))
    name_stats = names.groupBy("block").agg(
        F.count("*").alias("names"), F.max(F.length("rest")).alias("length")
    )
    needs_split = (F.least("queries", "names") > max_block_side) & (
        F.col("length") > max_distance
    )
    return (
        query_stats.hint("merge")
        .join(name_stats, "block")
        .select("block", needs_split.alias("crowded"))
    )
