"""Mine frequent itemsets of any size, extending them one item at a time over projected baskets.

This follows Agarwal et al., "A Tree Projection Algorithm for Generation of Frequent Item Sets"
(2001). MLlib's FP-growth works for small baskets, but it builds a tree as deep as the largest
basket, and one bulk order is enough to overflow an executor's stack.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.operators.baskets import (
    MAX_SMALL_BASKET_SIZE,
    Baskets,
    explode_with_later_items,
    generate_item_pairs,
    collect_sorted_items,
    split_large_baskets,
)
from terrace.operators.skew import prepare_skew_join
from terrace.scratch import materialize


def frequent_itemsets(
    basket_items: DataFrame, min_count: int, max_small_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return itemsets of two or more items that occur in at least `min_count` baskets.

    The result has the sorted array `items` and its support count `together`. `basket_items` holds
    distinct (`basket`, `item`) rows and should be materialized.

    Only frequent items are collected per basket. When `min_count` is a fraction s of the baskets,
    there are at most (mean basket size) / s of them, regardless of data volume. Baskets with more
    than `max_small_size` items are split across tasks before they are expanded.
    """
    frequent_items = (
        basket_items.groupBy("item").count().where(F.col("count") >= min_count)
    )
    basket_items = materialize(
        basket_items.join(
            prepare_skew_join(frequent_items, "item"), "item", "left_semi"
        )
    )
    empty_prefix = F.array().cast(f"array<{dict(basket_items.dtypes)['item']}>")
    # A level's itemsets are `prefix` + [a, b]; a projected basket lists its prefix's extensions.
    pairs = Baskets.of(basket_items, max_small_size).pair_counts(min_count)
    level = materialize(pairs.withColumn("prefix", empty_prefix))
    projected = materialize(
        basket_items.groupBy("basket")
        .agg(collect_sorted_items())
        .where(F.size("items") >= 3)
        .select(empty_prefix.alias("prefix"), "items", F.lit(1).alias("baskets"))
    )
    levels = [level]
    while not (extensions := _get_frequent_extensions(level)).isEmpty():
        projected = materialize(
            _project(split_large_baskets(projected, max_small_size), extensions)
        )
        level = materialize(
            generate_item_pairs(
                split_large_baskets(projected, max_small_size), "prefix", "baskets"
            )
            .groupBy("prefix", "a", "b")
            .agg(F.sum("baskets").alias("together"))
            .where(F.col("together") >= min_count)
        )
        levels.append(level)
    return reduce(DataFrame.unionByName, levels).select(
        F.concat("prefix", F.array("a", "b")).alias("items"), "together"
    )


def _get_frequent_extensions(level: DataFrame) -> DataFrame:
    """Return the frequent extensions of each `prefix` + [a]. Larger itemsets need at least two."""
    return (
        level.groupBy("prefix", "a")
        .agg(F.sort_array(F.collect_list("b")).alias("frequent"))
        .where(F.size("frequent") >= 2)
    )


def _project(projected: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each prefix by one item and merge identical projected baskets."""
    return (
        explode_with_later_items(
            projected.where(F.size("items") >= 3), "prefix", "baskets"
        )
        .where(F.size("later") >= 2)
        .join(prepare_skew_join(extensions, "a"), ["prefix", "a"])
        .select(
            F.array_append("prefix", F.col("a")).alias("prefix"),
            F.array_intersect("frequent", "later").alias("items"),
            "baskets",
        )
        .where(F.size("items") >= 2)
        .groupBy("prefix", "items")
        .agg(F.sum("baskets").alias("baskets"))
    )
