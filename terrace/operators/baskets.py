"""Exact item co-occurrence counts for baskets of any size.

Pair generation is quadratic in basket size, so only small baskets are expanded directly:

* The largest baskets are never expanded. Each is encoded as one bit in a per-item bitmask, and
  the number of them that two items share is the bit count of their masks' intersection.
* If there are more large baskets than bits, the rest are split into tiles the size of a small
  basket, and tile pairs are distributed across the cluster.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.operators.skew import prepare_skew_join
from terrace.scratch import materialize
from terrace.session import create_local_df, shuffle_partitions

MAX_SMALL_BASKET_SIZE = 256
MASK_BITS = 63


@dataclass(frozen=True)
class Baskets:
    """Distinct (`basket`, `item`) rows, split by pair-counting strategy."""

    paired: DataFrame
    tiled: DataFrame | None
    masked: DataFrame | None
    small: int

    @classmethod
    def of(
        cls,
        basket_items: DataFrame,
        max_small_size: int = MAX_SMALL_BASKET_SIZE,
        mask_bits: int = MASK_BITS,
    ) -> Self:
        """Classify baskets by size. Materialize `basket_items` first, as it is read repeatedly."""
        sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
        large_baskets = sizes.where(F.col("size") > max_small_size)
        largest = large_baskets.orderBy(F.desc("size"), "basket").take(mask_bits + 1)
        if not largest:
            return cls(basket_items, None, None, max_small_size)
        bits = [
            (row.basket, 1 << index) for index, row in enumerate(largest[:mask_bits])
        ]
        bits = F.broadcast(
            create_local_df(
                basket_items.sparkSession, bits, "basket bigint, bit bigint"
            )
        )
        tile_counts = large_baskets.join(bits, "basket", "left_anti").select(
            "basket", F.ceil(F.col("size") / max_small_size).alias("tiles")
        )
        return cls(
            paired=basket_items.join(bits, "basket", "left_anti"),
            tiled=materialize(tile_counts) if len(largest) > mask_bits else None,
            masked=(
                materialize(basket_items.join(bits, "basket")) if mask_bits else None
            ),
            small=max_small_size,
        )

    def pair_counts(self, at_least: int) -> DataFrame:
        """Return item pairs `a` < `b` whose shared basket count `together` is >= `at_least`."""
        if self.masked is None:
            return self._paired_counts().where(F.col("together") >= at_least)
        masks = self._masks()
        mask_pairs = self._overlapping_masks(masks, at_least)
        mask_candidates = (
            mask_pairs.join(_rename_for_join_side(masks, "a"), "mask_a")
            .repartition("a")
            .join(_rename_for_join_side(masks, "b"), "mask_b")
            .where(F.col("a") < F.col("b"))
            .select("a", "b", F.lit(0).alias("together"))
        )
        candidates = (
            self._paired_counts()
            .unionByName(mask_candidates)
            .groupBy("a", "b")
            .agg(F.sum("together").alias("together"))
        )
        total_count = F.col("together") + _count_shared_bits()
        return (
            _with_masks(candidates, masks)
            .select("a", "b", total_count.alias("together"))
            .where(F.col("together") >= at_least)
        )

    def neighbour_counts(self) -> DataFrame:
        """Return each `item` with `neighbours`, the number of other items it co-occurs with."""
        pairs = self._pairs().distinct()
        if self.masked is None:
            return _compute_degrees(pairs)
        masks = self._masks()
        unmasked_pairs = _with_masks(pairs, masks).where(_count_shared_bits() == 0)
        items_per_mask = masks.groupBy(F.col("mask").alias("mask_b")).count()
        mask_degrees = (
            self._overlapping_masks(masks, at_least=1)
            .join(items_per_mask, "mask_b")
            .groupBy(F.col("mask_a").alias("mask"))
            .agg((F.sum("count") - 1).alias("neighbours"))
        )
        return (
            _compute_degrees(unmasked_pairs)
            .unionByName(
                masks.join(prepare_skew_join(mask_degrees, "mask"), "mask").drop("mask")
            )
            .groupBy("item")
            .agg(F.sum("neighbours").alias("neighbours"))
        )

    def _paired_counts(self) -> DataFrame:
        """Count co-occurrences of each pair `a` < `b` as `together`, excluding masked baskets."""
        return self._pairs().groupBy("a", "b").agg(F.count("*").alias("together"))

    def _pairs(self) -> DataFrame:
        if self.tiled is None:
            return generate_item_pairs(
                self.paired.groupBy("basket").agg(collect_sorted_items())
            )
        tile_id = F.zeroifnull(F.pmod(F.xxhash64("item"), "tiles")).alias("tile")
        tiles = (
            self.paired.join(self.tiled, "basket", "left")
            .groupBy("basket", "tiles", tile_id)
            .agg(collect_sorted_items())
        )
        large_basket_tiles = tiles.where(F.col("tiles").isNotNull())
        # Replicate each tile to pair it once with every other tile in its basket.
        tile_pairs = (
            large_basket_tiles.withColumn(
                "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
            )
            .where(F.col("other") != F.col("tile"))
            .groupBy("basket", F.least("tile", "other"), F.greatest("tile", "other"))
            .agg(F.collect_list("items").alias("two"))
            .where(F.size("two") == 2)
        )
        cross_tile_pairs = (
            tile_pairs.select(
                F.explode(F.col("two")[0]).alias("x"), F.col("two")[1].alias("others")
            )
            .select("x", F.explode("others").alias("y"))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        )
        return generate_item_pairs(tiles).union(cross_tile_pairs)

    def _masks(self) -> DataFrame:
        return prepare_skew_join(
            self.masked.groupBy("item").agg(F.bit_or("bit").alias("mask")), "item"
        )

    def _overlapping_masks(self, masks: DataFrame, at_least: int) -> DataFrame:
        """Return the (`mask_a`, `mask_b`) pairs that share `at_least` or more bits.

        Includes both orderings and self-pairs. Items with equal masks are interchangeable, so this
        pairs masks instead of items.
        """
        distinct_masks = (
            masks.select("mask").where(F.bit_count("mask") >= at_least).distinct()
        )
        set_bits = distinct_masks.select(
            F.col("mask").alias("item"),
            F.explode(F.sequence(F.lit(0), F.lit(MASK_BITS - 1))).alias("basket"),
        ).where(F.bit_get("item", "basket") == 1)
        pairs = Baskets.of(materialize(set_bits), self.small, mask_bits=0).pair_counts(
            at_least
        )
        symmetric_pairs = pairs.select("a", "b").union(pairs.select("b", "a"))
        return symmetric_pairs.union(distinct_masks.select("mask", "mask")).toDF(
            "mask_a", "mask_b"
        )


def collect_sorted_items() -> Column:
    """Aggregate a group's items into the sorted array `items`. Use only on bounded-size groups."""
    return F.sort_array(F.collect_list("item")).alias("items")


def explode_with_later_items(baskets: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `items` into one row per element `a`, with the subsequent elements in `later`.

    If a `leads` column is present, only the first `leads` elements are exploded.
    """
    leading_items = (
        F.slice("items", 1, F.col("leads")) if "leads" in baskets.columns else "items"
    )
    return baskets.select(
        *keep_cols, "items", F.posexplode(leading_items).alias("index", "a")
    ).select(
        *keep_cols,
        "a",
        F.slice("items", F.col("index") + 2, F.size("items")).alias("later"),
    )


def split_large_baskets(
    baskets: DataFrame, max_small_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Split baskets so that no row costs `explode_with_later_items` more than a small basket.

    A large basket is distributed across the cluster as suffixes of its item array, each with only
    a few leading items to explode. `baskets` should be materialized.
    """
    size = F.size("items")
    num_leading = F.ceil(max_small_size * max_small_size / size).cast("int")
    suffixes = (
        baskets.where(size > max_small_size)
        .withColumn("leads", num_leading)
        .withColumn("first", F.explode(F.sequence(F.lit(1), size, "leads")))
        .withColumn("items", F.slice("items", F.col("first"), size))
        .repartition(
            shuffle_partitions(baskets.sparkSession), "first", F.col("items")[0]
        )
    )
    return (
        baskets.where(size <= max_small_size)
        .withColumn("leads", size)
        .union(suffixes.drop("first"))
    )


def generate_item_pairs(baskets: DataFrame, *keep_cols: str) -> DataFrame:
    return explode_with_later_items(baskets, *keep_cols).select(
        *keep_cols, "a", F.explode("later").alias("b")
    )


def _compute_degrees(pairs: DataFrame) -> DataFrame:
    endpoints = pairs.select(F.explode(F.array("a", "b")).alias("item"))
    return endpoints.groupBy("item").agg(F.count("*").alias("neighbours"))


def _rename_for_join_side(masks: DataFrame, side: str) -> DataFrame:
    return masks.toDF(side, f"mask_{side}")


def _with_masks(pairs: DataFrame, masks: DataFrame) -> DataFrame:
    return pairs.join(_rename_for_join_side(masks, "a"), "a", "left").join(
        _rename_for_join_side(masks, "b"), "b", "left"
    )


def _count_shared_bits() -> Column:
    return F.zeroifnull(F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b"))))
