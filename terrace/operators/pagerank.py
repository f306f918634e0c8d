"""Weighted PageRank over the item co-occurrence graph defined by shared baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.operators.baskets import collect_sorted_items
from terrace.operators.skew import prepare_skew_join
from terrace.scratch import materialize

# Iterations planned as one query reuse one shuffle of the edges; the lineage is then truncated.
ITERATIONS_PER_QUERY = 10
# Up to this size, linking a basket's items directly costs about as much as a hub, or less.
MAX_DIRECT_BASKET_SIZE = 6

_HUB_KEYS = ["hub", "is_own"]


def basket_pagerank(basket_items: DataFrame, steps: int, damping: float) -> DataFrame:
    """Return `item` and `score` for each co-occurring item, given distinct (`basket`, `item`) rows.

    The edge weight between two items is the number of baskets they share. Each item receives rank
    through its own hub node, to which its neighbours in small baskets contribute. A larger basket
    generates no pairs: it is a shared hub that its items send to and receive from, and each item's
    self-contribution is subtracted at its own hub. An iteration is therefore linear in the number
    of input rows and shuffles only per-hub sums.
    """
    out_edges = materialize(_build_hub_edges(basket_items))
    items = materialize(out_edges.groupBy("item").agg(F.sum("reach").alias("weight")))
    item_hubs = items.select(
        "*", F.col("item").alias("hub"), F.lit(True).alias("is_own")
    )
    basket_hubs = out_edges.where(~F.col("is_own")).select("item", *_HUB_KEYS)
    in_edges = materialize(item_hubs.unionByName(basket_hubs, allowMissingColumns=True))

    uniform_score = 1 / max(items.count(), 1)
    score = (1 - damping) * uniform_score + damping * F.sum("total")
    scores = items.withColumn("score", F.lit(uniform_score))
    for step in range(1, steps + 1):
        contributions = scores.select(
            "item", (F.col("score") / F.col("weight")).alias("share")
        )
        # Hash join on the single contribution per item to avoid sorting the edges every iteration.
        sent = out_edges.join(
            prepare_skew_join(contributions, "item").hint("shuffle_hash"), "item"
        )
        totals = sent.groupBy(*_HUB_KEYS).agg(
            F.sum(F.col("times") * F.col("share")).alias("total")
        )
        received = in_edges.join(prepare_skew_join(totals, "hub"), _HUB_KEYS)
        scores = received.groupBy("item").agg(
            F.max("weight").alias("weight"), score.alias("score")
        )
        if step % ITERATIONS_PER_QUERY == 0:
            scores = materialize(scores)
    return scores.drop("weight")


def _build_hub_edges(basket_items: DataFrame) -> DataFrame:
    """Build the weighted edges from items to hubs.

    `times` multiplies the item's contribution to the hub, and `reach` counts the contributions
    that items receive through the edge.
    """
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(sizes.where(F.col("size") > MAX_DIRECT_BASKET_SIZE))
    small_baskets = (
        basket_items.join(large_baskets, "basket", "left_anti")
        .groupBy("basket")
        .agg(collect_sorted_items())
    )
    large_basket_items = materialize(basket_items.join(large_baskets, "basket"))
    direct_edges = (
        small_baskets.select("items", F.explode("items").alias("item"))
        .select("item", F.explode("items").alias("hub"), F.lit(1).alias("times"))
        .where(F.col("item") != F.col("hub"))
    )
    item_hub_edges = direct_edges.union(
        large_basket_items.select("item", "item", F.lit(-1))
    )
    return (
        item_hub_edges.groupBy("item", "hub")
        .agg(F.sum("times").alias("times"))
        .select("item", "hub", F.lit(True), "times", "times")
        .union(
            large_basket_items.select("item", "basket", F.lit(False), F.lit(1), "size")
        )
        .toDF("item", *_HUB_KEYS, "times", "reach")
    )
