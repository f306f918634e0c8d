"""Recommend products based on similar customers' purchases (collaborative filtering).

Each customer is represented by a few anchor products that they buy often and others buy rarely.
Customers who share an anchor form a peer group, whose other purchases become the candidates for
its members. There are no customer-customer or product-product comparisons, so the cost scales
linearly with sales.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.operators.ordering import OrderedGroups, with_running_totals
from terrace.operators.skew import prepare_skew_join
from terrace.scratch import materialize
from terrace.session import run_concurrently

# Every customer joins to the top of the popularity ranking, so this many rows are broadcast.
RANKING_HEAD = 4096
# Prior weight, in members, for smoothing a peer group's product affinity toward global popularity.
PRIOR_MEMBERS = 3


def recommend(
    sales: DataFrame, top_n: int = 5, anchors_per_customer: int = 3
) -> DataFrame:
    """Return each buyer's `top_n` products among those that only other customers have bought."""
    purchases = sales.groupBy("customer_id", "product_id")
    purchases = materialize(purchases.agg(F.count("*").alias("lines")))
    # Any ranking read to this depth includes `top_n` products the customer hasn't bought.
    depths = purchases.groupBy("customer_id").agg((F.count("*") + top_n).alias("depth"))
    buyers = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    depths, popularity = run_concurrently(
        sales.sparkSession,
        lambda: materialize(depths),
        lambda: with_running_totals(
            buyers, [F.desc("buyers"), "product_id"], {"rank": F.lit(1)}
        ),
    )
    reach = F.col("buyers") / (depths.count() + 1)
    popularity = materialize(
        popularity.select("product_id", "rank", reach.alias("reach"))
    )
    anchors = _select_anchor_products(purchases, popularity, anchors_per_customer)
    anchors = materialize(anchors.join(depths, "customer_id"))

    # The score is global popularity plus the weighted lift from the customer's peer groups.
    popular_candidates = _get_popular_candidates(depths, popularity).withColumn(
        "lift", F.lit(0.0)
    )
    peer_candidates = (
        _explode_ranks(anchors)
        .join(
            _rank_peer_group_products(anchors, purchases, popularity),
            ["anchor", "rank"],
        )
        .withColumn("lift", F.col("weight") * (F.col("liking") - F.col("reach")))
    )
    candidate_cols = ["customer_id", "product_id", "reach", "lift"]
    scored = (
        popular_candidates.select(candidate_cols)
        .union(peer_candidates.select(candidate_cols))
        .groupBy("customer_id", "product_id")
        .agg((F.max("reach") + F.sum("lift")).cast("float").alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    return _top_n_per_customer(scored, F.col("score"), top_n).select(
        "customer_id", "position", "product_id"
    )


def _get_popular_candidates(depths: DataFrame, popularity: DataFrame) -> DataFrame:
    """Join each customer to the top `depth` products. Only ranks past the head need a shuffle."""
    ranks = _explode_ranks(depths)
    in_head = F.col("rank") <= RANKING_HEAD
    head = ranks.where(in_head).join(F.broadcast(popularity.where(in_head)), "rank")
    deep_ranks = _explode_ranks(depths.where(F.col("depth") > RANKING_HEAD))
    return head.union(deep_ranks.where(~in_head).join(popularity, "rank"))


def _select_anchor_products(
    purchases: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Select each customer's top products by TF-IDF, with weights normalized to sum to 1."""
    scored = purchases.join(popularity, "product_id")
    scored = scored.withColumn("tf_idf", -F.col("lines") * F.log("reach"))
    weight = F.col("tf_idf") / F.sum("tf_idf").over(Window.partitionBy("customer_id"))
    return _top_n_per_customer(scored, F.col("tf_idf"), top_n).select(
        "customer_id", F.col("product_id").alias("anchor"), weight.alias("weight")
    )


def _rank_peer_group_products(
    anchors: DataFrame, purchases: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank each peer group's products by affinity, dropping single-buyer products as noise."""
    group_sizes = anchors.groupBy("anchor").agg(F.count("*").alias("members"))
    affinity = (F.col("count") - 1 + PRIOR_MEMBERS * F.col("reach")) / (
        F.col("members") - 1 + PRIOR_MEMBERS
    )
    affinities = materialize(
        anchors.join(purchases, "customer_id")
        .groupBy("anchor", "product_id")
        .count()
        .where("count > 1")
        .join(prepare_skew_join(group_sizes, "anchor"), "anchor")
        .join(popularity, "product_id")
        .select(
            "anchor",
            "product_id",
            "reach",
            affinity.alias("liking"),
            (-affinity).alias("order"),
        )
    )
    peer_groups = OrderedGroups.of(affinities, ["anchor"], ["order", "product_id"])
    return peer_groups.annotate(position="rank").rows()


def _explode_ranks(customers: DataFrame) -> DataFrame:
    """Explode to one row per `rank` from 1 to `depth`, in chunks to keep the arrays small."""
    step = 1024
    starts = customers.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "depth", F.lit(step)))
    )
    ranks = F.sequence("start", F.least(F.col("start") + step - 1, "depth"))
    # Hint a sort-merge join: size estimates ignore the explode and could trigger a broadcast.
    return (
        starts.withColumn("rank", F.explode(ranks)).drop("start", "depth").hint("merge")
    )


def _top_n_per_customer(df: DataFrame, score: Column, top_n: int) -> DataFrame:
    window = Window.partitionBy("customer_id").orderBy(score.desc(), "product_id")
    ranked = df.withColumn("position", F.row_number().over(window))
    return ranked.where(F.col("position") <= top_n)
