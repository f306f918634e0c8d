"""Product revenue rankings and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.dates import truncate_to_month
from terrace.functions.money import MONEY, sum_revenue
from terrace.operators.baskets import Baskets
from terrace.operators.itemsets import frequent_itemsets
from terrace.operators.ordering import with_running_totals
from terrace.operators.pagerank import basket_pagerank
from terrace.scratch import materialize
from terrace.session import run_concurrently

# A product qualifies for a class if higher-ranked products total under this percentage of revenue.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def get_top_products_per_category(
    sales: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` products by revenue for each category and month.

    Spark also applies the rank limit before the shuffle, so each task shuffles only its top rows.
    """
    month = truncate_to_month("order_date").alias("order_month")
    monthly_totals = sales.groupBy(month, "product_id").agg(
        F.sum("quantity").alias("unidades_vendidas"), sum_revenue().alias("receita")
    )
    rank_window = Window.partitionBy("category", "order_month")
    rank_window = rank_window.orderBy(F.desc("receita"), "product_id")
    return (
        monthly_totals.join(products, "product_id")
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .select(
            F.col("category").alias("product_category"),
            "order_month",
            "position",
            "product_id",
            F.col("name").alias("product_name"),
            "unidades_vendidas",
            F.col("receita").cast("double"),
        )
    )


def assign_abc_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue, or N if revenue is not positive."""
    sales_totals = sales.groupBy("product_id").agg(sum_revenue().alias("receita"))
    product_revenue = products.select("product_id").join(
        sales_totals, "product_id", "left"
    )
    product_revenue = materialize(
        product_revenue.withColumn("receita", F.zeroifnull("receita"))
    )
    positive_revenue = product_revenue.where("receita > 0")
    total_revenue = positive_revenue.agg(F.sum("receita").cast(MONEY)).scalar()
    ranked = with_running_totals(
        positive_revenue,
        [F.desc("receita"), "product_id"],
        {"position": F.lit(1), "through": F.col("receita")},
    ).withColumn("total", total_revenue)
    preceding_revenue = (F.col("through") - F.col("receita")).cast(MONEY)
    class_exprs = [
        F.when(preceding_revenue * 100 < F.col("total") * pct, name)
        for name, pct in ABC_THRESHOLDS.items()
    ]
    classified = ranked.select(
        "product_id",
        "receita",
        "position",
        (F.col("through").cast("double") / F.col("total")).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    ).unionByName(product_revenue.where("receita <= 0"), allowMissingColumns=True)
    return classified.withColumn("receita", F.col("receita").cast("double")).fillna(
        {"abc_class": "N"}
    )


def find_frequent_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs found in at least `min_orders` orders, with confidence and lift."""
    basket_items = _get_basket_items(sales)
    item_counts = materialize(
        basket_items.groupBy("item").count().where(F.col("count") >= min_orders)
    )
    total_orders = basket_items.agg(F.count_distinct("basket")).scalar()
    confidence = F.col("together") / F.col("orders_a")
    # Use left joins so Spark never broadcasts the pairs, whose size it underestimates.
    return (
        Baskets.of(basket_items.join(item_counts, "item", "left_semi"))
        .pair_counts(min_orders)
        .join(item_counts.toDF("a", "orders_a"), "a", "left")
        .join(item_counts.toDF("b", "orders_b"), "b", "left")
        .select(
            F.col("a").alias("product_a"),
            F.col("b").alias("product_b"),
            "together",
            "orders_a",
            "orders_b",
            confidence.alias("confidence"),
            (confidence * total_orders / F.col("orders_b")).alias("lift"),
        )
    )


def find_frequent_itemsets(
    sales: DataFrame, min_orders: int = 10, support_divisor: int = 10_000
) -> DataFrame:
    """Return itemsets in at least `min_orders` orders and with support >= 1 / `support_divisor`."""
    basket_items = _get_basket_items(sales)
    (total_orders,) = basket_items.agg(F.count_distinct("basket")).first()
    return frequent_itemsets(
        basket_items, max(min_orders, -(-total_orders // support_divisor))
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("products"),
        F.size("items").alias("set_size"),
        F.col("together").alias("order_count"),
        (F.col("together") / total_orders).alias("support"),
    )


def compute_centrality(
    sales: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each product in the co-purchase graph."""
    basket_items = _get_basket_items(sales)

    def count_neighbours() -> DataFrame:
        return materialize(Baskets.of(basket_items).neighbour_counts())

    neighbour_counts, scores = run_concurrently(
        sales.sparkSession,
        count_neighbours,
        lambda: basket_pagerank(basket_items, iterations, damping),
    )
    return neighbour_counts.join(scores, "item").withColumnRenamed("item", "product_id")


def _get_basket_items(sales: DataFrame) -> DataFrame:
    return materialize(
        sales.select("order_id", "product_id").toDF("basket", "item").distinct()
    )
