"""Sales reports by location, time and price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.dates import truncate_to_month
from terrace.functions.money import sum_revenue
from terrace.shop import CANCELLED, Shop


def rollup_by_location(orders: DataFrame) -> DataFrame:
    """Roll up orders, buyers and revenue from `Shop.order_totals` by city, state and grand total.

    Each order has one buyer and each buyer has one location, so the metrics are additive once
    aggregated per buyer. The rollup then only expands the city totals across its three levels.
    """
    buyer_totals = orders.groupBy("customer_id", "customer_state", "customer_city").agg(
        F.count("*").alias("num_pedidos"),
        F.lit(1).alias("buyers"),
        F.sum("amount").alias("receita"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("num_pedidos", "buyers", "receita")
    ]
    city_totals = buyer_totals.groupBy("customer_state", "customer_city").agg(
        *sum_exprs
    )
    level = (
        F.when(F.grouping("customer_state") == 1, "total")
        .when(F.grouping("customer_city") == 1, "state")
        .otherwise("city")
    )
    return (
        city_totals.rollup("customer_state", "customer_city")
        .agg(level.alias("level"), *sum_exprs)
        .where("buyers > 0")
        .select(
            "level",
            F.coalesce("customer_state", F.lit("")).alias("state"),
            F.coalesce("customer_city", F.lit("")).alias("city"),
            "num_pedidos",
            "buyers",
            F.col("receita").cast("double"),
        )
    )


def compute_category_trend(sales: DataFrame) -> DataFrame:
    """Compute daily revenue per category with its 7-day moving average, 7-day lag and YTD total.

    Each window partition holds at most one row per calendar day, regardless of sales volume.
    """
    daily_revenue = sales.groupBy("product_category", "order_date").agg(
        sum_revenue().alias("amount")
    )
    daily_revenue = daily_revenue.withColumn("day", F.unix_date("order_date"))
    category_window = Window.partitionBy("product_category").orderBy("day")
    ytd_window = Window.partitionBy("product_category", F.year("order_date")).orderBy(
        "day"
    )

    def sum_over(window) -> Column:
        return F.zeroifnull(F.sum("amount").over(window)).cast("double")

    return daily_revenue.select(
        "product_category",
        "order_date",
        F.col("amount").cast("double").alias("receita"),
        (sum_over(category_window.rangeBetween(-6, 0)) / 7).alias("receita_avg_7d"),
        sum_over(category_window.rangeBetween(-7, -7)).alias("receita_week_before"),
        sum_over(ytd_window).alias("receita_ytd"),
    )


def summarize_cancellations(shop: Shop) -> DataFrame:
    """Compute the order cancellation rate and lost revenue per state and month."""
    is_cancelled = F.col("status") == CANCELLED
    cancelled_amounts = (
        shop.order_items.groupBy("order_id")
        .agg(sum_revenue().alias("amount"))
        .join(shop.orders.where(is_cancelled), "order_id")
    )
    # Union the amounts with the orders so that only cancelled orders need a join to their lines.
    facts = shop.orders.unionByName(
        cancelled_amounts.drop("status"), allowMissingColumns=True
    )
    customer_totals = facts.groupBy(
        "customer_id", truncate_to_month("order_date").alias("order_month")
    ).agg(
        F.count("status").alias("orders"),
        F.count_if(is_cancelled).alias("cancelled"),
        F.sum("amount").alias("amount"),
    )
    return (
        customer_totals.join(shop.customers, "customer_id")
        .groupBy("state", "order_month")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("cancelled").alias("cancelled"),
            (F.sum("cancelled") / F.sum("orders")).alias("cancel_rate"),
            F.zeroifnull(F.sum("amount")).cast("double").alias("lost_revenue"),
        )
    )


def summarize_discounts(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compare charged prices with current list prices per category and month."""
    unit_price = F.col("unit_price")
    list_price = F.col("price")
    month = truncate_to_month("order_date").alias("order_month")
    return (
        sales.join(products, "product_id")
        .groupBy(F.col("category").alias("product_category"), month)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(unit_price < list_price).alias("below_list"),
            F.count_if(unit_price > list_price).alias("above_list"),
            sum_revenue(price=list_price).cast("double").alias("list_value"),
            (sum_revenue(price=list_price) - sum_revenue(price=unit_price))
            .cast("double")
            .alias("discount"),
        )
        .withColumn("discount_rate", F.try_divide("discount", "list_value"))
    )
