"""Entry points that run each report against a directory of input tables.

Sales are joined at query time, so each report reads only the columns and tables it needs.
`terrace.gold` publishes the same reports from a built lake.
"""

from pyspark.sql import DataFrame, SparkSession

from terrace.analytics import customers, products, sales, sketches, stock
from terrace.shop import Shop
from terrace.sources.extracts import read_input


def sales_by_place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, buyer count and revenue per city, per state and overall."""
    return sales.rollup_by_location(Shop.from_extracts(spark, data_dir).order_totals())


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with its 7-day moving average, 7-day lag and YTD total."""
    return sales.compute_category_trend(Shop.from_extracts(spark, data_dir).sales())


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order cancellation rate and lost revenue per state and month."""
    return sales.summarize_cancellations(Shop.from_extracts(spark, data_dir))


def discounts_against_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charged prices with list prices per category and month."""
    shop = Shop.from_extracts(spark, data_dir)
    return sales.summarize_discounts(shop.completed_lines(), shop.products)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    shop = Shop.from_extracts(spark, data_dir)
    return customers.compute_rfm_scores(shop.order_totals(), shop.latest_order_date())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyer counts and retention for each sign-up cohort."""
    shop = Shop.from_extracts(spark, data_dir)
    return customers.compute_cohort_retention(shop.order_totals(), shop.customers)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each category and month."""
    shop = Shop.from_extracts(spark, data_dir)
    return products.get_top_products_per_category(shop.completed_lines(), shop.products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class based on cumulative revenue share."""
    shop = Shop.from_extracts(spark, data_dir)
    return products.assign_abc_classes(shop.completed_lines(), shop.products)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs found in at least three orders, with confidence and lift."""
    return products.find_frequent_pairs(Shop.from_extracts(spark, data_dir).sales())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of products ordered together, with no maximum itemset size."""
    return products.find_frequent_itemsets(Shop.from_extracts(spark, data_dir).sales())


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of each product in the co-purchase graph."""
    return products.compute_centrality(Shop.from_extracts(spark, data_dir).sales())


def stock_month_end_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end stock units and value per category, forward-filling the latest counts."""
    feed = read_input(spark, data_dir, "stock_feed")
    return stock.compute_month_end_value(
        feed, read_input(spark, data_dir, "shop_products")
    )


def sales_while_out_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products sold on days when their last known counts showed a stockout."""
    shop = Shop.from_extracts(spark, data_dir)
    feed = read_input(spark, data_dir, "stock_feed")
    return stock.find_stockout_sales(feed, shop.products, shop.completed_lines())


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category, by month and over all time."""
    return sketches.estimate_distinct_buyers(
        Shop.from_extracts(spark, data_dir).sales()
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per month."""
    return sketches.estimate_order_value_quantiles(
        Shop.from_extracts(spark, data_dir).order_totals()
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a large share of all order lines, with estimated line counts."""
    shop = Shop.from_extracts(spark, data_dir)
    return sketches.estimate_best_sellers(shop.sales(), shop.products)
