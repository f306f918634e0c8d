"""Entry points that train and apply each model on a directory of input tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.analytics.customers import build_customer_profiles
from terrace.learning import (
    cancellations,
    categories,
    forecast,
    recommendations,
    segments,
)
from terrace.quality.stock_names import find_unmatched_names
from terrace.shop import Shop
from terrace.sources.extracts import read_input


def forecast_category_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily orders per category for the last four weeks."""
    shop = Shop.from_extracts(spark, data_dir)
    return forecast.forecast_orders(shop.sales(), shop.latest_order_date())


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cancellation risk for the settled orders of the last 90 days."""
    shop = Shop.from_extracts(spark, data_dir)
    return cancellations.score_orders(shop, shop.latest_order_date())


def product_recommendations(
    spark: SparkSession, data_dir: str, held_out: int = 90
) -> DataFrame:
    """Recommend five new products per buyer, holding out the last `held_out` days for testing."""
    shop = Shop.from_extracts(spark, data_dir)
    cutoff_date = shop.latest_order_date() - timedelta(days=held_out)
    return recommendations.recommend(
        shop.sales().where(F.col("order_date") <= cutoff_date)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of six segments by recency, frequency and monetary value."""
    shop = Shop.from_extracts(spark, data_dir)
    return segments.segment_buyers(
        build_customer_profiles(shop.order_totals(), shop.latest_order_date())
    )
