"""Reconcile orders and line items between bronze and silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.dates import truncate_to_month
from terrace.functions.money import sum_revenue
from terrace.functions.text import normalize_text
from terrace.scratch import materialize
from terrace.shop import COMPLETED, Shop
from terrace.sources.lake import Lake


def reconcile(lake: Lake) -> DataFrame:
    """Return order counts by status, with line counts and amounts in bronze and silver."""
    order_totals = lake.require("bronze", "order_items").groupBy("order_id")
    order_totals = order_totals.agg(
        F.count("*").alias("lines"), sum_revenue().alias("amount")
    )
    bronze_totals = (
        lake.require("bronze", "orders")
        .join(order_totals, "order_id", "left")
        .groupBy("status")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("lines").isNull()).alias("empty_orders"),
            F.sum("lines").alias("bronze_lines"),
            F.sum("amount").cast("double").alias("bronze_amount"),
        )
    )
    silver_totals = (
        lake.require("silver", "sales")
        .groupBy("status")
        .agg(
            F.count("*").alias("silver_lines"),
            sum_revenue().cast("double").alias("silver_amount"),
        )
    )
    return bronze_totals.join(silver_totals, "status", "left").fillna(0)


def summarize_misspelled_statuses(shop: Shop) -> DataFrame:
    """Summarize monthly orders and revenue excluded from silver by a misspelled status.

    A status is misspelled if it differs from `COMPLETED` only in case, accents or whitespace.
    """
    excluded_orders = shop.orders.where(F.col("status") != COMPLETED)
    # Materialize so that normalization runs once per distinct status, not once per order.
    statuses = materialize(excluded_orders.select("status").distinct())
    orders = excluded_orders.join(
        statuses.where(normalize_text("status") == COMPLETED), "status", "left_semi"
    )
    order_totals = shop.order_items.join(orders, "order_id", "left_semi").groupBy(
        "order_id"
    )
    order_totals = order_totals.agg(
        F.count("*").alias("lines"), sum_revenue().alias("amount")
    )
    return (
        orders.join(order_totals, "order_id", "left")
        .groupBy("status", truncate_to_month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.zeroifnull(F.sum("lines")).alias("line_count"),
            F.zeroifnull(F.sum("amount")).cast("double").alias("amount"),
        )
    )
