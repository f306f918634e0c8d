"""Inventory reports: days of cover, month-end valuation and sales during stockouts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.dates import truncate_to_day, truncate_to_month
from terrace.operators.extremes import last_per_key
from terrace.operators.skew import prepare_skew_join
from terrace.plans.stock_feed import (
    PRECEDENCE,
    SHELF,
    complete_counts,
    value_by_category,
)


def compute_days_of_cover(
    stock: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    as_of_date: date,
    lookback_days: int = 45,
) -> DataFrame:
    """Compute how many days each product's stock lasts at its sales rate over `lookback_days`."""
    on_hand = stock.dropna().groupBy(F.col("produto").alias("name"))
    on_hand = on_hand.agg(F.sum("estoque_atual").alias("units_in_stock"))
    recent_sales = sales.where(
        F.col("order_date") > as_of_date - timedelta(days=lookback_days)
    )
    units_sold = recent_sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold")
    )
    days_of_cover = (
        F.col("units_in_stock").cast("double") * lookback_days / F.col("units_sold")
    )
    return (
        products.join(prepare_skew_join(on_hand, "name"), "name")
        .join(units_sold, "product_id", "left")
        .select(
            "product_id",
            "units_in_stock",
            F.zeroifnull("units_sold").alias("units_sold"),
            F.when(F.col("units_sold") > 0, days_of_cover).alias("days_of_cover"),
        )
    )


def compute_month_end_value(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Compute month-end units and value per category for each month with a stock count.

    Uses a running total of monthly deltas per category, which avoids forward-filling the latest
    count for each depot and product into every later month.
    """
    deltas = value_by_category(
        _compute_stock_deltas(feed, truncate_to_month("counted_at")), products, "period"
    )
    months = (
        complete_counts(feed)
        .agg(F.collect_set(truncate_to_month("counted_at")))
        .scalar()
    )
    category_window = Window.partitionBy("categoria").orderBy("period")
    stock_levels = deltas.select(
        "categoria",
        F.col("period").alias("since"),
        F.lead("period").over(category_window).alias("until"),
        F.sum("unidades_em_estoque").over(category_window).alias("unidades_em_estoque"),
        F.sum("valor_total").over(category_window).cast("double").alias("valor_total"),
    )
    return (
        stock_levels.withColumn("months", months)
        .withColumn(
            "stock_month", F.explode(F.filter("months", _is_in_validity_interval))
        )
        .select("stock_month", "categoria", "unidades_em_estoque", "valor_total")
    )


def find_stockout_sales(
    feed: DataFrame, products: DataFrame, sales: DataFrame
) -> DataFrame:
    """Aggregate each product's sales on days when its known opening stock was zero or negative."""
    # A day's counts set the opening stock of the next day.
    deltas = _compute_stock_deltas(feed, F.date_add(truncate_to_day("counted_at"), 1))
    deltas = deltas.groupBy("produto", "period").agg(
        F.sum("estoque_atual").alias("change")
    )
    product_window = Window.partitionBy("produto").orderBy("period")
    transitions = (
        deltas.withColumn("out", F.sum("change").over(product_window) <= 0)
        .withColumn("was_out", F.lag("out", default=False).over(product_window))
        .where("out != was_out")
    )
    stockout_intervals = (
        prepare_skew_join(
            transitions.withColumn("until", F.lead("period").over(product_window)),
            "produto",
        )
        .where("out")
        .join(products, F.col("produto") == F.col("name"))
        .select("product_id", F.col("period").alias("since"), "until")
    )
    daily_sales = sales.groupBy("product_id", "order_date")
    daily_sales = daily_sales.agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units")
    )
    return (
        daily_sales.join(stockout_intervals, "product_id")
        .where(_is_in_validity_interval(F.col("order_date")))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sale_days"),
            F.sum("lines").alias("line_count"),
            F.sum("units").alias("units"),
        )
    )


def _compute_stock_deltas(feed: DataFrame, period: Column) -> DataFrame:
    """Compute the change in closing stock per depot and product since its previous counted period.

    The feed is first deduplicated to one row per depot, product and period, so the number of
    periods bounds the size of each window partition.
    """
    counts = complete_counts(feed).withColumn("period", period)
    closing_counts = last_per_key(counts, [*SHELF, "period"], PRECEDENCE)
    previous_count = F.lag("estoque_atual", default=0).over(
        Window.partitionBy(*SHELF).orderBy("period")
    )
    delta = F.col("estoque_atual") - previous_count
    return closing_counts.select("produto", "period", delta.alias("estoque_atual"))


def _is_in_validity_interval(day: Column) -> Column:
    return (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until")))
