"""Approximations of expensive aggregates, using fixed-size mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.dates import truncate_to_month

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_buyers(sales: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month, merging the sketches for period `all`."""
    sketch = F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS)
    monthly_sketches = sales.groupBy(
        "product_category", truncate_to_month("order_date").alias("month")
    )
    monthly_sketches = monthly_sketches.agg(
        F.count("*").alias("lines"), sketch.alias("sketch")
    )
    month_label = F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(month_label, F.lit("all")))
        )
        .groupBy("product_category", "period")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of `Shop.order_totals`, without interpolation."""
    order_value = F.col("amount").cast("double")
    quantiles = F.percentile_approx(
        order_value, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return orders.groupBy(truncate_to_month("order_date").alias("order_month")).agg(
        F.count("*").alias("num_pedidos"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_best_sellers(
    sales: DataFrame, products: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return all products with at least `min_share` of order lines, and none below half of that.

    A frequent-items sketch with 20 / `min_share` counters has an error below `min_share` / 4, so
    a cutoff of 0.75 * `min_share` meets both guarantees. Per-product counts are never shuffled.
    """
    k = int(2 / min_share)
    max_items_tracked = int(20 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        sales.agg(F.count("*").alias("all_lines"), top_k.alias("leaders"))
        .select("all_lines", F.inline("leaders").alias("product_id", "line_count"))
        .where(F.col("line_count") >= 0.75 * min_share * F.col("all_lines"))
        .join(products.select("product_id", "name"), "product_id")
        .select("product_id", F.col("name").alias("product_name"), "line_count")
    )
