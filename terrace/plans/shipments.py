"""Shipment pipeline: build a gold carrier performance table from a carrier system's export."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.dates import truncate_to_day, truncate_to_month
from terrace.functions.money import to_money_decimal
from terrace.functions.types import column_named, with_inferred_types
from terrace.plans.medallion import extract
from terrace.session import run_concurrently
from terrace.shop import COMPLETED
from terrace.sources.extracts import Source
from terrace.sources.lake import Lake
from terrace.sources.landing import Landing


def run_shipment_pipeline(lake: Lake, source: Source, file_name: str) -> DataFrame:
    """Ingest the export from the landing zone and process it through bronze, silver and gold."""
    export_df = Landing(lake).read(file_name)
    tasks = [partial(lake.publish, export_df, "bronze", "shipments")]
    if lake.find("bronze", "orders") is None:
        tasks.append(partial(extract, lake, source, "orders"))
    run_concurrently(lake.spark, *tasks)
    shipments = (
        lake.table("bronze", "shipments")
        .distinct()
        .union(_find_false_duplicates(export_df))
    )
    order_shipments = shipped_orders(shipments, lake.table("bronze", "orders"))
    performance = carrier_performance(
        lake.store(order_shipments, "silver", "shipments")
    )
    return lake.publish(performance, "gold", "carrier_performance")


def shipped_orders(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Join shipments with a non-null carrier to completed orders, adding the order date."""
    completed_orders = orders.where(F.col("status") == COMPLETED).select(
        "order_id", "order_date"
    )
    valid_shipments = shipments.where(F.col("carrier").isNotNull()).drop(
        "destination", "tags", "note"
    )
    return valid_shipments.join(completed_orders, "order_id")


def carrier_performance(shipments: DataFrame) -> DataFrame:
    return shipments.groupBy(
        "carrier", truncate_to_month("order_date").alias("order_month")
    ).agg(
        F.count("*").alias("shipments"),
        F.count("delivered_at").alias("delivered"),
        F.count_if(truncate_to_day("delivered_at") > F.col("due_date")).alias("late"),
        F.sum(to_money_decimal("freight")).alias("freight"),
    )


def _find_false_duplicates(export_df: DataFrame) -> DataFrame:
    """Return shipments that look like duplicates in bronze only because NaN is stored as null."""
    float_cols = [
        column_named(name)
        for name, dtype in export_df.dtypes
        if dtype in ("float", "double")
    ]
    has_null_or_nan = reduce(
        or_, (col.isNull() | F.isnan(col) for col in float_cols), F.lit(False)
    )
    coerced_df = with_inferred_types(export_df.where(has_null_or_nan).distinct())
    return coerced_df.exceptAll(coerced_df.distinct())
