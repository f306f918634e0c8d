"""Medallion pipeline: source tables to bronze, bronze to `silver.sales`, and silver to gold.

Each step fully overwrites its table and reads only the previous step's published output, so the
job is safe to rerun at any time, including after a failure.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.dates import truncate_to_month
from terrace.functions.money import MONEY, sum_revenue
from terrace.session import map_concurrently, run_concurrently
from terrace.shop import BRONZE_SCHEMAS, Shop, read_typed
from terrace.sources.extracts import Source
from terrace.sources.lake import Lake

logger = logging.getLogger(__name__)

# Optional partition column for tables that are merge targets.
MONTH_COLUMN = "order_month"
# Layer that tracks the changes merged into each bronze table since its last extract.
CHANGES_LAYER = "changes"


def build_medallion(lake: Lake, source: Source, by_month: bool = False) -> None:
    """Build all seven tables. `by_month` partitions orders and sales to make later merges cheap."""
    extract_all(lake, source, by_month)
    publish_sales(lake, by_month)
    run_concurrently(
        lake.spark,
        partial(publish_sales_by_day, lake),
        partial(publish_sales_by_category, lake),
    )


def extract_all(lake: Lake, source: Source, by_month: bool = False) -> None:
    map_concurrently(
        lake.spark, partial(extract, lake, source, by_month=by_month), BRONZE_SCHEMAS
    )


def extract(
    lake: Lake, source: Source, table: str, by_month: bool = False
) -> DataFrame:
    """Copy a source table to bronze, casting its columns to the declared types."""
    published = _write_table(lake, read_typed(source, table), "bronze", table, by_month)
    lake.drop_table(CHANGES_LAYER, table)
    logger.info("bronze.%s holds %d rows", table, published.count())
    return published


def publish_sales(lake: Lake, by_month: bool = False) -> DataFrame:
    """Build `silver.sales` from bronze, optionally partitioned by month.

    Repartitioning the output by month would cost as much as all the joins combined, so each join
    task writes its own file per month. Use `compact_table` to compact them.
    """
    sales = Shop.from_bronze(lake).sales()
    if by_month:
        return lake.store(
            with_month(sales), "silver", "sales", partition_by=MONTH_COLUMN
        )
    return lake.store(sales, "silver", "sales")


def publish_sales_by_day(lake: Lake) -> DataFrame:
    """Publish `gold.sales_by_day`. Rows are sorted on read because files do not preserve order."""
    daily_sales = sales_by_day(lake.require("silver", "sales"))
    return lake.publish(daily_sales, "gold", "sales_by_day").orderBy("order_date")


def publish_sales_by_category(lake: Lake) -> DataFrame:
    totals = sales_by_category(lake.require("silver", "sales"))
    published = lake.publish(totals, "gold", "sales_by_category")
    return published.orderBy(F.desc("receita"), "product_category")


def sales_by_day(sales: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Aggregate order count and exact revenue per day.

    Spark first groups by day and order, so high-volume days do not cause skew.
    """
    return sales.groupBy("order_date", *extra_group_columns).agg(
        F.count_distinct("order_id").alias("num_pedidos"),
        sum_revenue().alias("receita"),
    )


def sales_by_category(sales: DataFrame) -> DataFrame:
    """Aggregate units sold and exact revenue per product category."""
    return sales.groupBy("product_category").agg(
        F.sum("quantity").alias("unidades_vendidas"), sum_revenue().alias("receita")
    )


def control_totals(lake: Lake) -> DataFrame:
    """Return each table's row count and total amount. Silver and both gold amounts must match."""
    stored_revenue = F.sum(F.col("receita").cast(MONEY))
    amounts = {
        ("bronze", "customers"): F.lit(None),
        ("bronze", "products"): F.lit(None),
        ("bronze", "orders"): F.lit(None),
        ("bronze", "order_items"): F.zeroifnull(sum_revenue()),
        ("silver", "sales"): F.zeroifnull(sum_revenue()),
        ("gold", "sales_by_day"): F.zeroifnull(stored_revenue),
        ("gold", "sales_by_category"): F.zeroifnull(stored_revenue),
    }
    totals = [
        lake.require(layer, table).select(
            F.lit(layer).alias("layer"),
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            amount.cast("double").alias("amount"),
        )
        for (layer, table), amount in amounts.items()
    ]
    return reduce(DataFrame.union, totals)


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH_COLUMN, truncate_to_month("order_date"))


def partition_by_month(df: DataFrame) -> DataFrame:
    """Add the month column and rebalance on it for well-sized files, splitting skewed months."""
    return with_month(df).hint("rebalance", MONTH_COLUMN)


def _write_table(
    lake: Lake, df: DataFrame, layer: str, table: str, by_month: bool
) -> DataFrame:
    if by_month and "order_date" in df.columns:
        return lake.store(
            partition_by_month(df), layer, table, partition_by=MONTH_COLUMN
        )
    return lake.store(df, layer, table)
