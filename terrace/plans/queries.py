"""Entry points that run each lake job end to end on a directory of input tables.

Each function takes a Spark session and the input directory, runs in its own scratch lake, and
returns the job's published output.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.plans import (
    capture,
    inserts,
    medallion,
    refresh,
    shipments,
)
from terrace.scratch import materialize
from terrace.session import map_concurrently, run_concurrently
from terrace.shop import Shop
from terrace.sources.extracts import Extracts, WritableCopy, read_input
from terrace.sources.lake import USING_PARQUET, Lake

SHIPMENT_COLUMNS = (
    "shipment_id BIGINT, carrier VARCHAR, parcels INTEGER, freight DOUBLE, insured BOOLEAN, "
    "ship_date DATE, due_date DATE, delivered_at TIMESTAMP"
)

REVENUE_BY_NAME_SCRIPT = (
    "CREATE SCHEMA IF NOT EXISTS ${gold} LOCATION '${root}/gold'",
    "DROP TABLE IF EXISTS ${gold}.receita_por_cliente",
    """
    CREATE TABLE ${gold}.receita_por_cliente USING parquet AS
    SELECT customer_name, CAST(SUM(quantity * CAST(unit_price AS DECIMAL(10, 2))) AS DOUBLE) receita
    FROM ${silver}.sales
    GROUP BY customer_name
    """,
)

# Rebuilds silver and gold, also counting spelling variants of the completed status as sales.
LENIENT_SALES_SCRIPT = (
    "-- The main job made this table.\nDROP TABLE IF EXISTS ${silver}.sales",
    f"CREATE TABLE ${{silver}}.sales {USING_PARQUET} AS" """
    SELECT order_id, order_date, status, customer_id, c.name AS customer_name,
           city AS customer_city, state AS customer_state, product_id, p.name AS product_name,
           category AS product_category, quantity, unit_price,
           CAST(quantity * CAST(unit_price AS DECIMAL(10, 2)) AS DOUBLE) AS item_total
    FROM (${bronze}.order_items JOIN ${bronze}.products p USING (product_id))
    JOIN (${bronze}.orders JOIN ${bronze}.customers c USING (customer_id)) USING (order_id)
    WHERE status IN ('concluido', 'Concluido', 'concluído', 'concluido ')
    """,
    "DROP TABLE IF EXISTS ${gold}.sales_by_day",
    f"CREATE TABLE ${{gold}}.sales_by_day {USING_PARQUET} AS" """
    SELECT order_date, COUNT(DISTINCT order_id) AS num_pedidos,
           CAST(SUM(quantity * CAST(unit_price AS DECIMAL(10, 2))) AS DOUBLE) AS receita
    FROM ${silver}.sales
    GROUP BY order_date
    """,
    "DROP TABLE IF EXISTS ${gold}.sales_by_category",
    f"CREATE TABLE ${{gold}}.sales_by_category {USING_PARQUET} AS" """
    SELECT product_category, SUM(quantity) AS unidades_vendidas,
           CAST(SUM(quantity * CAST(unit_price AS DECIMAL(10, 2))) AS DOUBLE) AS receita
    FROM ${silver}.sales
    GROUP BY product_category
    """,
)

# Products listed, distinct products sold and revenue per product sold, by category.
PRODUCT_RANGE_QUERY = """
    WITH listed AS (
        SELECT category AS product_category, COUNT(*) AS products_listed
        FROM ${bronze}.products
        GROUP BY category
    ), selling AS (
        SELECT product_category, COUNT(DISTINCT product_id) AS products_sold
        FROM ${silver}.sales
        GROUP BY product_category
    )
    SELECT product_category, products_listed, products_sold, receita,
           receita / products_sold AS receita_per_product
    FROM ${gold}.sales_by_category
    JOIN listed USING (product_category)
    JOIN selling USING (product_category)
    ORDER BY receita DESC
"""


def build_scratch_lake(
    spark: SparkSession, data_dir: str, by_month: bool = False
) -> Lake:
    """Create a scratch lake and run the medallion pipeline in it."""
    lake = Lake.scratch(spark)
    medallion.build_medallion(lake, Extracts(spark, data_dir), by_month)
    return lake


def build_sales_only_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake containing only `silver.sales`, for downstream jobs."""
    lake = Lake.scratch(spark)
    lake.store(Shop.from_extracts(spark, data_dir).sales(), "silver", "sales")
    return lake


def build_lake_through_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with the bronze tables and build `silver.sales` from them."""
    lake = Lake.scratch(spark)
    medallion.extract_all(lake, Extracts(spark, data_dir))
    medallion.publish_sales(lake)
    return lake


# Medallion pipeline and its steps


def medallion_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven medallion tables and return their row counts and control totals."""
    return medallion.control_totals(build_scratch_lake(spark, data_dir))


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `bronze.customers`, a typed copy of the source customers table."""
    return medallion.extract(
        Lake.scratch(spark), Extracts(spark, data_dir), "customers"
    )


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `bronze.products`, casting decimal prices to double."""
    return medallion.extract(Lake.scratch(spark), Extracts(spark, data_dir), "products")


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `bronze.orders` with all orders, regardless of status."""
    return medallion.extract(Lake.scratch(spark), Extracts(spark, data_dir), "orders")


def bronze_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `bronze.order_items` with all order lines."""
    return medallion.extract(
        Lake.scratch(spark), Extracts(spark, data_dir), "order_items"
    )


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `silver.sales` by joining completed orders to their lines, customers and products."""
    return build_lake_through_silver(spark, data_dir).table("silver", "sales")


def gold_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per day, earliest first."""
    return medallion.publish_sales_by_day(build_sales_only_lake(spark, data_dir))


def gold_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per category, highest revenue first."""
    return medallion.publish_sales_by_category(build_sales_only_lake(spark, data_dir))


# Exports


# Stock and shipments


# Landing file ingestion


# Publishing, catalog and SQL


def publish_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shipment export with each column inferred as one of the lake's six types."""
    export = read_input(spark, data_dir, "shipment_export")
    return Lake.scratch(spark).publish(export, "bronze", "shipments")


def publish_declared_types(
    spark: SparkSession, data_dir: str, schema_ddl: str = SHIPMENT_COLUMNS
) -> DataFrame:
    """Publish the shipment export with an explicit schema given as a DDL string."""
    export = read_input(spark, data_dir, "shipment_export")
    return Lake.scratch(spark).publish(export, "bronze", "shipments", schema_ddl)


def republish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite `silver.sales` with a projection of its own rows that have a positive quantity."""
    lake = Lake.scratch(spark)
    sales = lake.create_managed(
        Shop.from_extracts(spark, data_dir).sales(), "silver", "sales"
    )
    sold = sales.where("quantity > 0").select(
        "order_id", "product_id", "quantity", "item_total"
    )
    return lake.publish(sold, "silver", "sales")


def direct_read_unregistered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders by status from the files of a table dropped from the catalog."""
    lake = Lake.scratch(spark)
    medallion.extract(lake, Extracts(spark, data_dir), "orders")
    lake.drop_table("bronze", "orders", with_files=False)
    orders = lake.read_files("bronze", "orders")
    return orders.groupBy("status").agg(
        F.count("*").alias("order_count"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.lit(lake.is_registered("bronze", "orders")).alias("in_catalog"),
    )


def describe_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of every catalog table after running the medallion pipeline."""
    return build_scratch_lake(spark, data_dir).describe()


def sql_script_revenue_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer name from a gold table created by a user SQL script."""
    lake = build_sales_only_lake(spark, data_dir)
    lake.run_sql(*REVENUE_BY_NAME_SCRIPT)
    return lake.sql("SELECT * FROM ${gold}.receita_por_cliente")


def sql_rebuild_layers(
    spark: SparkSession, data_dir: str, script: Sequence[str] = LENIENT_SALES_SCRIPT
) -> DataFrame:
    """Build a lake, rebuild silver and gold twice with a SQL script, and return daily sales."""
    lake = build_scratch_lake(spark, data_dir)
    baseline = lake.table(*refresh.DAILY_SALES_TABLE).selectExpr(
        "order_date", "receita AS receita_before"
    )
    baseline = materialize(baseline)
    lake.run_sql(*script, *script)
    sales = lake.read_files("silver", "sales").groupBy("order_date")
    return (
        lake.table(*refresh.DAILY_SALES_TABLE)
        .join(baseline, "order_date", "left")
        .join(sales.agg(F.count("*").alias("silver_rows")), "order_date", "left")
    )


def adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = PRODUCT_RANGE_QUERY
) -> DataFrame:
    """Run an ad hoc SQL query over the bronze, silver and gold layers."""
    return build_scratch_lake(spark, data_dir).sql(query)


# Incoming changes


def validate_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming order message against the source's constraints."""
    new_orders = read_input(spark, data_dir, "new_orders")
    validated = inserts.validate_orders(
        Lake.scratch(spark), Extracts(spark, data_dir), new_orders
    )
    return validated.select("message_id", "order_id", "deliveries", "verdict")


def insert_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid order lines into a copy of the source and return them with generated keys."""
    lake = Lake.scratch(spark)
    source = WritableCopy.scratch(Extracts(spark, data_dir))
    inserts.insert_orders(lake, source, read_input(spark, data_dir, "new_orders"))
    return inserts.insert_lines(
        lake, source, read_input(spark, data_dir, "new_order_items")
    )


def refresh_after_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new orders and lines into the source, rebuild the lake and return daily sales."""
    lake = build_scratch_lake(spark, data_dir)
    source = WritableCopy.scratch(Extracts(spark, data_dir))
    return refresh.insert_and_rebuild(
        lake, source, *_read_incoming_messages(spark, data_dir)
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming messages into `bronze.orders` and return each order with its merge action."""
    lake = Lake.scratch(spark)
    extract = partial(medallion.extract, lake, Extracts(spark, data_dir), by_month=True)
    map_concurrently(spark, extract, ["customers", "orders"])
    return refresh.upsert_orders(lake, read_input(spark, data_dir, "new_orders"))


def incremental_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, merge the incoming messages and return the days whose totals changed."""
    lake = build_scratch_lake(spark, data_dir, by_month=True)
    return refresh.merge_changes(lake, *_read_incoming_messages(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status history, with validity intervals, for orders that have messages."""
    source = Extracts(spark, data_dir)
    return refresh.publish_status_history(
        Lake.scratch(spark),
        source.read("orders"),
        source.read("customers"),
        read_input(spark, data_dir, "new_orders"),
    )


def _read_incoming_messages(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, name) for name in ("new_orders", "new_order_items")
    ]
