"""Entry points that run the data quality checks and audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from terrace.plans.queries import build_lake_through_silver
from terrace.quality import (
    accounts,
    constraints,
    inventory,
    profiles,
    reconciliation,
    stock_names,
)
from terrace.quality.constraints import ForeignKey
from terrace.session import map_concurrently
from terrace.shop import Shop
from terrace.sources.extracts import read_input

EXTRACT_TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items")
INCOMING_TABLES = ("new_orders", "new_order_items")
FEED_TABLES = ("stock_sheet", "stock_feed", "shipment_export")
FOREIGN_KEYS = (
    ForeignKey("shop_orders", "customer_id", ["shop_customers"]),
    ForeignKey("shop_order_items", "order_id", ["shop_orders"]),
    ForeignKey("shop_order_items", "product_id", ["shop_products"]),
    ForeignKey("new_orders", "customer_id", ["shop_customers"]),
    ForeignKey("new_order_items", "order_id", ["shop_orders", "new_orders"]),
    ForeignKey("new_order_items", "product_id", ["shop_products"]),
)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would be duplicated if all order messages were appended without validation."""
    inputs = _read(spark, data_dir, *EXTRACT_TABLES, "new_orders")
    tables = {name.removeprefix("shop_"): inputs[name] for name in EXTRACT_TABLES}
    incoming_orders = inputs["new_orders"].select("message_id", "order_id").distinct()
    tables["orders"] = (
        tables["orders"].select("order_id").union(incoming_orders.select("order_id"))
    )
    return constraints.find_duplicate_keys(tables)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extracted and incoming rows that reference a missing customer, order or product."""
    return constraints.count_orphans(
        _read(spark, data_dir, *EXTRACT_TABLES, *INCOMING_TABLES), FOREIGN_KEYS
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and blank strings in every column of the extracts and incoming changes."""
    return constraints.count_missing_values(
        _read(spark, data_dir, *EXTRACT_TABLES, *INCOMING_TABLES)
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver counts and amounts by order status."""
    return reconciliation.reconcile(build_lake_through_silver(spark, data_dir))


def misspelled_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly orders and revenue excluded from silver by a misspelled completed status."""
    return reconciliation.summarize_misspelled_statuses(
        Shop.from_extracts(spark, data_dir)
    )


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, null count, distinct count and range of every ingested column."""
    return profiles.profile_columns(
        _read(spark, data_dir, *EXTRACT_TABLES, *INCOMING_TABLES, *FEED_TABLES)
    )


def layer_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and total size of each layer in the inventory."""
    return inventory.sizes_by_layer(read_input(spark, data_dir, "lake_objects"))


def small_file_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables in the inventory whose file count compaction would reduce."""
    return inventory.find_compaction_candidates(
        read_input(spark, data_dir, "lake_objects")
    )


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders containing files that don't belong to any registered table."""
    objects, catalog = _read(spark, data_dir, "lake_objects", "lake_catalog").values()
    return inventory.orphan_folders(objects, catalog)


def table_drop_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the storage freed or retained, and shared files affected, by dropping each table."""
    objects, catalog = _read(spark, data_dir, "lake_objects", "lake_catalog").values()
    return inventory.drop_impact(objects, catalog)


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a group of accounts that belong to the same person."""
    return accounts.group_accounts(read_input(spark, data_dir, "shop_customers"))


def _read(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    tables = map_concurrently(
        spark, lambda name: read_input(spark, data_dir, name), table_names
    )
    return dict(zip(table_names, tables))
