"""The shop's data model: four source tables, their primary keys, and the definition of a sale."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.money import line_total, sum_revenue
from terrace.functions.types import enforce_schema
from terrace.session import map_concurrently
from terrace.sources.extracts import Extracts, Source
from terrace.sources.lake import Lake

# Source order statuses, matched exactly. Similar spellings count as different statuses.
COMPLETED = "concluido"
CANCELLED = "cancelado"

# Bronze schemas of the source tables. The first column of each is its primary key.
BRONZE_SCHEMAS = {
    "customers": (
        "customer_id BIGINT, name VARCHAR, email VARCHAR, city VARCHAR, state VARCHAR, "
        "created_at TIMESTAMP"
    ),
    "products": "product_id BIGINT, name VARCHAR, category VARCHAR, price DOUBLE",
    "orders": "order_id BIGINT, customer_id BIGINT, order_date DATE, status VARCHAR",
    "order_items": (
        "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INTEGER, "
        "unit_price DOUBLE"
    ),
}
PRIMARY_KEYS = {table: columns.split()[0] for table, columns in BRONZE_SCHEMAS.items()}


def read_typed(source: Source, table: str) -> DataFrame:
    """Read a source table and enforce its bronze schema."""
    return enforce_schema(source.read(table), BRONZE_SCHEMAS[table])


@dataclass(frozen=True)
class Shop:
    """The four shop tables with their bronze schemas, regardless of source."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    @classmethod
    def from_source(cls, source: Source) -> Self:
        tables = map_concurrently(
            source.spark, lambda name: read_typed(source, name), PRIMARY_KEYS
        )
        return cls(*tables)

    @classmethod
    def from_extracts(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls.from_source(Extracts(spark, data_dir))

    @classmethod
    def from_bronze(cls, lake: Lake) -> Self:
        return cls(*(lake.require("bronze", table) for table in BRONZE_SCHEMAS))

    def sales(self, completed_df: DataFrame | None = None) -> DataFrame:
        """Return the line items of completed orders, joined to their order, customer and product.

        Line items are joined to products, and orders to customers, while the rows are still narrow.
        Every join then reads directly from two shuffles, which lets AQE split skewed keys (best
        sellers, resellers) across tasks. The output is also clustered by order, which shrinks
        downstream shuffles. All four tables grow, so none has a broadcast hint.
        Pass `completed_df` to reuse an existing result of `completed_orders`.
        """
        products = self.products.select(
            "product_id",
            F.col("name").alias("product_name"),
            F.col("category").alias("product_category"),
        )
        orders = self.completed_orders() if completed_df is None else completed_df
        items = self.order_items.join(products, "product_id")
        # The status is constant, so drop it before the shuffle and restore it as a literal.
        sales = items.join(orders.drop("status"), "order_id").withColumn(
            "status", F.lit(COMPLETED)
        )
        return sales.select(
            *orders.columns,
            *products.columns,
            "quantity",
            "unit_price",
            line_total("quantity", "unit_price").alias("item_total"),
        )

    def completed_lines(self) -> DataFrame:
        """Return the line items of completed orders, including those with unknown products.

        Skips the product join, for reports that aggregate by product before joining to products.
        """
        return self.order_items.join(self.completed_orders(), "order_id")

    def order_totals(self) -> DataFrame:
        """Return the orders that have sales, each with its customer and exact `amount`.

        Line items are aggregated before the join to orders, so large orders cannot skew it.
        """
        items = self.order_items.join(self.products, "product_id", "left_semi")
        amounts = items.groupBy("order_id").agg(sum_revenue().alias("amount"))
        return self.completed_orders().join(amounts, "order_id")

    def latest_order_date(self) -> date:
        """Return the as-of date for reports, as a Python value to allow predicate pushdown."""
        return self.orders.agg(F.max("order_date")).first()[0] or date.today()

    def completed_orders(self) -> DataFrame:
        """Return the completed orders of known customers, with customer name, city and state."""
        customers = self.customers.select(
            "customer_id",
            *(
                F.col(name).alias(f"customer_{name}")
                for name in ("name", "city", "state")
            ),
        )
        orders = self.orders.where(F.col("status") == COMPLETED).join(
            customers, "customer_id"
        )
        return orders.select("order_id", "order_date", "status", *customers.columns)
