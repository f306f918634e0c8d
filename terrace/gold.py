"""Registry of additional gold tables that can be published from a built lake."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from terrace.analytics import customers, products, sales, sketches, stock
from terrace.functions.money import sum_revenue
from terrace.learning import (
    cancellations,
    categories,
    forecast,
    recommendations,
    segments,
)
from terrace.plans.customers import revenue_by_account, top_customers
from terrace.plans.stock import COUNTS
from terrace.quality import accounts, reconciliation, stock_names
from terrace.shop import Shop
from terrace.sources.lake import Lake


@dataclass
class PublishedTables:
    """Published tables used as report inputs. Each is loaded lazily on first access."""

    lake: Lake

    @cached_property
    def shop(self) -> Shop:
        return Shop.from_bronze(self.lake)

    @cached_property
    def today(self) -> date:
        return self.shop.latest_order_date()

    @cached_property
    def sales(self) -> DataFrame:
        return self.lake.require("silver", "sales")

    @cached_property
    def orders(self) -> DataFrame:
        """The equivalent of `Shop.order_totals` computed from silver, including merged changes."""
        buyer_cols = ["customer_id", "customer_city", "customer_state"]
        return self.sales.groupBy("order_id", "order_date", *buyer_cols).agg(
            sum_revenue().alias("amount")
        )

    @cached_property
    def products(self) -> DataFrame:
        return self.lake.require("bronze", "products")

    @cached_property
    def stock(self) -> DataFrame:
        return self.lake.require(*COUNTS)

    @cached_property
    def feed(self) -> DataFrame:
        return self.lake.require("bronze", "stock_feed")


REPORTS: dict[str, Callable[[PublishedTables], DataFrame]] = {
    "top_clientes": lambda t: top_customers(t.sales),
    "customer_revenue": lambda t: revenue_by_account(t.sales),
    "sales_by_place": lambda t: sales.rollup_by_location(t.orders),
    "category_trend": lambda t: sales.compute_category_trend(t.sales),
    "cancellations": lambda t: sales.summarize_cancellations(t.shop),
    "discounts": lambda t: sales.summarize_discounts(t.sales, t.products),
    "rfm_scores": lambda t: customers.compute_rfm_scores(t.orders, t.today),
    "retention": lambda t: customers.compute_cohort_retention(
        t.orders, t.shop.customers
    ),
    "top_products": lambda t: products.get_top_products_per_category(
        t.sales, t.products
    ),
    "abc_classes": lambda t: products.assign_abc_classes(t.sales, t.products),
    "bought_together": lambda t: products.find_frequent_pairs(t.sales),
    "frequent_sets": lambda t: products.find_frequent_itemsets(t.sales),
    "centrality": lambda t: products.compute_centrality(t.sales),
    "distinct_buyers": lambda t: sketches.estimate_distinct_buyers(t.sales),
    "order_value_quantiles": lambda t: sketches.estimate_order_value_quantiles(
        t.orders
    ),
    "best_sellers": lambda t: sketches.estimate_best_sellers(t.sales, t.products),
    "days_of_cover": lambda t: stock.compute_days_of_cover(
        t.stock, t.products, t.sales, t.today
    ),
    "month_end_stock": lambda t: stock.compute_month_end_value(t.feed, t.products),
    "uncovered_sales": lambda t: stock.find_stockout_sales(t.feed, t.products, t.sales),
    "reconciliation": lambda t: reconciliation.reconcile(t.lake),
    "misspelled_statuses": lambda t: reconciliation.summarize_misspelled_statuses(
        t.shop
    ),
    "stock_name_audit": lambda t: stock_names.audit_names(t.stock, t.products),
    "stock_name_repairs": lambda t: stock_names.repair_names(t.stock, t.products),
    "account_groups": lambda t: accounts.group_accounts(t.shop.customers),
    "order_forecast": lambda t: forecast.forecast_orders(t.sales, t.today),
    "cancellation_risk": lambda t: cancellations.score_orders(t.shop, t.today),
    "recommendations": lambda t: recommendations.recommend(t.sales),
    "segments": lambda t: segments.segment_buyers(
        customers.build_customer_profiles(t.orders, t.today)
    ),
    "stock_categories": lambda t: categories.assign_categories(
        stock_names.find_unmatched_names(t.stock, t.products), t.products
    ),
}


def publish_report(lake: Lake, name: str) -> DataFrame:
    """Build the named report and overwrite `gold.<name>` with it."""
    return lake.publish(REPORTS[name](PublishedTables(lake)), "gold", name)
