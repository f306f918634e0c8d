"""Refresh the lake with a full rebuild or an incremental merge.

Merges rewrite only the affected partitions if the lake was built `by_month`, otherwise full tables.
They are idempotent and safe to retry after an interruption.
"""

from collections.abc import Collection
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.money import MONEY
from terrace.operators.ordering import (
    MAX_UNSLICED_GROUP_SIZE,
    OrderedGroups,
    collapse_runs,
)
from terrace.plans.inserts import insert_lines, insert_orders
from terrace.plans.medallion import (
    CHANGES_LAYER,
    MONTH_COLUMN,
    build_medallion,
    partition_by_month,
    publish_sales_by_category,
    sales_by_category,
    sales_by_day,
    with_month,
)
from terrace.plans.messages import SENDING_ORDER, latest_per_order, valid_order_messages
from terrace.scratch import materialize
from terrace.session import create_local_df, run_concurrently
from terrace.shop import Shop
from terrace.sources.extracts import WritableSource
from terrace.sources.lake import Lake

DAILY_SALES_TABLE = ("gold", "sales_by_day")
CATEGORY_SALES_TABLE = ("gold", "sales_by_category")
# Dates for which silver may lag behind bronze. The table exists only while a merge is pending.
DAYS_TO_MERGE_TABLE = (CHANGES_LAYER, "days_to_merge")
ORDER_STATE_COLUMNS = ["customer_id", "order_date", "status"]


def insert_and_rebuild(
    lake: Lake, source: WritableSource, new_orders: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Insert into the source, rebuild the lake, and return daily sales with previous revenue."""
    previous_revenue = lake.require(*DAILY_SALES_TABLE).select(
        "order_date", F.col("receita").alias("receita_before")
    )
    previous_revenue, _ = run_concurrently(
        lake.spark,
        lambda: materialize(previous_revenue),
        lambda: insert_orders(lake, source, new_orders),
    )
    insert_lines(lake, source, new_lines)
    build_medallion(
        lake, source, by_month=MONTH_COLUMN in lake.require("silver", "sales").columns
    )
    return (
        lake.table(*DAILY_SALES_TABLE)
        .join(previous_revenue, "order_date", "left")
        .orderBy("order_date")
    )


def upsert_orders(lake: Lake, new_orders: DataFrame) -> DataFrame:
    """Upsert order messages into `bronze.orders` and return the table with each row's `action`.

    If silver exists, the old and new order dates are recorded for the next `merge_changes`.
    """
    has_silver = lake.storage.exists(lake.folder("silver", "sales"))
    actions = _merge_orders(lake, new_orders, note_days=has_silver).select(
        "order_id", "action"
    )
    orders = lake.table("bronze", "orders").drop(MONTH_COLUMN)
    return orders.join(actions, "order_id", "left").fillna({"action": "kept"})


def merge_changes(lake: Lake, new_orders: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Merge changed orders and new line items into `bronze.orders`, `silver.sales` and gold.

    Only affected orders are rejoined, only their old and new months are read from silver, and
    category totals are updated by the delta. New line items have no key yet, so they are staged in
    `changes.order_items` until the next extraction. Returns the days whose totals changed.
    """
    incoming_ids = new_orders.select("order_id").union(new_lines.select("order_id"))
    affected_ids = materialize(incoming_ids.distinct())
    # Record the affected dates before modifying any table, as the merge overwrites the old dates.
    pending_days = lake.find(*DAYS_TO_MERGE_TABLE)
    existing_orders = lake.require("bronze", "orders").join(
        affected_ids, "order_id", "left_semi"
    )
    date_dfs = [
        df.select("order_date")
        for df in (existing_orders, new_orders, pending_days)
        if df
    ]
    days = _collect_distinct_dates(
        lake.store(reduce(DataFrame.union, date_dfs).distinct(), *DAYS_TO_MERGE_TABLE)
    )
    _, added_lines = run_concurrently(
        lake.spark,
        lambda: _merge_orders(lake, new_orders),
        lambda: _record_line_messages(lake, new_lines),
    )
    shop = Shop.from_bronze(lake)
    lines = shop.order_items.drop("order_item_id").unionByName(
        added_lines.drop(*SENDING_ORDER)
    )
    new_sales = replace(
        shop,
        orders=_prune_month_partitions(shop.orders, days).join(
            affected_ids, "order_id", "left_semi"
        ),
        order_items=lines.join(affected_ids, "order_id", "left_semi"),
    ).sales()
    new_sales = materialize(new_sales)

    is_affected_day = F.col("order_date").isin(days)
    existing_sales = _prune_month_partitions(
        lake.require("silver", "sales"), days
    ).where(is_affected_day)
    old_sales, unchanged_sales = (
        existing_sales.join(affected_ids, "order_id", how)
        for how in ("left_semi", "left_anti")
    )
    daily_totals = lake.require(*DAILY_SALES_TABLE)
    recomputed_totals = sales_by_day(unchanged_sales.unionByName(new_sales)).to(
        daily_totals.schema
    )
    previous_totals = materialize(daily_totals.where(is_affected_day))
    daily_totals, category_totals = run_concurrently(
        lake.spark,
        lambda: lake.store(
            daily_totals.where(~is_affected_day).union(recomputed_totals),
            *DAILY_SALES_TABLE,
        ),
        lambda: materialize(
            _adjust_category_totals(
                lake.require(*CATEGORY_SALES_TABLE), old_sales, new_sales
            )
        ),
    )
    _replace_orders(lake, "silver", "sales", affected_ids, new_sales, days)
    # Recompute if an interrupted run may have applied the delta, or a zeroed category may be empty.
    if (
        pending_days
        or not category_totals.where("unidades_vendidas = 0 AND receita = 0").isEmpty()
    ):
        publish_sales_by_category(lake)
    else:
        lake.publish(category_totals, *CATEGORY_SALES_TABLE)
    lake.drop_table(*DAYS_TO_MERGE_TABLE)
    return _find_changed_days(previous_totals, daily_totals.where(is_affected_day))


def publish_status_history(
    lake: Lake, orders: DataFrame, customers: DataFrame, new_orders: DataFrame
) -> DataFrame:
    history = status_history(orders, valid_order_messages(new_orders, customers))
    return lake.store(history, "silver", "order_status_history")


def status_history(
    orders: DataFrame,
    messages: DataFrame,
    max_unsliced_group_size: int = MAX_UNSLICED_GROUP_SIZE,
) -> DataFrame:
    """Build SCD Type 2 status history for orders with messages, starting from the stored status."""
    updates = materialize(
        messages.select("order_id", "status", *SENDING_ORDER).distinct()
    )
    order_ids = updates.select("order_id").distinct()
    initial_statuses = orders.select("order_id", "status").join(order_ids, "order_id")
    # The initial status has a null `sent_at`, so it sorts first.
    events = updates.unionByName(initial_statuses, allowMissingColumns=True)
    ordered_events = OrderedGroups.of(
        events, ["order_id"], SENDING_ORDER, max_unsliced_group_size
    )
    return collapse_runs(ordered_events, value="status", moment="sent_at").select(
        "order_id",
        F.col("run").cast("int").alias("version"),
        "status",
        F.col("sent_at").alias("valid_from"),
        F.col("ended_at").alias("valid_to"),
    )


def _merge_orders(
    lake: Lake, new_orders: DataFrame, note_days: bool = False
) -> DataFrame:
    """Merge order messages into `bronze.orders` and return changed orders with their `action`."""
    latest_messages = _record_order_messages(lake, new_orders)
    existing_orders = lake.require("bronze", "orders")
    existing_orders = existing_orders.select(
        "order_id", F.struct(*ORDER_STATE_COLUMNS).alias("old")
    )
    action = F.when(F.col("old").isNull(), "inserted").otherwise("updated")
    changed_orders = materialize(
        latest_messages.join(existing_orders, "order_id", "left")
        .where(~F.col("old").eqNullSafe(F.struct(*ORDER_STATE_COLUMNS)))
        .withColumn("action", action)
    )
    days = _collect_distinct_dates(
        changed_orders.select(F.explode(F.array("order_date", "old.order_date")))
    )
    if note_days:
        lake.append(
            create_local_df(lake.spark, [*zip(days)], "order_date date"),
            *DAYS_TO_MERGE_TABLE,
        )
    _replace_orders(lake, "bronze", "orders", changed_orders, changed_orders, days)
    return changed_orders


def _adjust_category_totals(
    current_totals: DataFrame, old_sales: DataFrame, new_sales: DataFrame
) -> DataFrame:
    """Return category totals after subtracting `old_sales` and adding `new_sales`."""
    measures = ["unidades_vendidas", "receita"]
    retractions = sales_by_category(old_sales).withColumns(
        {name: -F.col(name) for name in measures}
    )
    combined = current_totals.withColumn("receita", F.col("receita").cast(MONEY))
    combined = combined.union(retractions).union(sales_by_category(new_sales))
    return combined.groupBy("product_category").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def _record_order_messages(lake: Lake, messages: DataFrame) -> DataFrame:
    """Store and return the latest message, across all loads, for each order in this load."""
    valid_messages = valid_order_messages(messages, lake.require("bronze", "customers"))
    stored_messages = lake.find(CHANGES_LAYER, "orders")
    if stored_messages is None:
        return lake.store(latest_per_order(valid_messages), CHANGES_LAYER, "orders")
    stored_messages = lake.store(
        latest_per_order(valid_messages.unionByName(stored_messages)),
        CHANGES_LAYER,
        "orders",
    )
    return stored_messages.join(
        messages.select("order_id").distinct(), "order_id", "left_semi"
    )


def _record_line_messages(lake: Lake, messages: DataFrame) -> DataFrame:
    """Deduplicate, store and return all line items added since the last extraction."""
    lines = messages.dropna().withColumn(
        "unit_price", F.col("unit_price").cast("double")
    )
    if (stored_lines := lake.find(CHANGES_LAYER, "order_items")) is not None:
        lines = lines.unionByName(stored_lines)
    return lake.store(lines.distinct(), CHANGES_LAYER, "order_items")


def _replace_orders(
    lake: Lake,
    layer: str,
    table: str,
    order_ids: DataFrame,
    rows: DataFrame,
    days: list[date],
) -> DataFrame:
    """Replace the stored rows for `order_ids` with `rows`. `days` must cover old and new rows."""
    target_df = lake.require(layer, table)

    def merge_into(existing_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(order_ids, "order_id", "left_anti")
        return unchanged_df.union(rows.select(unchanged_df.columns))

    if MONTH_COLUMN not in target_df.columns:
        return lake.store(merge_into(target_df), layer, table)
    # Unaffected days in the same partitions are copied without a shuffle.
    pruned_df = _prune_month_partitions(target_df, days)
    is_affected_day = F.col("order_date").isin(days)
    merged_df = partition_by_month(merge_into(pruned_df.where(is_affected_day)))
    output_df = merged_df.unionByName(with_month(pruned_df.where(~is_affected_day)))
    return lake.replace_partitions(
        output_df, layer, table, MONTH_COLUMN, _get_distinct_months(days)
    )


def _prune_month_partitions(df: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter to the month partitions containing `days`. Unpartitioned tables are returned as is."""
    if MONTH_COLUMN not in df.columns:
        return df
    return df.where(F.col(MONTH_COLUMN).isin(_get_distinct_months(days))).drop(
        MONTH_COLUMN
    )


def _collect_distinct_dates(dates: DataFrame) -> list[date]:
    """Collect distinct non-null dates to the driver, which is safe given their low cardinality."""
    return [day for (day,) in dates.dropna().distinct().collect()]


def _get_distinct_months(days: Collection[date]) -> list[date]:
    return sorted({day.replace(day=1) for day in days})


def _find_changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    before = before.toDF("order_date", "num_pedidos_before", "receita_before")
    return (
        before.join(after, "order_date", "full")
        .fillna(0)
        .where("num_pedidos_before != num_pedidos OR receita_before != receita")
    )
