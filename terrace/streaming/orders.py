"""Streaming jobs for orders and order lines."""

import hashlib
import uuid
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrace.functions.dates import hours_since_epoch
from terrace.functions.money import line_total, sum_revenue
from terrace.operators.key_ranges import RangePartitionedTable
from terrace.operators.skew import prepare_skew_join
from terrace.operators.task_size import small_tasks
from terrace.plans.messages import latest_per_order, valid_order_messages
from terrace.scratch import materialize
from terrace.shop import Shop
from terrace.sources.lake import Lake
from terrace.sources.storage import Storage
from terrace.streaming.batches import (
    BATCH,
    STATE,
    UNTIL_CAUGHT_UP,
    BatchLog,
    RunningSummary,
    Trigger,
    checkpointed,
    for_each_batch,
    forget_unless_resuming,
)

LINE_MATCHES_TABLE = ("silver", "order_line_matches")
SENT_HOUR_COLUMN = "sent_hour"


def start_sales_stream(
    lake: Lake, shop: Shop, lines: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Append sales from streamed order lines to `silver.sales` and update `gold.sales_by_day`.

    `shop` supplies the customers, products and orders. Completed orders are range-partitioned by
    ID and reloaded only when their source files change. Each order is counted once, even if its
    lines span several micro-batches. Both output tables contain only data from this stream.
    """
    existing_sales = lake.find("silver", "sales")
    if existing_sales is not None and BATCH not in existing_sales.columns:
        raise ValueError(
            "silver.sales was published by a batch job; a stream would replace it"
        )
    completed_table = RangePartitionedTable(
        lake, STATE, "completed_orders", F.col("order_id")
    )
    with small_tasks(shop.orders, shop.customers):
        completed_table.load(
            shop.completed_orders(),
            _fingerprint_tables(lake, shop.orders, shop.customers),
        )
    counted_table = RangePartitionedTable(
        lake, STATE, "counted_orders", F.col("order_id")
    )
    sales_log = BatchLog(lake, "silver", "sales")
    daily_summary = RunningSummary(lake, "sales_by_day", ["order_date"])
    forget_unless_resuming(lake, "sales", counted_table, daily_summary)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders = completed_table.read(
            completed_table.ranges_of(batch_df), like=shop.completed_orders()
        )
        with small_tasks(batch_df, orders, shop.products):
            all_sales = sales_log.write(
                replace(shop, order_items=batch_df).sales(orders), batch_id
            )
        with small_tasks(batch_sales := all_sales.where(F.col(BATCH) == batch_id)):
            update_daily_sales(batch_sales, batch_id)

    def update_daily_sales(batch_sales: DataFrame, batch_id: int) -> None:
        key_ranges = counted_table.ranges_of(batch_sales)
        counted_ids = counted_table.read(
            key_ranges, like=batch_sales.select("order_id")
        )
        order_totals = batch_sales.groupBy("order_id", "order_date").agg(
            sum_revenue().alias("amount")
        )
        daily_delta = (
            order_totals.join(
                counted_ids.withColumn("is_known", F.lit(True)), "order_id", "left"
            )
            .groupBy("order_date")
            .agg(F.count_if(F.isnull("is_known")), F.sum("amount"))
        )
        daily_summary.update(
            batch_id, daily_delta.toDF("order_date", "num_pedidos", "receita")
        )
        new_ids = (
            batch_sales.select("order_id")
            .distinct()
            .join(counted_ids, "order_id", "left_anti")
        )
        counted_table.replace(key_ranges, counted_ids.union(new_ids))

    return for_each_batch(checkpointed(lake, lines, "sales", trigger), process_batch)


def start_status_counts_stream(
    lake: Lake,
    messages: DataFrame,
    customers: DataFrame,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Maintain daily `gold.order_status_counts` from the latest valid message for each order."""
    state_table = RangePartitionedTable(lake, STATE, "order_states", F.col("order_id"))
    status_summary = RunningSummary(
        lake, "order_status_counts", ["order_date", "status"], "order_count"
    )
    forget_unless_resuming(lake, "order_statuses", state_table, status_summary)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_messages = valid_order_messages(batch_df, customers)
        key_ranges = state_table.ranges_of(batch_df.dropna())
        previous_states = state_table.read(key_ranges, like=valid_messages)
        updated_states = materialize(
            latest_per_order(previous_states.union(valid_messages))
        )
        status_summary.update(
            batch_id, status_counts(updated_states), status_counts(previous_states)
        )
        state_table.replace(key_ranges, updated_states)

    return for_each_batch(
        checkpointed(lake, messages, "order_statuses", trigger), process_batch
    )


def start_line_matches_stream(
    lake: Lake, orders: DataFrame, lines: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Maintain `silver.order_line_matches`, joining lines to order messages sent within an hour.

    A stream-stream outer join would buffer unmatched lines until the watermark passed and then miss
    late matches. This job emits each line immediately and recomputes its matches whenever a message
    for the same order arrives from the same or an adjacent hour.
    """
    hour = F.col(SENT_HOUR_COLUMN)
    join_keys = ["order_id", SENT_HOUR_COLUMN]
    message_table = RangePartitionedTable(lake, STATE, "order_traffic", hour)
    match_table = RangePartitionedTable(lake, *LINE_MATCHES_TABLE, hour)
    forget_unless_resuming(lake, "line_matches", message_table, match_table)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        key_ranges = message_table.ranges_of(batch_df)
        message_table.replace(
            key_ranges,
            message_table.read(key_ranges, like=batch_df).union(batch_df).distinct(),
        )
        candidates = message_table.read(
            message_table.ranges_of(batch_df, hour - 2, hour + 2), like=batch_df
        )
        affected_keys = batch_df.select(
            "order_id", F.explode(F.sequence(hour - 1, hour + 1))
        ).toDF(*join_keys)
        affected_keys = prepare_skew_join(affected_keys.distinct(), "order_id")
        updated_matches = match_lines(
            candidates.where("is_line").join(affected_keys, join_keys, "left_semi"),
            candidates.where("NOT is_line"),
        )
        key_ranges = match_table.ranges_of(batch_df, hour - 1, hour + 1)
        unchanged_matches = match_table.read(key_ranges, like=updated_matches).join(
            affected_keys, join_keys, "left_anti"
        )
        match_table.replace(key_ranges, updated_matches.unionByName(unchanged_matches))

    messages = _union_streams(orders, lines)
    return for_each_batch(
        checkpointed(lake, messages, "line_matches", trigger), process_batch
    )


def status_counts(order_states: DataFrame) -> DataFrame:
    """Count orders by day and status. Expects one row per order."""
    return order_states.groupBy("order_date", "status").agg(
        F.count("*").alias("order_count")
    )


def match_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join each line message to the messages for its order sent within one hour of it.

    The hour is part of the join key, so a line of a frequently updated order is compared with only
    three hourly buckets of messages instead of the order's full history.
    """
    hour = F.col(SENT_HOUR_COLUMN)
    lines = lines.select(
        F.col("message_id").alias("line_message_id"),
        "order_id",
        "item_total",
        "sent_at",
        hour,
    )
    orders = orders.select(
        F.col("message_id").alias("order_message_id"),
        F.col("order_id").alias("announced_id"),
        F.col("sent_at").alias("announced_at"),
        "status",
        F.explode(F.array(hour - 1, hour, hour + 1)).alias("near_hour"),
    )
    join_condition = (
        (F.col("order_id") == F.col("announced_id"))
        & (hour == F.col("near_hour"))
        & F.col("announced_at").between(_sent_at_plus_hours(-1), _sent_at_plus_hours(1))
    )
    return lines.join(orders, join_condition, "left").select(
        "line_message_id", "order_id", "item_total", "order_message_id", "status", hour
    )


def _union_streams(orders: DataFrame, lines: DataFrame) -> DataFrame:
    common_columns = [
        "message_id",
        "sent_at",
        "order_id",
        hours_since_epoch("sent_at").alias(SENT_HOUR_COLUMN),
    ]
    item_total = line_total("quantity", "unit_price").alias("item_total")
    orders = orders.dropna().select(
        *common_columns, F.lit(False).alias("is_line"), "status"
    )
    lines = lines.dropna().select(
        *common_columns, F.lit(True).alias("is_line"), item_total
    )
    return orders.unionByName(lines, allowMissingColumns=True)


def _sent_at_plus_hours(hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), "sent_at")


def _fingerprint_tables(lake: Lake, *tables: DataFrame) -> str:
    """Hash input file paths and modification times; return a random ID if a table has no files."""
    input_files = [sorted(map(unquote, table.inputFiles())) for table in tables]
    if not all(input_files):
        return uuid.uuid4().hex
    storage_paths = (
        (Storage(lake.spark.sparkContext, paths[0]), paths) for paths in input_files
    )
    file_mtimes = [
        (path, storage.modified(path))
        for storage, paths in storage_paths
        for path in paths
    ]
    return hashlib.sha256(repr(file_mtimes).encode()).hexdigest()
