"""Test streaming jobs with late-arriving data, duplicates, failures and restarts."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from terrace.operators import task_size
from terrace.operators.key_ranges import KEY_RANGE, RANGE_BYTES_SETTING
from terrace.plans.upkeep import compact_table
from terrace.session import shuffle_partitions
from terrace.shop import Shop
from terrace.streaming import orders
from tests.awkward import SCHEMAS, write_tables
from tests.support import (
    simulate_restart,
    collect_multiset,
    list_data_files,
    dying_after_writing,
    to_local_path,
)

MONDAY = date(2024, 7, 1)
TUESDAY = date(2024, 7, 2)
PRICE = Decimal("0.10")


def at(hours: float) -> datetime:
    return datetime(2024, 7, 1) + timedelta(hours=hours)


class FileFeed:
    """A file stream source that receives one Parquet file per delivery."""

    def __init__(self, spark, base_dir, table: str):
        self._folder = base_dir / f"arriving_{table}"
        self._schema = pa.schema(SCHEMAS[table])
        self._folder.mkdir()
        schema = from_arrow_schema(self._schema, prefer_timestamp_ntz=True)
        self.stream = spark.readStream.schema(schema).parquet(str(self._folder))

    def deliver(self, *rows: tuple) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(self._schema.names, r)) for r in rows], self._schema
        )
        pq.write_table(
            table, self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )


@pytest.fixture
def feed(spark, tmp_path):
    return lambda table: FileFeed(spark, tmp_path, table)


@pytest.fixture
def shop(spark, tmp_path) -> Shop:
    order_rows = [
        (1, MONDAY, "concluido"),
        (2, MONDAY, "concluido"),
        (3, TUESDAY, "cancelado"),
    ]
    tables = {
        "shop_customers": [(1, "", "", "", "", at(0))],
        "shop_products": [
            (1, "pão", "A", PRICE),
            (2, "pão", "B", PRICE),
            (3, "sal", "A", PRICE),
        ],
        "shop_orders": [
            (order_id, 1, order_date, status)
            for order_id, order_date, status in order_rows
        ],
    }
    write_tables(tmp_path, tables)
    return Shop.from_extracts(spark, str(tmp_path))


@pytest.fixture
def run(lake):
    """Provide a helper that runs a job after a simulated restart and returns a table's rows.

    With `crash_first`, an initial run fails after writing that table, before the batch commits.
    """

    def run_job(start_stream, table: tuple[str, str], crash_first: bool = False):
        if crash_first:
            with dying_after_writing(*table):
                start_stream(simulate_restart(lake)).awaitTermination()
        start_stream(simulate_restart(lake)).awaitTermination()
        df = (
            simulate_restart(lake)
            .require(*table)
            .drop(KEY_RANGE, orders.SENT_HOUR_COLUMN)
        )
        return sorted(collect_multiset(df).elements(), key=repr)

    return run_job


def test_large_micro_batch_increases_parallelism(
    spark, lake, shop, feed, setting, monkeypatch
):
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(task_size, "TASK_BYTES", 512)
    orders_df = (
        shop.orders.where("order_id = 1").drop("order_id").crossJoin(spark.range(500))
    )
    shop = replace(
        shop, orders=orders_df.withColumnRenamed("id", "order_id").coalesce(2)
    )
    line_feed = feed("shop_order_items")
    line_feed.deliver(*((key, key, 1, 1, PRICE) for key in range(500)))
    orders.start_sales_stream(lake, shop, line_feed.stream).awaitTermination()
    assert lake.table("gold", "sales_by_day").collect() == [(MONDAY, 500, 50.0)]
    assert len(list_data_files(lake.folder("silver", "sales"))) > shuffle_partitions(
        spark
    )


def test_order_spanning_micro_batches_is_counted_once(lake, shop, feed, run):
    line_feed = feed("shop_order_items")
    daily_table = ("gold", "sales_by_day")

    def start_stream(lake):
        return orders.start_sales_stream(lake, shop, line_feed.stream)

    line_feed.deliver((1, 3, 1, 1, PRICE), (2, 1, 99, 1, PRICE))
    assert run(start_stream, daily_table) == []
    line_feed.deliver((3, 1, 1, 1, PRICE))
    assert run(start_stream, daily_table) == [(MONDAY, 1, 0.1)]
    line_feed.deliver((4, 1, 1, 1, PRICE), (5, 2, 3, 1, PRICE))
    assert run(start_stream, daily_table, crash_first=True) == [(MONDAY, 2, 0.3)]
    assert lake.require("silver", "sales").count() == 3


def test_status_counts_apply_order_updates_and_ignore_stale_messages(shop, feed, run):
    order_feed = feed("new_orders")
    counts_table = ("gold", "order_status_counts")

    def start_stream(lake):
        return orders.start_status_counts_stream(
            lake, order_feed.stream, shop.customers
        )

    first_message = (1, at(5), 7, 1, MONDAY, "pendente")
    order_feed.deliver(
        first_message,
        (2, at(5), 8, 1, TUESDAY, "concluido"),
        (3, at(9), 8, 99, MONDAY, "x"),
    )
    assert run(start_stream, counts_table) == [
        (MONDAY, "pendente", 1),
        (TUESDAY, "concluido", 1),
    ]
    order_feed.deliver(
        first_message,
        (4, at(5), 7, 1, TUESDAY, "concluido"),
        (5, at(1), 8, 1, MONDAY, "x"),
    )
    assert run(start_stream, counts_table, crash_first=True) == [
        (TUESDAY, "concluido", 2)
    ]


def test_late_order_message_joins_order_lines_across_midnight(feed, run):
    order_feed = feed("new_orders")
    line_feed = feed("new_order_items")

    def start_stream(lake):
        return orders.start_line_matches_stream(
            lake, order_feed.stream, line_feed.stream
        )

    order_feed.deliver((1, at(22.49), 7, 1, MONDAY, "too early"))
    assert run(start_stream, orders.LINE_MATCHES_TABLE) == []
    line = (1, at(23.5), 7, 1, 3, PRICE)
    line_feed.deliver(line, (2, at(23.5), 7, None, 3, PRICE))
    assert run(start_stream, orders.LINE_MATCHES_TABLE) == [(1, 7, 0.3, None, None)]
    order_feed.deliver(*[(2, at(24.5), 7, 1, MONDAY, "just in time")] * 2)
    expected = [(1, 7, 0.3, 2, "just in time")]
    assert run(start_stream, orders.LINE_MATCHES_TABLE, crash_first=True) == expected
    line_feed.deliver(line)
    assert run(start_stream, orders.LINE_MATCHES_TABLE) == expected


HISTORY = range(1, 3_001)


@pytest.fixture
def old_ranges(lake, setting):
    """Use small key ranges and provide a helper listing files in all but the first and last range."""
    setting(RANGE_BYTES_SETTING, "4000")

    def list_middle_range_files(*tables: tuple[str, str]) -> set:
        files = set()
        for table in tables:
            partition_dirs = to_local_path(lake.folder(*table)).glob(f"{KEY_RANGE}=*")
            _, *middle_dirs, _ = sorted(
                partition_dirs, key=lambda path: int(path.name.partition("=")[2])
            )
            assert middle_dirs
            files.update(*(list_data_files(str(path)) for path in middle_dirs))
        return files

    return list_middle_range_files
