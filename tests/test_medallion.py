"""Test the medallion build and incremental refreshes, including idempotency and crash recovery."""

from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from terrace import Extracts, WritableCopy
from terrace.plans import medallion, queries, refresh
from terrace.plans.inserts import insert_row
from terrace.sources.extracts import read_input
from tests import corner_shop
from tests.corner_shop import APRIL, MARCH
from tests.support import (
    simulate_restart,
    collect_multiset,
    list_data_files,
    dying_after_writing,
    out_of_reach,
    count_shuffled_rows,
)


@pytest.fixture
def source(spark, corner_dir) -> Extracts:
    return Extracts(spark, corner_dir)


@pytest.fixture
def messages(spark, corner_dir) -> list:
    return [
        read_input(spark, corner_dir, name)
        for name in ("new_orders", "new_order_items")
    ]


def collect_gold_rows(lake, table: str = "sales_by_day") -> list:
    return sorted(lake.require("gold", table).collect())


def test_interrupted_build_can_be_rerun(lake, source):
    with dying_after_writing("bronze", "orders"):
        medallion.build_medallion(lake, source)
    lake = simulate_restart(lake)
    for _ in range(2):
        medallion.build_medallion(lake, source)
        assert collect_gold_rows(lake) == corner_shop.EXPECTED_DAILY_SALES
        assert (
            collect_gold_rows(lake, "sales_by_category")
            == corner_shop.EXPECTED_CATEGORY_SALES
        )


def test_sql_drop_and_create_replaces_table_across_sessions(lake, source, later_run):
    medallion.build_medallion(lake, source)
    statements = (
        "-- the main job made it\n/* so */ drop table if exists `${gold}`.sales_by_day;",
        "CREATE TABLE ${gold}.sales_by_day AS SELECT DISTINCT order_date FROM ${silver}.sales",
    )
    for session in (lake, lake, simulate_restart(lake)):
        session.run_sql(*statements)
        assert collect_gold_rows(session) == [
            row[:1] for row in corner_shop.EXPECTED_DAILY_SALES
        ]
        later_run()
    medallion.build_medallion(session, source)
    assert collect_gold_rows(session) == corner_shop.EXPECTED_DAILY_SALES


@pytest.mark.parametrize("by_month", [True, False])
def test_interrupted_merge_can_be_rerun(lake, source, messages, by_month):
    medallion.build_medallion(lake, source, by_month)
    january_files = list_data_files(
        f"{lake.folder('silver', 'sales')}/order_month=2024-01-01"
    )
    with dying_after_writing(
        *(("gold", "sales_by_day") if by_month else ("silver", "sales"))
    ):
        refresh.merge_changes(lake, *messages)
    lake = simulate_restart(lake)
    refresh.merge_changes(lake, *messages)
    assert collect_gold_rows(lake) == corner_shop.EXPECTED_DAILY_SALES_AFTER_MERGE
    totals = medallion.control_totals(lake).where("layer != 'bronze'").select("amount")
    assert collect_multiset(totals) == {(110.9,): 3}
    assert bool(january_files) == by_month and january_files <= list_data_files(
        lake.root
    )


@pytest.mark.parametrize("orders_first", [False, True])
def test_merge_matches_full_rebuild_and_skips_unaffected_partitions(
    lake, source, messages, orders_first
):
    medallion.build_medallion(lake, source, by_month=True)
    january_files = list_data_files(
        f"{lake.folder('silver', 'sales')}/order_month=2024-01-01"
    )
    if orders_first:
        refresh.upsert_orders(lake, messages[0])
    with out_of_reach(set() if orders_first else january_files):
        refresh.merge_changes(lake, *messages)
    assert collect_gold_rows(lake) == corner_shop.EXPECTED_DAILY_SALES_AFTER_MERGE
    merged_rows = collect_gold_rows(lake, "sales_by_category")
    assert merged_rows == sorted(medallion.publish_sales_by_category(lake).collect())


def test_upsert_ignores_stale_message_in_later_batch(lake, source, messages, frame):
    medallion.extract_all(lake, source)
    refresh.upsert_orders(lake, messages[0])
    stale_df = frame(
        messages[0].schema, (9, datetime(2024, 4, 1), 3, 1, MARCH, "pendente")
    )
    merged_df = refresh.upsert_orders(lake, stale_df).where("order_id = 3")
    assert collect_multiset(merged_df) == {(3, 1, APRIL, "concluido", "kept"): 1}


def test_insert_row_generates_key_applies_defaults_and_enforces_constraints(source):
    writable_source = WritableCopy.scratch(source)
    now = datetime(2025, 1, 8)
    customer = dict.fromkeys(["name", "email", "city", "state"], "")
    assert insert_row(writable_source, "customers", customer, now) == 3
    assert (
        writable_source.read("customers").where("customer_id = 3").first().created_at
        == now
    )
    assert source.read("customers").count() == 2
    order = {"customer_id": 3, "order_date": APRIL, "status": "pendente"}
    for overrides, expected_error in [
        ({"customer_id": 4}, "customers has no customer_id 4"),
        ({"status": None}, "requires a value"),
        ({"order_id": 1}, "takes no value"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            insert_row(writable_source, "orders", order | overrides)
    assert insert_row(writable_source, "orders", order) == 5


def test_built_and_redefined_tables_use_zstd_compression(lake, source):
    def get_codecs() -> set[str]:
        footers = map(pq.read_metadata, list_data_files(lake.root))
        return {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }

    medallion.build_medallion(lake, source)
    assert get_codecs() == {"ZSTD"}
    lake.run_sql(*queries.LENIENT_SALES_SCRIPT)
    assert get_codecs() == {"ZSTD"}


def test_partitioning_sales_by_month_adds_no_shuffle(spark, lake, source):
    medallion.extract_all(lake, source)
    baseline_count = count_shuffled_rows(spark, lambda: medallion.publish_sales(lake))
    assert (
        count_shuffled_rows(spark, lambda: medallion.publish_sales(lake, by_month=True))
        == baseline_count
    )


def test_merge_does_not_shuffle_unaffected_days_in_partition(spark, lake, frame):
    order_date_expr = "DATE '2024-03-01' + int(id % 25) AS order_date"
    orders = spark.range(5_000).selectExpr(
        "id AS order_id", "1L AS customer_id", order_date_expr, "'' status"
    )
    lake.store(
        medallion.partition_by_month(orders), "bronze", "orders", medallion.MONTH_COLUMN
    )
    updates_df = frame(orders.schema, (3, 1, APRIL, "pendente"))
    affected_dates = [date(2024, 3, 4), APRIL]
    rewrite = partial(
        refresh._replace_orders,
        lake,
        "bronze",
        "orders",
        updates_df,
        updates_df,
        affected_dates,
    )
    assert 0 < count_shuffled_rows(spark, rewrite) < 500
    status_counts = lake.table("bronze", "orders").groupBy("status").count()
    assert dict(status_counts.collect()) == {"": 4_999, "pendente": 1}
