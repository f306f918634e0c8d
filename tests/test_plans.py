"""Test the query plan properties that jobs need to scale to large and skewed tables."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.analytics import queries as reports
from terrace.operators import task_size
from terrace.operators.skew import prepare_skew_join
from terrace.plans.medallion import sales_by_day
from terrace.quality import queries as checks
from terrace.session import SKEW_SETTINGS, with_task_limits
from terrace.shop import Shop
from tests.support import data_dir, collect_stage_metrics


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        reports.sales_by_place_rollup,
        reports.sales_while_out_of_stock,
        reports.stock_month_end_value,
        reports.cancellation_rates,
        checks.orphan_files,
        checks.table_drop_impact,
        checks.check_foreign_keys,
    ],
)
def test_queries_require_no_broadcast_or_cartesian_join(
    spark, small_dir, setting, plan_of, query
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search("Broadcast|Cartesian", plan_of(query(spark, small_dir)))


def test_ranking_applies_window_group_limit_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(reports.top_products_per_category(spark, small_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.fixture
def lopsided_shop(spark, setting) -> Shop:
    """Return a shop with a third of all lines in one order, scaling AQE thresholds to the data."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shop = Shop.from_extracts(spark, data_dir("sf0.01"))
    hot_key = F.when(F.col("order_item_id") % 3 == 0, shop.sales().first().order_id)
    skewed_items = shop.order_items.withColumn(
        "order_id", hot_key.otherwise(F.col("order_id"))
    )
    # AQE splits skewed partitions by map task, and one small file would produce only one task.
    return replace(shop, order_items=skewed_items.repartition(8))


def test_prepare_skew_join_splits_hot_key_in_join_with_own_aggregate(
    lopsided_shop, plan_of
):
    totals = lopsided_shop.order_items.groupBy("order_id").count()
    for right_df, expect_split in (
        (totals, False),
        (prepare_skew_join(totals, "order_id"), True),
    ):
        joined_df = lopsided_shop.order_items.join(right_df, "order_id")
        joined_df.collect()
        assert ("skew=true" in plan_of(joined_df)) == expect_split


def test_sales_by_day_uses_skew_join_for_hot_order_id(lopsided_shop, plan_of):
    daily_sales = sales_by_day(lopsided_shop.sales())
    daily_sales.collect()
    assert re.search(r"Join\(skew=true\) \[order_id", plan_of(daily_sales))


def test_skew_defaults_apply_without_overriding_explicit_config(spark):
    session, (explicit_key, *unset_keys) = spark.newSession(), SKEW_SETTINGS
    session.conf.set(explicit_key, "false")
    for key in unset_keys:
        session.conf.unset(key)
    with_task_limits(session)
    assert session.conf.get(explicit_key) == "false"
    assert all(session.conf.get(key) == SKEW_SETTINGS[key] for key in unset_keys)


def test_shuffled_text_is_compressed(spark):
    digests = spark.range(20_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("text")
    )
    stages = collect_stage_metrics(spark, digests.repartition("text").collect)
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 20_000 * 48


def test_sales_status_column_is_not_shuffled(spark, corner_dir, setting, plan_of):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    sales = Shop.from_extracts(spark, corner_dir).sales()
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan_of(sales, "formatted"))
    assert exchange_inputs and not any(
        "status" in columns for columns in exchange_inputs
    )
    assert {row.status for row in sales.collect()} == {"concluido"}


def test_small_tasks_temporarily_increases_parallelism_for_large_input(
    spark, lake, setting, monkeypatch
):
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    monkeypatch.setattr(task_size, "TASK_BYTES", 2**14)
    keys_df = lake.store(
        spark.range(40_000).select(F.xxhash64("id").alias("key")), "bronze", "keys"
    )
    original_conf = spark.conf.getAll
    with task_size.small_tasks(keys_df):
        assert keys_df.distinct().rdd.getNumPartitions() > 16
    assert spark.conf.getAll == original_conf
