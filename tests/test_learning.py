"""Test model accuracy on holdout data and check for data leakage."""

from collections import defaultdict
from dataclasses import replace
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from terrace.learning import queries
from terrace.learning.cancellations import score_orders
from terrace.learning.categories import assign_categories
from terrace.learning.forecast import forecast_orders
from terrace.plans.expected import SALES_CTE
from terrace.shop import CANCELLED, COMPLETED, Shop
from tests.support import collect_multiset, data_dir, count_shuffled_rows, run_duckdb

ORDER_AGE_SQL = "(SELECT max(order_date) FROM shop_orders) - order_date"


@pytest.fixture(scope="module")
def large_dir() -> str:
    return data_dir("sf0.1")


def query_sales(input_dir: str, query: str) -> pd.DataFrame:
    return run_duckdb(input_dir, f"WITH {SALES_CTE} {query}").to_pandas()


def test_forecast_outperforms_recent_mean_baseline(spark, large_dir):
    daily_orders = query_sales(
        large_dir,
        f"SELECT product_category, order_date, {ORDER_AGE_SQL} AS age, count(DISTINCT order_id) AS orders "
        "FROM sales GROUP BY 1, 2",
    )
    forecast = queries.forecast_category_orders(spark, large_dir).toArrow().to_pandas()
    forecast = forecast.merge(daily_orders, how="left").fillna({"orders": 0})
    assert (
        len(forecast)
        == 28 * daily_orders[daily_orders.age >= 28].product_category.nunique()
    )
    assert (forecast.actual_orders == forecast.orders).all()
    recent_means = (
        daily_orders[daily_orders.age.between(28, 55)]
        .groupby("product_category")
        .orders.sum()
        / 28
    )
    baseline = forecast.product_category.map(recent_means).fillna(0)
    absolute_error = (forecast.forecast_orders - forecast.orders).abs().sum()
    assert absolute_error <= 0.8 * (baseline - forecast.orders).abs().sum()


def test_holdout_sales_do_not_leak_into_forecast(spark, awkward_dir):
    shop = Shop.from_extracts(spark, awkward_dir)
    as_of_date = shop.latest_order_date()
    train_df = shop.sales().where(
        F.col("order_date") <= as_of_date - timedelta(days=28)
    )
    with_holdout, without_holdout = (
        collect_multiset(forecast_orders(df, as_of_date).drop("actual_orders"))
        for df in (shop.sales(), train_df)
    )
    assert with_holdout == without_holdout
    assert all(0 <= forecast < np.inf for *_, forecast in with_holdout)


def test_cancellation_risk_meets_auc_threshold(spark, large_dir):
    scored = queries.cancellation_risk(spark, large_dir).toArrow().to_pandas()
    holdout_sql = f"FROM shop_orders WHERE {ORDER_AGE_SQL} < 90 AND status IN ('{COMPLETED}', '{CANCELLED}')"
    assert sorted(scored.order_id) == sorted(
        run_duckdb(large_dir, holdout_sql)["order_id"].to_pylist()
    )
    num_positive = scored.cancelled.sum()
    num_negative = (~scored.cancelled).sum()
    rank_sum = scored.risk.rank()[scored.cancelled].sum()
    roc_auc = (
        (rank_sum - num_positive * (num_positive + 1) / 2) / num_positive / num_negative
    )
    assert roc_auc >= 0.65


def test_holdout_labels_do_not_leak_into_risk_scores(spark, awkward_dir):
    shop = Shop.from_extracts(spark, awkward_dir)
    as_of_date = shop.latest_order_date()
    status = F.col("status")
    is_completed_holdout = (F.col("order_date") > as_of_date - timedelta(days=90)) & (
        status == COMPLETED
    )
    relabelled_df = shop.orders.withColumn(
        "status", F.when(is_completed_holdout, CANCELLED).otherwise(status)
    )
    risks, relabelled_risks = (
        dict(score_orders(shop_variant, as_of_date).drop("cancelled").collect())
        for shop_variant in (shop, replace(shop, orders=relabelled_df))
    )
    assert risks and risks == pytest.approx(relabelled_risks)
    assert all(0 <= risk <= 1 for risk in risks.values())


def get_purchases_by_customer(input_dir: str, condition: str) -> dict[int, set[int]]:
    purchases = query_sales(
        input_dir, f"SELECT customer_id, product_id FROM sales WHERE {condition}"
    )
    return purchases.groupby("customer_id").product_id.agg(set).to_dict()


def get_validated_recommendations(spark, input_dir: str) -> dict[int, list[int]]:
    history = get_purchases_by_customer(input_dir, f"{ORDER_AGE_SQL} >= 90")
    candidates = set().union(*history.values())
    recommendations = defaultdict(list)
    rows = queries.product_recommendations(spark, input_dir).collect()
    for customer, rank, product in sorted(rows):
        assert product in candidates and product not in (
            *history[customer],
            *recommendations[customer],
        )
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    assert all(
        len(recommendations[key]) == min(5, len(candidates) - len(purchased))
        for key, purchased in history.items()
    )
    return recommendations


@pytest.mark.parametrize("ranking_head", [4096, 6])
def test_recommends_remaining_products_when_most_are_already_purchased(
    spark, awkward_dir, monkeypatch, ranking_head
):
    monkeypatch.setattr("terrace.learning.recommendations.RANKING_HEAD", ranking_head)
    assert get_validated_recommendations(spark, awkward_dir)


def test_recommendation_hit_rate_exceeds_popularity_baseline(spark, large_dir):
    recommendations = get_validated_recommendations(spark, large_dir)
    history = get_purchases_by_customer(large_dir, f"{ORDER_AGE_SQL} >= 90")
    holdout = get_purchases_by_customer(large_dir, f"{ORDER_AGE_SQL} < 90")
    buyer_counts = pd.Series(
        [product for purchased in history.values() for product in purchased]
    ).value_counts()
    ranked_products = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer in history.keys() & holdout.keys():
        best_sellers = islice(
            (p for p in ranked_products if p not in history[customer]), 5
        )
        baseline_hits += not holdout[customer].isdisjoint(best_sellers)
        hits += not holdout[customer].isdisjoint(recommendations[customer])
    assert hits > baseline_hits


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    buyers = queries.customer_segments(spark, large_dir).toArrow().to_pandas()
    features = np.column_stack(
        [
            buyers.recency_days,
            np.log1p(buyers.num_pedidos),
            np.log1p(buyers.receita.clip(lower=0)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(buyers.segment) == set(range(6))
    centroids = np.stack(
        [features[buyers.segment == segment].mean(axis=0) for segment in range(6)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert ((features - centroids[buyers.segment]) ** 2).sum() <= 0.25 * (
        features**2
    ).sum()
    assert (nearest_centroid == buyers.segment).mean() >= 0.95


def test_category_accuracy_on_holdout_products(spark, large_dir):
    products = Shop.from_extracts(spark, large_dir).products
    is_holdout = F.abs(F.hash("name")) % 5 == 0
    holdout_by_name = products.where(is_holdout).groupBy(F.col("name").alias("produto"))
    predictions = assign_categories(
        holdout_by_name.agg(F.min("category").alias("true")),
        products.where(~is_holdout),
    )
    assert np.mean([row.categoria == row.true for row in predictions.collect()]) >= 0.8


def test_assign_categories_ignores_case_and_whitespace_and_handles_unknown_tokens(
    frame,
):
    rows = [("Vaso azul", "Jardim"), ("Copo azul", "Cozinha"), ("Prato", "Cozinha")]
    names = frame("produto string", ("  VASO ",), ("vaso",), ("",), ("🍞",))
    products = frame("name string, category string", *rows)
    predictions = dict(assign_categories(names, products).collect())
    assert predictions == {
        "  VASO ": "Jardim",
        "vaso": "Jardim",
        "": "Cozinha",
        "🍞": "Cozinha",
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.forecast_category_orders,
        queries.cancellation_risk,
        queries.product_recommendations,
        queries.customer_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_forecast_includes_inactive_category_without_shuffling_old_orders(spark):
    order_date_expr = "DATE '2020-01-01' + int(id % 700) AS order_date"
    sales = spark.range(20_000).selectExpr(
        "id AS order_id", "'A' AS product_category", order_date_expr
    )
    rows = []
    shuffled_row_count = count_shuffled_rows(
        spark, lambda: rows.extend(forecast_orders(sales, date(2024, 12, 31)).collect())
    )
    assert [(row[0], *row[2:]) for row in rows] == [("A", 0, 0.0)] * 28
    assert shuffled_row_count < 1_000
