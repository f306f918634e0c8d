"""Check that approximate results match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from terrace.analytics import queries
from terrace.analytics.sketches import QUANTILES, estimate_best_sellers
from terrace.plans.expected import SALES_CTE
from terrace.quality.queries import column_profiles
from tests.support import data_dir, read_input_rows, run_duckdb


@pytest.fixture(params=["supplied", "awkward", "empty"])
def folder(request) -> str:
    is_supplied = request.param == "supplied"
    return (
        data_dir("sf0.01")
        if is_supplied
        else request.getfixturevalue(f"{request.param}_dir")
    )


def query_sales(input_dir: str, query: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_duckdb(input_dir, f"WITH {SALES_CTE} {query}").to_pylist()
    ]


def test_distinct_buyers(spark, folder):
    exact_rows = query_sales(
        folder,
        "SELECT product_category, period, count(*), count(DISTINCT customer_id) "
        "FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period FROM sales) "
        "GROUP BY ALL",
    )
    estimates = queries.approx_distinct_buyers(spark, folder).collect()
    for estimate, expected in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate.buyers == pytest.approx(expected[3], rel=0.05, abs=2)


def test_order_value_quantiles(spark, folder):
    exact_rows = query_sales(
        folder,
        "SELECT date_trunc('month', order_date)::DATE, list(value ORDER BY value) FROM ("
        "SELECT order_id, order_date, sum(item_total)::DOUBLE AS value FROM sales GROUP BY ALL"
        ") GROUP BY ALL",
    )
    estimates = queries.approx_order_value_quantiles(spark, folder).collect()
    for row, (month, values) in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert (row.order_month, row.num_pedidos) == (month, len(values))
        for name, quantile in QUANTILES.items():
            value = row[name]
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1
                for rank in ranks
            )


def test_best_sellers(spark, folder):
    exact_counts = dict(
        query_sales(folder, "SELECT product_id, count(*) FROM sales GROUP BY ALL")
    )
    line_count = sum(exact_counts.values())
    estimates = dict(
        queries.approx_best_sellers(spark, folder).drop("product_name").collect()
    )
    assert {
        product
        for product, count in exact_counts.items()
        if count >= 0.002 * line_count
    } <= estimates.keys()
    for product, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[product])
            <= 0.001 * line_count
            <= exact_counts[product]
        )


def test_finds_best_seller_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = "CASE WHEN id % 500 = 0 THEN 0 WHEN id % 1003 = 1 THEN 1 ELSE id END AS product_id"
    sales = spark.range(500_000).selectExpr(product_id_expr)
    products = spark.range(500_000).selectExpr("id AS product_id", "'' AS name")
    [(product, _, estimate)] = estimate_best_sellers(sales, products).collect()
    assert product == 0 and abs(estimate - 1000) <= 500


def test_column_profiles(spark, awkward_dir):
    profiles = (
        column_profiles(spark, awkward_dir).where("table_name = 'stock_feed'").collect()
    )
    rows = read_input_rows(awkward_dir, "stock_feed")
    assert [profile.column_name for profile in profiles] == list(rows[0])
    for profile in profiles:
        values = [
            row[profile.column_name]
            for row in rows
            if row[profile.column_name] is not None
        ]
        values_or_lengths = [
            len(value) if profile.data_type == "varchar" else value for value in values
        ]
        assert (profile.row_count, profile.null_count) == (
            len(rows),
            len(rows) - len(values),
        )
        parse = datetime.fromisoformat if profile.data_type == "timestamp" else int
        assert (parse(profile.lowest), parse(profile.highest)) == (
            min(values_or_lengths),
            max(values_or_lengths),
        )
        assert profile.distinct_values == pytest.approx(len(set(values)), rel=0.03)
