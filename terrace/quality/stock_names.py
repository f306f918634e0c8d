"""Audit and repair product names, the only join key between stock rows and products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.text import normalize_text
from terrace.operators.edit_distance import edit_distance_join
from terrace.operators.extremes import first_per_key
from terrace.scratch import materialize
from terrace.session import map_concurrently


def audit_names(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Find stock names that the valuation join drops (`unmatched`) or fans out (`ambiguous`)."""
    product_counts = products.groupBy(F.col("name").alias("produto")).count()
    match_count = F.zeroifnull("count")
    return (
        _aggregate_stock_by_name(stock)
        .join(product_counts, "produto", "left")
        .where(match_count != 1)
        .select(
            "produto",
            F.when(match_count == 0, "unmatched")
            .otherwise("ambiguous")
            .alias("problem"),
            match_count.alias("product_matches"),
            "sheet_rows",
            "units",
        )
    )


def find_unmatched_names(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Return each `produto` that matches no product name, with its `sheet_rows` count."""
    product_names = products.select(F.col("name").alias("produto")).distinct()
    return (
        _aggregate_stock_by_name(stock)
        .drop("units")
        .join(product_names, "produto", "left_anti")
    )


def repair_names(
    stock: DataFrame, products: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Normalize and fuzzy match unmatched names to the closest product within `max_distance`."""
    unmatched = find_unmatched_names(stock, products).select(
        "produto", normalize_text("produto").alias("query")
    )
    product_lookup = products.select(normalize_text("name").alias("name"), "product_id")
    product_lookup = product_lookup.groupBy("name").agg(
        F.min("product_id").alias("product_id")
    )
    unmatched, product_lookup = map_concurrently(
        stock.sparkSession, materialize, [unmatched, product_lookup]
    )

    # Most names differ only in case, accents or whitespace, so they can skip the fuzzy join.
    queries = unmatched.select("query").distinct()
    is_exact_match = F.col("query") == F.col("name")
    exact_matches = queries.join(
        product_lookup.select("name"), is_exact_match
    ).withColumn("distance", F.lit(0))
    fuzzy_matches = edit_distance_join(
        queries.join(product_lookup, is_exact_match, "left_anti"),
        product_lookup.select("name"),
        max_distance,
    )
    candidates = (
        exact_matches.unionByName(fuzzy_matches)
        .join(product_lookup, "name")
        .drop("name")
    )
    best_matches = first_per_key(candidates, ["query"], ["distance", "product_id"])
    return unmatched.join(best_matches, "query", "left").select(
        "produto", "product_id", "distance"
    )


def _aggregate_stock_by_name(stock: DataFrame) -> DataFrame:
    return (
        stock.where(F.col("produto").isNotNull())
        .groupBy("produto")
        .agg(F.count("*").alias("sheet_rows"), F.sum("estoque_atual").alias("units"))
    )
