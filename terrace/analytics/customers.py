"""Customer purchasing reports. Each `orders` argument is the output of `Shop.order_totals`."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.dates import truncate_to_month, calendar_months_between
from terrace.functions.money import MONEY
from terrace.operators.ordering import with_running_totals
from terrace.scratch import materialize

SCORE_LEVELS = 5


def build_customer_profiles(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Return days since the last sale, order count and exact revenue for each buyer."""
    buyer_totals = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_sale"),
        F.count("*").alias("num_pedidos"),
        F.sum("amount").alias("receita"),
    )
    recency = F.datediff(F.lit(as_of_date), "last_sale").alias("recency_days")
    return buyer_totals.select("customer_id", recency, "num_pedidos", "receita")


def compute_rfm_scores(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Score each buyer from 1 to 5 per RFM metric by the share of buyers ranked strictly lower."""
    profiles = materialize(build_customer_profiles(orders, as_of_date))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("num_pedidos"),
        "m_score": F.col("receita"),
    }
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, score, threshold in _compute_score_thresholds(profiles, metrics):
        scores[name] = F.when(metrics[name] >= F.lit(threshold), score).otherwise(
            scores[name]
        )
    return profiles.withColumns(scores).withColumn(
        "receita", F.col("receita").cast("double")
    )


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly buyers and retention per sign-up cohort, including months before sign-up."""
    cohorts = customers.select(
        "customer_id", truncate_to_month("created_at").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_months = orders.select(
        "customer_id", truncate_to_month("order_date").alias("month")
    ).distinct()
    months_since = calendar_months_between(F.col("cohort_month"), F.col("month")).alias(
        "months_since"
    )
    return (
        active_months.join(cohorts, "customer_id")
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("buyers"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "buyers")
        .withColumn("retention", F.col("buyers") / F.col("cohort_size"))
    )


def _compute_score_thresholds(
    profiles: DataFrame, metrics: Mapping[str, Column]
) -> list:
    """Return the minimum value for each score in ascending order, at most five rows per metric.

    All metrics are unpivoted and ranked in one pass over their distinct values. Each metric counts
    every buyer once, so the global rank modulo the buyer count is the rank within that metric.
    """
    buyer_count = max(profiles.count(), 1)
    stack_args = [
        arg
        for name, metric in metrics.items()
        for arg in (F.lit(name), metric.cast(MONEY))
    ]
    unpivoted = profiles.select(
        F.stack(F.lit(len(metrics)), *stack_args).alias("measure", "value")
    )
    histogram = unpivoted.groupBy("measure", "value").count()
    ranked = with_running_totals(
        histogram, ["measure", "value"], {"through": F.col("count")}
    )
    metric_rank = (F.col("through") - F.col("count")) % buyer_count
    score = 1 + F.call_function("div", SCORE_LEVELS * metric_rank, F.lit(buyer_count))
    return sorted(ranked.groupBy("measure", score).agg(F.min("value")).collect())
