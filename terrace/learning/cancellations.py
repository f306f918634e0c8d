"""Score the cancellation risk of recent orders with logistic regression."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.dates import truncate_to_day
from terrace.functions.money import sum_revenue
from terrace.operators.skew import prepare_skew_join
from terrace.scratch import materialize
from terrace.shop import CANCELLED, COMPLETED, Shop

SCORED_DAYS = 90
NEW_ACCOUNT_DAYS = 30
# Orders with more line items than this are wholesale, where risk stops growing with line count.
RETAIL_LINES = 10
# Prior weight, in orders, for smoothing a group's cancellation rate toward its parent group's.
PRIOR_ORDERS = {"state": 200, "customer_id": 8}


def score_orders(shop: Shop, end_date: date, days: int = SCORED_DAYS) -> DataFrame:
    """Predict `risk` for settled orders in the `days` up to `end_date`, training on earlier ones.

    To avoid leakage, features and model use `label` (null for scored orders), never `cancelled`.
    """
    orders = materialize(_get_settled_orders(shop, end_date - timedelta(days=days)))
    state_stats = materialize(_aggregate_labels(orders, "state"))
    (base_rate,) = state_stats.agg(F.try_divide(F.sum("_bad"), F.sum("_all"))).first()
    if base_rate in (None, 0, 1):
        risk = F.lit(0.5 if base_rate is None else base_rate)
        return orders.where("label IS NULL").select(
            "order_id", "cancelled", risk.alias("risk")
        )

    customer_stats = prepare_skew_join(
        _aggregate_labels(orders, "customer_id"), "customer_id"
    )
    encoded = _with_cancellation_rate(orders, state_stats, "state", F.lit(base_rate))
    encoded = _with_cancellation_rate(
        encoded, customer_stats, "customer_id", F.col("state_rate")
    )
    examples = materialize(
        encoded.select("order_id", "cancelled", "label", _build_features())
    )
    training = examples.dropna().withColumn(
        "features", array_to_vector(F.col("features"))
    )
    model = LogisticRegression(maxIter=30, regParam=1e-4, tol=1e-4).fit(training)
    # Score with a column expression, which benefits from codegen and avoids vector conversion.
    terms = (
        F.col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.tolist())
    )
    risk = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return examples.where("label IS NULL").select(
        "order_id", "cancelled", risk.alias("risk")
    )


def _get_settled_orders(shop: Shop, cutoff_date: date) -> DataFrame:
    lines = shop.order_items.groupBy("order_id")
    lines = lines.agg(
        F.count("*").alias("lines"), sum_revenue().cast("double").alias("value")
    )
    is_cancelled = F.col("status") == CANCELLED
    return (
        shop.orders.where(F.col("status").isin(COMPLETED, CANCELLED))
        .join(shop.customers, "customer_id", "left")
        .join(lines, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            F.coalesce("state", F.lit("")).alias("state"),
            F.datediff("order_date", truncate_to_day("created_at")).alias(
                "account_days"
            ),
            F.zeroifnull("lines").alias("lines"),
            F.zeroifnull("value").alias("value"),
            is_cancelled.alias("cancelled"),
            F.when(
                F.col("order_date") <= cutoff_date, is_cancelled.cast("double")
            ).alias("label"),
        )
    )


def _aggregate_labels(orders: DataFrame, key: str) -> DataFrame:
    return orders.groupBy(key).agg(
        F.sum("label").alias("_bad"), F.count("label").alias("_all")
    )


def _with_cancellation_rate(
    df: DataFrame, stats: DataFrame, key: str, prior_rate: Column
) -> DataFrame:
    """Add the smoothed historical cancellation rate per `key` (leave-one-out target encoding)."""
    cancelled_count = F.zeroifnull("_bad") - F.zeroifnull("label")
    labeled_count = F.col("_all") - F.col("label").isNotNull().cast("int")
    rate = (cancelled_count + PRIOR_ORDERS[key] * prior_rate) / (
        labeled_count + PRIOR_ORDERS[key]
    )
    return df.join(stats, key).withColumn(f"{key}_rate", rate).drop("_bad", "_all")


def _build_features() -> Column:
    def log_odds(rate_col: str) -> Column:
        return F.log(F.col(rate_col) / (1 - F.col(rate_col)))

    features = [
        F.least("lines", F.lit(RETAIL_LINES)),
        F.col("lines") == 0,
        F.col("lines") > RETAIL_LINES,
        F.log1p(F.greatest("value", F.lit(0))),
        F.coalesce(F.col("account_days") < NEW_ACCOUNT_DAYS, F.lit(False)),
        log_odds("state_rate"),
        log_odds("customer_id_rate"),
    ]
    return F.array(*(feature.cast("double") for feature in features)).alias("features")
