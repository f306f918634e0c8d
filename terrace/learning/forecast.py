"""Forecast daily orders per category as a recent level times a day-of-week seasonal factor."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.operators.task_size import small_tasks
from terrace.scratch import materialize

HORIZON_DAYS = 28
# Days above this multiple of their weekday's typical order count are treated as campaign days.
CAMPAIGN_FACTOR = 1.6


def forecast_orders(
    sales: DataFrame,
    end_date: date,
    horizon: int = HORIZON_DAYS,
    seasonality_days: int = 182,
    level_days: int = 28,
) -> DataFrame:
    """Forecast the `horizon` days ending on `end_date` from earlier sales, alongside actuals.

    Weekly seasonality is estimated from the last `seasonality_days` and the level from the last
    `level_days`. Seasonality is pooled across categories, which keeps it stable for small ones.
    Campaign days and days the shop was closed are not predictive and are excluded from the level.
    """
    start_date = end_date - timedelta(days=horizon - 1)
    daily = _count_daily_orders(
        sales, since=start_date - timedelta(days=seasonality_days)
    )
    history = daily.where(F.col("order_date") < start_date)
    age = F.datediff(F.lit(start_date), "order_date")
    weekday = F.weekday("order_date")

    totals = history.where(age <= seasonality_days).groupBy(
        "order_date", weekday.alias("weekday")
    )
    totals = totals.agg(F.sum("actual_orders").alias("orders"))
    seasonality = totals.groupBy("weekday").agg(F.median("orders").alias("usual"))
    recent = totals.where(age <= level_days).join(seasonality, "weekday")
    recent = recent.withColumn("ratio", F.col("orders") / F.col("usual"))
    median_ratio = recent.agg(F.median("ratio")).scalar()
    baseline_days = materialize(
        recent.where(F.col("ratio") <= CAMPAIGN_FACTOR * median_ratio)
    )

    baseline_orders = F.sum(F.when(F.col("usual").isNotNull(), F.col("actual_orders")))
    levels = history.join(baseline_days, "order_date", "left").groupBy(
        "product_category"
    )
    levels = levels.agg(baseline_orders.alias("recent_orders"))
    share = F.try_divide("recent_orders", baseline_days.agg(F.sum("usual")).scalar())
    return (
        levels.select("product_category", share.alias("share"))
        .withColumn(
            "order_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .join(seasonality, weekday == F.col("weekday"), "left")
        .join(daily.where(age <= 0), ["product_category", "order_date"], "left")
        .select(
            "product_category",
            "order_date",
            F.zeroifnull("actual_orders").alias("actual_orders"),
            F.zeroifnull(F.col("share") * F.col("usual")).alias("forecast_orders"),
        )
    )


def _count_daily_orders(sales: DataFrame, since: date) -> DataFrame:
    """Count distinct orders per category and day.

    Older sales are only needed to keep their category in the output, so they collapse into one
    zero-order row dated the day before `since`. This avoids holding their order ids in memory.
    """
    is_old = F.col("order_date") < since
    day = F.when(is_old, F.lit(since - timedelta(days=1))).otherwise(
        F.col("order_date")
    )
    orders = F.count_distinct(F.when(~is_old, F.col("order_id"))).alias("actual_orders")
    with small_tasks(sales):
        return materialize(
            sales.groupBy("product_category", day.alias("order_date")).agg(orders)
        )
