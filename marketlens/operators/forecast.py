"""Forecasts of daily sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import ratio

HORIZON_DAYS = 28

# After so many days a sale counts half: for the level of all sales, which moves
# fast, and for the shares of categories, which are noisy and move slowly.
LEVEL_HALF_LIFE = 21
SHARE_HALF_LIFE = 90
# The days whose sales tell how weekdays differ.
WEEKDAY_DAYS = 84


def category_daily_revenue(fact_order_items: DataFrame, dim_products: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """``category, day, revenue`` of all items whose order and product are known, any status; days without sales are absent."""
    # A product listed twice must not count its sales twice.
    products = dim_products.groupBy("product_id").agg(F.min("category").alias("category"))
    days = fact_orders.select("order_id", F.col("purchase_date").alias("day"))
    sold = fact_order_items.select("order_id", "product_id", "price").join(products, "product_id").join(days, "order_id")
    return sold.groupBy("category", "day").agg(F.sum("price").cast("double").alias("revenue"))


def forecast_category_sales(daily: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Expected revenue of each category on each of the 28 days after ``as_of``: ``category, day, forecast_revenue``.

    Takes ``category, day, revenue`` and reads nothing after ``as_of``. The
    recent level of all sales is dealt to the categories by their longer-term
    shares and to the days by how weekdays differ. Categories without a sale up
    to ``as_of`` have no forecast.
    """
    as_of = as_of if isinstance(as_of, Column) else F.lit(as_of)
    past = daily.withColumns({"as_of": as_of, "age": F.datediff(as_of, "day")}).where("age >= 0")

    def faded(half_life: int) -> Column:
        return F.col("revenue") * F.pow(F.lit(0.5), F.col("age") / half_life)

    recent, weekday = F.col("age") < WEEKDAY_DAYS, F.weekday("day")
    by_weekday = [F.sum(F.when(recent & (weekday == i), F.col("revenue")).otherwise(0.0)).alias(f"d{i}") for i in range(7)]
    sums = past.groupBy("category").agg(
        F.first("as_of").alias("as_of"),
        F.max("age").alias("age"),
        F.sum(faded(LEVEL_HALF_LIFE)).alias("level"),
        F.sum(faded(SHARE_HALF_LIFE)).alias("share"),
        *by_weekday,
    )
    every = sums.agg(F.max("age").alias("oldest"), F.sum("level").alias("all_level"), F.sum("share").alias("all_share"), F.array(*(F.sum(f"d{i}") for i in range(7))).alias("weekdays"))

    # All weights since the first sale, as a geometric series.
    fade = 0.5 ** (1 / LEVEL_HALF_LIFE)
    weight = (1 - F.pow(F.lit(fade), F.col("oldest") + 1)) / (1 - fade)
    week = F.aggregate("weekdays", F.lit(0.0), lambda a, b: a + b)
    day = F.explode(F.sequence(F.date_add("as_of", 1), F.date_add("as_of", HORIZON_DAYS))).alias("day")
    rows = sums.select("category", "share", "as_of").join(F.broadcast(every)).select("*", day)
    pattern = F.coalesce(7 * ratio(F.get("weekdays", F.weekday("day")), week), F.lit(1.0))
    revenue = F.col("all_level") / weight * F.coalesce(ratio("share", "all_share"), F.lit(0.0)) * pattern
    return rows.select("category", "day", revenue.alias("forecast_revenue"))
