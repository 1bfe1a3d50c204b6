"""Dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """Customer dimension on the natural key ``customer_id``; nothing is deduplicated."""
    return stg_customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Product dimension with the resolved category and weight."""
    return stg_products.select("product_id", "category", "weight_g")


def dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    """Seller dimension."""
    return stg_sellers.select("seller_id", "seller_city", "seller_state")


def dim_date(stg_orders: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last purchase date, inclusive, any status.

    The span comes from one global min/max aggregate (partial per partition);
    the calendar itself is bounded by the number of days in the span.
    """
    purchase_day = F.col("purchased_at").cast("date")
    bounds = stg_orders.agg(F.min(purchase_day).alias("first_day"), F.max(purchase_day).alias("last_day"))
    days = bounds.where(F.col("first_day").isNotNull()).select(
        F.explode(F.sequence("first_day", "last_day")).alias("day")
    )
    return days.select(
        "day",
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        F.quarter("day").alias("quarter"),
        F.date_format("day", "EEEE").alias("weekday_name"),
    )
