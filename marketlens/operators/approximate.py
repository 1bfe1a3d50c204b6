"""Approximate aggregates for dashboards that trade exactness for bounded memory.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are merged from per-partition partial states, so neither the
number of distinct values nor a hot group ever lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import month_start, total
from marketlens.operators.marts import delivered, delivered_category_items

# Relative standard deviation of the distinct-count sketches: about 1%, so
# estimates stay well within 5% of the exact count.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summaries: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_buyers_by_month(orders_enriched_df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per purchase month: exact orders and an estimate of distinct buying persons."""
    return orders_enriched_df.groupBy(month_start("purchase_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("buyers_estimate"),
    )


def approx_delivery_quantiles(orders_enriched_df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per customer state: delivered orders with a duration, and approximate p50, p90 and p99 delivery days."""
    rows = delivered(orders_enriched_df).where(F.col("delivery_days").isNotNull())
    quantiles = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy)
    summary = rows.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), quantiles.alias("q"))
    return summary.select(
        "customer_state",
        "orders",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_category_orders(
    fact_order_items: DataFrame, dim_products: DataFrame, fact_orders: DataFrame, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Per category: exact delivered item revenue and an estimate of its distinct orders.

    Unlike the exact distinct count this needs no second shuffle on
    (category, order): each partition ships one sketch per category.
    """
    items = delivered_category_items(fact_order_items, dim_products, fact_orders)
    return items.groupBy("category").agg(
        total("price").alias("revenue"),
        F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_estimate"),
    )
