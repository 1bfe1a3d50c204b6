"""Sales by month, customer state and category with all subtotals, and buyer numbers that can be combined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import month_start, total
from marketlens.operators.marts import delivered_category_items

GROUPS = ("month", "customer_state", "category")

# Buyer summaries keep 2 ** 14 numbers at most: a standard error of 0.8 %.
_SUMMARY_BITS = 14


def sales_subtotals(fact_order_items: DataFrame, dim_products: DataFrame, fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Delivered item sales for every combination of the three groups, from single cells to the grand total.

    ``by_month``, ``by_state`` and ``by_category`` tell which columns a row is
    grouped by; the others are NULL. ``buyers`` is a summary of the people who
    bought: ``combined_buyers`` estimates their number over any rows together.
    Items are read once, for the finest groups; all others are made from those.
    """
    customers = dim_customers.select("customer_id", "customer_state", "customer_unique_id")
    orders = fact_orders.join(customers, "customer_id")
    items = delivered_category_items(fact_order_items, dim_products, fact_orders)
    items = items.join(orders.select("order_id", "customer_state", "customer_unique_id"), "order_id")
    finest = items.groupBy(month_start("purchase_date").alias("month"), "customer_state", "category").agg(
        total("price").alias("revenue"),
        F.count("*").alias("items"),
        F.hll_sketch_agg("customer_unique_id", F.lit(_SUMMARY_BITS)).alias("buyers"),
    )
    every = finest.cube(*GROUPS).agg(
        *((F.grouping(column) == 0).alias(f"by_{column.removeprefix('customer_')}") for column in GROUPS),
        total("revenue").alias("revenue"),
        F.sum("items").alias("items"),
        F.hll_union_agg("buyers").alias("buyers"),
    )
    return every.select("by_month", "by_state", "by_category", *GROUPS, "revenue", "items", "buyers")


def combined_buyers(subtotals: DataFrame, *by: str) -> DataFrame:
    """The estimated number of different buyers in the given rows together, or for each value of ``by``."""
    return subtotals.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers_estimate"))
