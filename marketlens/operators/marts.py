"""Serving marts: the wide order table and the sales and delivery aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import flag_to_int, mean_of_decimal, month_start, ratio, total
from marketlens.operators.matching import with_digests
from marketlens.schemas import DELIVERED


def delivered(df: DataFrame) -> DataFrame:
    """Rows whose ``order_status`` is exactly 'delivered' (case-sensitive)."""
    return df.where(F.col("order_status") == F.lit(DELIVERED))


def orders_enriched(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Wide order table, all statuses: the order fact plus the buyer person, state and city.

    ``on_time`` becomes 1, 0 or NULL. The join is on digests of ``customer_id``,
    which the wide table doesn't hold.
    """
    customers = dim_customers.select("customer_id", "customer_unique_id", "customer_state", "customer_city")
    return enriched_columns(with_digests(fact_orders, "customer_id").join(with_digests(customers, "customer_id"), "customer_id", "inner"))


ENRICHED_COLUMNS = (
    "order_id",
    "purchase_date",
    "order_status",
    "customer_unique_id",
    "customer_state",
    "customer_city",
    "revenue",
    "freight",
    "item_count",
    "payment_value",
    "payment_type",
    "installments",
    "delivery_days",
    "on_time",
    "avg_score",
)


def enriched_columns(orders_with_buyer: DataFrame) -> DataFrame:
    """The wide order table's columns from order-fact rows that carry their buyer's columns."""
    return orders_with_buyer.select(
        *[flag_to_int(c).alias(c) if c == "on_time" else F.col(c) for c in ENRICHED_COLUMNS]
    )


def daily_sales(fact_orders: DataFrame) -> DataFrame:
    """Delivered orders per purchase date: orders, revenue, freight, items and average order value.

    Orders without items count in the denominator; days without sales are absent.
    """
    return (
        delivered(fact_orders)
        .groupBy("purchase_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum("freight").alias("freight"),
            F.sum("item_count").alias("item_count"),
        )
        .select("purchase_date", "orders", "revenue", "freight", "item_count", ratio("revenue", "orders").alias("avg_order_value"))
    )


def delivered_category_items(fact_order_items: DataFrame, dim_products: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Item fact rows with their product category and delivered order's measures.

    Every matching product row joins, so a repeated product row repeats items
    here as it does in the item fact.
    """
    orders = delivered(fact_orders).select("order_id", "purchase_date", "avg_score")
    return fact_order_items.join(dim_products.select("product_id", "category"), "product_id", "inner").join(
        orders, "order_id", "inner"
    )


def category_sales(fact_order_items: DataFrame, dim_products: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Delivered item sales per category: revenue, distinct orders, mean price and item-weighted mean order score.

    ``orders`` is an exact distinct count, so categories do not add up.
    """
    items = with_digests(fact_order_items.select("order_id", "product_id", "price"), "order_id", "product_id")
    items = delivered_category_items(items, with_digests(dim_products, "product_id"), with_digests(fact_orders, "order_id"))
    return items.groupBy("category").agg(
        total("price").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        mean_of_decimal("price").alias("avg_price"),
        F.avg("avg_score").alias("avg_score"),
    )


def delivery_performance(orders_enriched_df: DataFrame) -> DataFrame:
    """Delivery time and on-time rate by customer state and purchase month, delivered orders with a duration."""
    rows = delivered(orders_enriched_df).where(F.col("delivery_days").isNotNull())
    return rows.groupBy("customer_state", month_start("purchase_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg("on_time").alias("on_time_rate"),
    )
