"""Staging: select, clean and type the raw exports.

Typing means blank text becomes NULL and the rest is cast strictly: text that
does not convert fails the job instead of turning into NULL. Staging never
filters, trims or deduplicates, so every raw row has exactly one staged row
(products may gain rows when a category is translated twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import MONEY, blank_to_null, strict_cast, typed


def stg_customers(customers: DataFrame) -> DataFrame:
    """Customers with the state upper-cased; the zip prefix is dropped."""
    return customers.select(
        blank_to_null("customer_id").alias("customer_id"),
        blank_to_null("customer_unique_id").alias("customer_unique_id"),
        blank_to_null("customer_city").alias("customer_city"),
        F.upper(blank_to_null("customer_state")).alias("customer_state"),
    )


def stg_orders(order_headers: DataFrame) -> DataFrame:
    """Orders with typed purchase, delivery and estimated delivery times.

    Approval and carrier times are dropped without being parsed.
    """
    return order_headers.select(
        blank_to_null("order_id").alias("order_id"),
        blank_to_null("customer_id").alias("customer_id"),
        blank_to_null("order_status").alias("order_status"),
        typed("order_purchase_timestamp", "timestamp_ntz").alias("purchased_at"),
        typed("order_delivered_customer_date", "timestamp_ntz").alias("delivered_at"),
        typed("order_estimated_delivery_date", "timestamp_ntz").alias("estimated_at"),
    )


def stg_order_items(order_items: DataFrame) -> DataFrame:
    """Item lines with typed line number, price and freight.

    The line number is cast without blank handling, so an empty one fails.
    """
    return order_items.select(
        blank_to_null("order_id").alias("order_id"),
        strict_cast("order_item_id", "int", "order_item_id").alias("item_id"),
        blank_to_null("product_id").alias("product_id"),
        blank_to_null("seller_id").alias("seller_id"),
        typed("price", MONEY).alias("price"),
        typed("freight_value", MONEY).alias("freight"),
    )


def stg_products(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Products with the category resolved to its English name when translated, and typed weight.

    Every translation row with the same local name matches (case-sensitive),
    so a name listed twice doubles its products; the category is the first
    non-blank of English name, local name and 'unknown'. The translation table
    has a fixed size, so the planner broadcasts it by its size statistics.
    """
    translation = category_translation.select(
        F.col("product_category_name").alias("_local"),
        F.col("product_category_name_english").alias("_english"),
    )
    joined = products.join(translation, products["product_category_name"] == translation["_local"], "left")
    return joined.select(
        blank_to_null(products["product_id"]).alias("product_id"),
        F.coalesce(
            blank_to_null("_english"),
            blank_to_null(products["product_category_name"]),
            F.lit("unknown"),
        ).alias("category"),
        typed("product_weight_g", MONEY).alias("weight_g"),
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with the state upper-cased; the zip prefix is dropped."""
    return sellers.select(
        blank_to_null("seller_id").alias("seller_id"),
        blank_to_null("seller_city").alias("seller_city"),
        F.upper(blank_to_null("seller_state")).alias("seller_state"),
    )


def stg_payments(payments: DataFrame) -> DataFrame:
    """Payment rows with typed installments and value; the sequence number is dropped."""
    return payments.select(
        blank_to_null("order_id").alias("order_id"),
        blank_to_null("payment_type").alias("payment_type"),
        typed("payment_installments", "int").alias("installments"),
        typed("payment_value", MONEY).alias("payment_value"),
    )


def stg_reviews(reviews: DataFrame, *texts: str) -> DataFrame:
    """Review rows with typed score and times; title and message are dropped unless named in ``texts``."""
    return reviews.select(
        blank_to_null("review_id").alias("review_id"),
        blank_to_null("order_id").alias("order_id"),
        typed("review_score", "int").alias("score"),
        typed("review_creation_date", "timestamp_ntz").alias("created_at"),
        typed("review_answer_timestamp", "timestamp_ntz").alias("answered_at"),
        *texts,
    )
