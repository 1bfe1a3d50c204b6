"""Facts: per-order summaries, the order, item and review facts.

Children (items, payments, reviews) are summarised per order before they meet
the order rows, so several items, payments and reviews never multiply each
other; each summary is a hash aggregate with a map-side partial step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import surrogate_key, whole_days
from marketlens.operators.matching import inner_matches, key_digest, semi_matches, split_repeated, with_digests


def order_item_totals(stg_order_items: DataFrame) -> DataFrame:
    """Per order: summed prices, summed freight and number of item rows (all staged items)."""
    return stg_order_items.groupBy("order_id").agg(
        F.sum("price").alias("revenue"),
        F.sum("freight").alias("freight"),
        F.count(F.lit(1)).alias("item_count"),
    )


def order_payment_summary(stg_payments: DataFrame) -> DataFrame:
    """Per order: total paid, and the installment count and payment type found in the most rows.

    The two modes are chosen independently by row count; NULLs are ignored and
    a tie takes the smallest value (types compare as binary text).
    """
    return stg_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"),
        F.mode("installments", deterministic=True).alias("installments"),
        F.mode("payment_type", deterministic=True).alias("payment_type"),
    )


def order_review_score(stg_reviews: DataFrame) -> DataFrame:
    """Per order: mean score over all its review rows, before deduplication."""
    return stg_reviews.groupBy("order_id").agg(F.avg("score").alias("avg_score"))


def order_delivery_timing(stg_orders: DataFrame) -> DataFrame:
    """Staged orders plus whole days to delivery and to the estimate, and the on-time flag.

    ``on_time`` compares full timestamps, so delivery during the estimated day
    (estimates are at midnight) is late. Status is not consulted.
    """
    return stg_orders.select(
        "*",
        whole_days("purchased_at", "delivered_at").alias("delivery_days"),
        whole_days("purchased_at", "estimated_at").alias("estimated_days"),
        (F.col("delivered_at") <= F.col("estimated_at")).alias("on_time"),
    )


FACT_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "purchase_date",
    "order_status",
    "revenue",
    "freight",
    "item_count",
    "payment_value",
    "payment_type",
    "installments",
    "avg_score",
    "delivery_days",
    "estimated_days",
    "on_time",
)


BUYER_COLUMNS = ("customer_unique_id", "customer_state", "customer_city")


def fact_orders(
    timing: DataFrame,
    dim_customers: DataFrame,
    item_totals: DataFrame,
    payment_summary: DataFrame,
    review_score: DataFrame,
) -> DataFrame:
    """One row per order with a known customer, any status, with item, payment, review and delivery measures.

    The three per-order summaries join on ``order_id`` first, so they share one
    hash partitioning of the orders; the customer join comes last and leaves
    the result partitioned by ``customer_id``, ready for the customer
    attributes that the serving layer adds.
    """
    return orders_with_buyers(timing, dim_customers.select("customer_id"), item_totals, payment_summary, review_score)


def stored_fact_orders(
    timing: DataFrame,
    dim_customers: DataFrame,
    stg_order_items: DataFrame,
    stg_payments: DataFrame,
    stg_reviews: DataFrame,
) -> DataFrame:
    """The rows of ``fact_orders``, for a table that is stored: customers are matched by a first job of their own.

    Items, payments and reviews are summed up by digests of their order ids, which the result takes from the orders.
    """
    known = inner_matches(timing, dim_customers, "customer_id")
    items, payments, reviews = (with_digests(df, "order_id") for df in (stg_order_items, stg_payments, stg_reviews))
    summaries = (order_item_totals(items), order_payment_summary(payments), order_review_score(reviews))
    return _order_columns(reduce(_join_by_digest, summaries, known))


def _join_by_digest(orders: DataFrame, summary: DataFrame) -> DataFrame:
    summary = summary.withColumnRenamed("order_id", "_digest")
    return orders.join(summary, key_digest("order_id") == summary["_digest"], "left").drop("_digest")


def orders_with_buyers(
    timing: DataFrame,
    customers: DataFrame,
    item_totals: DataFrame,
    payment_summary: DataFrame,
    review_score: DataFrame,
) -> DataFrame:
    """The order fact's rows and columns, followed by whichever buyer columns ``customers`` carries.

    With ``customer_id`` unique among customers (a declared check), selecting
    the order-fact columns gives the order fact, and the buyer columns are
    those the wide order table adds; one customer join then serves both.
    """
    joined = (
        timing.join(item_totals, "order_id", "left")
        .join(payment_summary, "order_id", "left")
        .join(review_score, "order_id", "left")
        .join(customers, "customer_id", "inner")
    )
    return _order_columns(joined, *(c for c in customers.columns if c != "customer_id"))


def _order_columns(joined: DataFrame, *buyer: str) -> DataFrame:
    return joined.select(
        "order_id",
        "customer_id",
        F.col("purchased_at").cast("date").alias("purchase_date"),
        "order_status",
        F.coalesce("revenue", F.lit(0).cast("decimal(28,2)")).alias("revenue"),
        F.coalesce("freight", F.lit(0).cast("decimal(28,2)")).alias("freight"),
        F.coalesce("item_count", F.lit(0).cast("bigint")).alias("item_count"),
        F.coalesce("payment_value", F.lit(0).cast("decimal(28,2)")).alias("payment_value"),
        "payment_type",
        F.coalesce("installments", F.lit(0)).alias("installments"),
        "avg_score",
        "delivery_days",
        "estimated_days",
        "on_time",
        *buyer,
    )


def fact_order_items(stg_order_items: DataFrame, dim_products: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Staged items whose product and seller both exist, with an MD5 key over order id and line number.

    Inner joins keep the dimension multiplicity (a repeated product row repeats
    its items), which the uniqueness check then reports. The order's existence
    is not checked here; a relationship check reports such items. A hot seller
    or product is split across tasks by adaptive skew-join handling. The
    product join comes last, so the result stays partitioned by product and
    a following join to the products (for their category) moves no items.
    """
    items = stg_order_items.join(dim_sellers.select("seller_id"), "seller_id", "inner").join(
        dim_products.select("product_id"), "product_id", "inner"
    )
    return _item_columns(items)


def stored_fact_order_items(stg_order_items: DataFrame, dim_products: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """The rows of ``fact_order_items``, for a table that is stored: sellers and products are matched by first jobs of their own."""
    return _item_columns(inner_matches(inner_matches(stg_order_items, dim_sellers, "seller_id"), dim_products, "product_id"))


def _item_columns(items: DataFrame) -> DataFrame:
    return items.select(
        surrogate_key("order_id", "item_id").alias("item_key"),
        "order_id",
        "item_id",
        "product_id",
        "seller_id",
        "price",
        "freight",
    )


def _ascending_nulls_last(name: str) -> list:
    return [F.col(name).isNull().alias(f"{name}_missing"), F.col(name).alias(name)]


def dedup_reviews(stg_reviews: DataFrame, *others: str) -> DataFrame:
    """One row per ``review_id``: earliest created, then smallest order id, earliest answer, smallest score.

    The row also keeps the columns ``others``, which break further ties in their
    order. NULLs sort last in each field. The winner is the minimum of a struct that
    orders rows that way, which Spark aggregates partially on each partition
    before the shuffle: a review id repeated on many rows costs one row per
    partition, never a whole group in one task.
    """
    ordering = F.struct(
        *_ascending_nulls_last("created_at"),
        *_ascending_nulls_last("order_id"),
        *_ascending_nulls_last("answered_at"),
        *_ascending_nulls_last("score"),
        *(part for name in others for part in _ascending_nulls_last(name)),
    )
    winners = stg_reviews.groupBy("review_id").agg(F.min(ordering).alias("w"))
    return winners.select(
        "review_id",
        F.col("w.order_id").alias("order_id"),
        F.col("w.score").alias("score"),
        F.col("w.created_at").alias("created_at"),
        F.col("w.answered_at").alias("answered_at"),
        *(F.col(f"w.{name}").alias(name) for name in others),
    )


def fact_reviews(dedup: DataFrame, fact_orders_df: DataFrame) -> DataFrame:
    """Deduplicated reviews whose winning row names a known order, with whole days to the answer.

    Deduplication comes first, so a review whose winning row is an orphan is
    dropped even if another of its rows names a known order.
    """
    return _review_columns(dedup.join(fact_orders_df.select("order_id"), "order_id", "left_semi"))


def stored_fact_reviews(stg_reviews: DataFrame, fact_orders_df: DataFrame) -> DataFrame:
    """The rows of ``fact_reviews``, for a table that is stored: repeated reviews and unknown orders are found by first jobs."""
    single, repeated = split_repeated(stg_reviews, "review_id")
    winners = dedup_reviews(repeated)
    return _review_columns(semi_matches(single.select(*winners.columns).unionByName(winners), fact_orders_df, "order_id"))


def _review_columns(known: DataFrame) -> DataFrame:
    return known.select(
        "review_id",
        "order_id",
        "score",
        whole_days("created_at", "answered_at").alias("response_days"),
    )
