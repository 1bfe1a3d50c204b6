"""Report datasets behind the marketplace charts, and the published headline figures.

Every report aggregates in Spark and returns a small DataFrame; ranking
windows run only over such aggregated rows (one per category, state or
payment type), never over order-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import month_start, ratio
from marketlens.operators.marts import delivered


def monthly_revenue(daily_sales_df: DataFrame) -> DataFrame:
    """Delivered revenue and order count per purchase month, ascending, rolled up from daily sales."""
    return (
        daily_sales_df.groupBy(month_start("purchase_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
        .orderBy(F.asc_nulls_last("month"))
    )


def top_categories(category_sales_df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the highest delivered item revenue, ties by category."""
    return (
        category_sales_df.select("category", "revenue")
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category"))
        .limit(n)
    )


def state_revenue(orders_enriched_df: DataFrame) -> DataFrame:
    """Delivered revenue per customer state, a NULL state being one group."""
    return delivered(orders_enriched_df).groupBy("customer_state").agg(F.sum("revenue").alias("revenue"))


def top_states(orders_enriched_df: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` customer states with the most delivered revenue, ties by state with NULL last."""
    return (
        state_revenue(orders_enriched_df)
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("customer_state"))
        .limit(n)
    )


def delivery_histogram(orders_enriched_df: DataFrame, lo: int = 0, hi: int = 60) -> DataFrame:
    """Orders of any status per whole delivery day from ``lo`` to ``hi``, one row per day, 0 where none."""
    counts = (
        orders_enriched_df.where(F.col("delivery_days").between(lo, hi))
        .groupBy("delivery_days")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    days = orders_enriched_df.sparkSession.range(lo, hi + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("delivery_days")
    )
    return (
        days.join(counts, "delivery_days", "left")
        .select("delivery_days", F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"))
        .orderBy("delivery_days")
    )


def delivery_median(orders_enriched_df: DataFrame, lo: int = 0, hi: int = 60) -> DataFrame:
    """Exact median delivery days over orders of any status with ``lo`` to ``hi`` days.

    An even count averages the middle two. Spark's exact percentile keeps one
    counter per distinct value, here at most ``hi - lo + 1``, so it merges
    partial results cheaply at any scale.
    """
    rows = orders_enriched_df.where(F.col("delivery_days").between(lo, hi))
    return rows.agg(F.median("delivery_days").cast("double").alias("median_days"))


def review_score_distribution(fact_reviews_df: DataFrame) -> DataFrame:
    """Deduplicated reviews per score, ascending with the NULL score last."""
    return (
        fact_reviews_df.groupBy("score")
        .agg(F.count(F.lit(1)).alias("reviews"))
        .orderBy(F.asc_nulls_last("score"))
    )


def orders_by_payment_type(orders_enriched_df: DataFrame) -> DataFrame:
    """Orders per most frequent payment type, descending, all statuses."""
    return (
        orders_enriched_df.where(F.col("payment_type").isNotNull())
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), F.asc("payment_type"))
    )


def dataset_volume(fact_orders: DataFrame, fact_order_items: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Headline sizes in one row: orders, items, unique customers, categories and the purchase date span.

    Each figure is a one-row aggregate; they are combined by joining one-row results.
    """
    orders = fact_orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("purchase_date").alias("first_day"),
        F.max("purchase_date").alias("last_day"),
    )
    items = fact_order_items.agg(F.count(F.lit(1)).alias("items"))
    people = dim_customers.agg(F.countDistinct("customer_unique_id").alias("unique_customers"))
    categories = dim_products.agg(F.countDistinct("category").alias("categories"))
    return (
        orders.crossJoin(items)
        .crossJoin(people)
        .crossJoin(categories)
        .select("orders", "items", "unique_customers", "categories", "first_day", "last_day")
    )


def _with_running_share(df: DataFrame, label: str) -> DataFrame:
    ranking = [F.desc_nulls_last("revenue"), F.asc_nulls_last(label)]
    everything = Window.partitionBy()
    running = Window.orderBy(*ranking).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_share = df.select(label, "revenue", ratio("revenue", F.sum("revenue").over(everything)).alias("share"))
    return with_share.select(label, "revenue", "share", F.sum("share").over(running).alias("cumulative_share")).orderBy(*ranking)


def category_revenue_share(category_sales_df: DataFrame) -> DataFrame:
    """Each category's share of delivered item revenue and the running share from the top down."""
    return _with_running_share(category_sales_df.select("category", "revenue"), "category")


def state_revenue_share(orders_enriched_df: DataFrame) -> DataFrame:
    """Each customer state's share of delivered revenue and the running share from the top down."""
    return _with_running_share(state_revenue(orders_enriched_df), "customer_state")


def review_satisfaction(fact_reviews_df: DataFrame) -> DataFrame:
    """Mean score and score-band shares over deduplicated reviews with a score."""
    score = F.col("score")
    scored = F.count(score)
    return fact_reviews_df.agg(
        F.avg(score).alias("avg_score"),
        ratio(F.count_if(score == 5), scored).alias("share_5"),
        ratio(F.count_if(score >= 4), scored).alias("share_4_plus"),
        ratio(F.count_if(score <= 3), scored).alias("share_3_minus"),
    )


def payment_type_share(orders_by_payment_type_df: DataFrame) -> DataFrame:
    """Each most frequent payment type's share of orders."""
    total = F.sum("orders").over(Window.partitionBy())
    return orders_by_payment_type_df.select("payment_type", "orders", ratio("orders", total).alias("share")).orderBy(
        F.desc("orders"), F.asc("payment_type")
    )


def repeat_order_rate(orders_enriched_df: DataFrame) -> DataFrame:
    """Share of orders beyond each person's first: (orders - unique buyers) / orders, any status."""
    return orders_enriched_df.agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_unique_id").alias("unique_customers"),
    ).select("orders", "unique_customers", ratio(F.col("orders") - F.col("unique_customers"), "orders").alias("rate"))
