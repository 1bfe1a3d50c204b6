"""Analyses over the warehouse: dashboards, sellers, cohorts, payments, reviews and delivery slack.

Every analysis is a grouped aggregation with map-side partial steps. Where a
measure needs distinct (entity, order) pairs, the pairs are reduced first so a
hot seller or person never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import MONEY, month_start, ratio, total, typed, whole_days
from marketlens.functions.columns import TIME_PATTERN
from marketlens.operators.marts import delivered, delivered_category_items


def monthly_kpis(orders_enriched_df: DataFrame) -> DataFrame:
    """Monthly dashboard of delivered orders: orders, revenue, freight, order value, delivery, on-time and score."""
    return (
        delivered(orders_enriched_df)
        .groupBy(month_start("purchase_date").alias("month"))
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum("freight").alias("freight"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.avg("on_time").alias("on_time_rate"),
            F.avg("avg_score").alias("avg_review_score"),
        )
        .select(
            "month",
            "orders",
            "revenue",
            "freight",
            ratio("revenue", "orders").alias("avg_order_value"),
            "avg_delivery_days",
            "on_time_rate",
            "avg_review_score",
        )
        .orderBy("month")
    )


def seller_performance(fact_order_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per seller: delivered item revenue and freight, items, distinct orders, mean order score and on-time rate.

    Item measures aggregate straight from the item rows; order measures come
    from distinct (seller, order) pairs so each order counts once per seller.
    """
    orders = delivered(fact_orders).select("order_id", "avg_score", "on_time")
    items = fact_order_items.join(orders, "order_id", "inner")
    per_pair = items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("revenue"),
        F.sum("freight").alias("freight"),
        F.max("avg_score").alias("avg_score"),
        F.max("on_time").alias("on_time"),
    )
    return per_pair.groupBy("seller_id").agg(
        F.sum("items").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("freight").alias("freight"),
        F.avg("avg_score").alias("avg_score"),
        F.avg(F.col("on_time").cast("int")).alias("on_time_rate"),
    )


def category_monthly_sales(fact_order_items: DataFrame, dim_products: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Delivered item revenue, items and distinct orders per category and purchase month."""
    items = delivered_category_items(fact_order_items, dim_products, fact_orders)
    return items.groupBy("category", month_start("purchase_date").alias("month")).agg(
        total("price").alias("revenue"),
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
    )


def score_by_delivery_timeliness(orders_enriched_df: DataFrame) -> DataFrame:
    """Mean review score and the share of low scores (at most 2) for delivered orders, on time versus late."""
    rows = delivered(orders_enriched_df).where(F.col("avg_score").isNotNull())
    return rows.groupBy("on_time").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("avg_score").alias("avg_score"),
        ratio(F.count_if(F.col("avg_score") <= 2), F.count(F.lit(1))).alias("share_low"),
    )


def customer_order_history(orders_enriched_df: DataFrame) -> DataFrame:
    """Per person: orders, delivered orders, first and last purchase, delivered revenue and whether they bought again."""
    is_delivered = F.col("order_status") == F.lit("delivered")
    return (
        orders_enriched_df.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(is_delivered).alias("delivered_orders"),
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
            F.coalesce(
                F.sum(F.when(is_delivered, F.col("revenue"))),
                F.lit(0).cast("decimal(38,2)"),
            ).alias("delivered_revenue"),
        )
        .withColumn("is_repeat", F.col("orders") > 1)
    )


def cohort_retention(orders_enriched_df: DataFrame) -> DataFrame:
    """Monthly buyer cohorts: people of each first-purchase month active in each later month.

    Orders are first reduced to distinct (person, month) pairs, which bounds a
    person by the number of months; the cohort month is the minimum over those
    pairs and joins back on the person.
    """
    active_months = (
        orders_enriched_df.where(F.col("customer_unique_id").isNotNull() & F.col("purchase_date").isNotNull())
        .select("customer_unique_id", month_start("purchase_date").alias("month"))
        .distinct()
    )
    cohorts = active_months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (
        active_months.join(cohorts, "customer_unique_id", "inner")
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return activity.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active",
        ratio("active", "cohort_size").alias("retention"),
    )


def payment_mix_by_month(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Payment rows, distinct orders and paid value per purchase month and payment type (every payment row)."""
    orders = stg_orders.select("order_id", month_start("purchased_at").alias("month"))
    return (
        stg_payments.join(orders, "order_id", "inner")
        .groupBy("month", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.countDistinct("order_id").alias("orders"),
            total("payment_value").alias("payment_value"),
        )
    )


def review_response_times(dedup: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per month of review creation: deduplicated reviews of known orders, mean whole days to the answer, answers after 3 days."""
    days = whole_days("created_at", "answered_at")
    return (
        dedup.where("review_id IS NOT NULL")
        .join(fact_orders.select("order_id"), "order_id", "left_semi")
        .groupBy(month_start("created_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg(days).alias("avg_response_days"),
            F.count_if(days > 3).alias("late_answers"),
        )
    )


def delivery_estimate_slack(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, mean whole days delivered ahead of the estimate, late orders."""
    rows = delivered(fact_orders).where(F.col("delivery_days").isNotNull() & F.col("estimated_days").isNotNull())
    joined = rows.join(dim_customers.select("customer_id", "customer_state"), "customer_id", "inner")
    return joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("estimated_days") - F.col("delivery_days")).alias("avg_slack"),
        F.count_if(~F.col("on_time")).alias("late_orders"),
    )


def order_status_by_month(stg_orders: DataFrame) -> DataFrame:
    """Orders per purchase month and exact status, every staged order included."""
    return stg_orders.groupBy(month_start("purchased_at").alias("month"), "order_status").agg(
        F.count(F.lit(1)).alias("orders")
    )


def seller_customer_lanes(fact_order_items: DataFrame, dim_sellers: DataFrame, fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Delivery per lane (seller state to customer state) for delivered orders.

    Per lane: item rows, distinct orders, freight total and mean freight per
    item, mean whole delivery days and on-time rate over the lane's distinct
    orders (an order shipping from two states counts once in each lane).
    Item measures reduce first to one row per (lane, order), so a hot seller
    state is combined map-side before the final shuffle.
    """
    orders = delivered(fact_orders).select("order_id", "customer_id", "delivery_days", "on_time")
    buyers = dim_customers.select("customer_id", "customer_state")
    rows = (
        fact_order_items.join(dim_sellers.select("seller_id", "seller_state"), "seller_id", "inner")
        .join(orders, "order_id", "inner")
        .join(buyers, "customer_id", "inner")
    )
    per_order = rows.groupBy("seller_state", "customer_state", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("freight").alias("freight"),
        F.max("delivery_days").alias("delivery_days"),
        F.max("on_time").alias("on_time"),
    )
    return (
        per_order.groupBy("seller_state", "customer_state")
        .agg(
            F.sum("items").alias("items"),
            F.count(F.lit(1)).alias("orders"),
            total("freight").alias("freight"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.avg(F.col("on_time").cast("int")).alias("on_time_rate"),
        )
        .withColumn("avg_freight", ratio("freight", "items"))
        .select("seller_state", "customer_state", "items", "orders", "freight", "avg_freight", "avg_delivery_days", "on_time_rate")
    )


def payment_reconciliation(order_headers: DataFrame, order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments don't add up to their items and freight: ``due``, ``paid`` and the ``difference``.

    Takes raw tables. Lines and payments that repeat their number within an order
    count once. An order may be found in only one of the two tables, and may be
    unknown; its status is then NULL. Both tables come down to one row per order
    before they meet.
    """

    def amounts(rows: DataFrame, number: str, count: str, amount: str, *columns: str) -> DataFrame:
        rows = rows.where("order_id != ''").select("order_id", number, F.struct(*(F.coalesce(typed(c, MONEY), F.lit(0)).alias(c) for c in columns)).alias("money"))
        once = rows.groupBy("order_id", number).agg(F.min("money").alias("money"))
        value = sum((F.col(f"money.{c}") for c in columns[1:]), F.col(f"money.{columns[0]}"))
        return once.groupBy("order_id").agg(F.count("*").alias(count), total(value).alias(amount))

    due = amounts(order_items, "order_item_id", "items", "due", "price", "freight_value")
    paid = amounts(payments, "payment_sequential", "payments", "paid", "payment_value")
    both = due.join(paid, "order_id", "full_outer").withColumns({c: F.coalesce(c, F.lit(0).cast("decimal(38,2)")) for c in ("due", "paid")})
    status = order_headers.select("order_id", "order_status")
    return both.where("paid != due").join(status, "order_id", "left").select(
        "order_id",
        "order_status",
        *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("items", "payments")),
        "due",
        "paid",
        (F.col("paid") - F.col("due")).cast("decimal(38,2)").alias("difference"),
    )


def seller_dispatch_delays(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per seller: orders, those that reached the carrier after the seller's limit, and who began late deliveries.

    Takes raw tables. An order counts if its carrier, delivery and estimated
    times are all valid, and for a seller if a line of theirs there has a valid
    limit; the latest one holds. Text that isn't a time counts as missing.
    """

    def time(column: str) -> Column:
        return F.when(F.col(column).rlike(TIME_PATTERN), F.col(column).try_cast("timestamp_ntz"))

    late = time("order_delivered_customer_date") > time("order_estimated_delivery_date")
    orders = order_headers.select("order_id", time("order_delivered_carrier_date").alias("dispatched_at"), late.alias("late"))
    orders = orders.where("order_id != '' AND dispatched_at IS NOT NULL AND late IS NOT NULL")
    limits = order_items.where("seller_id != ''").groupBy("seller_id", "order_id").agg(F.max(time("shipping_limit_date")).alias("limit"))
    sales = limits.where("limit IS NOT NULL").join(orders, "order_id").withColumn("slow", F.col("dispatched_at") > F.col("limit"))
    counts = sales.groupBy("seller_id").agg(
        F.count("*").alias("orders"),
        F.count_if("slow").alias("late_dispatches"),
        F.count_if(F.col("late") & F.col("slow")).alias("late_by_seller"),
        F.count_if(F.col("late") & ~F.col("slow")).alias("late_by_carrier"),
    )
    rate = ratio("late_dispatches", "orders").alias("late_dispatch_rate")
    return counts.select("seller_id", "orders", "late_dispatches", rate, "late_by_seller", "late_by_carrier")
