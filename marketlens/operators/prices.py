"""Prices of sellers' products over time, as seen in their sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import ratio


def product_price_changes(stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Each sale of a seller's product at another price than at the latest earlier sale.

    The price of a moment is the lowest at which the seller sold the product
    then. Returns ``seller_id, product_id, changed_at, previous_at, old_price,
    new_price, change``. Items without a known purchase time, price, product or
    seller don't count, and repeated rows change nothing.

    A sale looks for the one before it within its day, and the first of a day in
    a summary with one row per day, so that no task holds all sales of a product.
    """
    times = stg_orders.where("order_id IS NOT NULL AND purchased_at IS NOT NULL").select("order_id", "purchased_at")
    sold = stg_order_items.where("price IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL").join(times, "order_id")
    product = ["seller_id", "product_id"]
    moments = sold.groupBy(*product, "purchased_at").agg(F.min("price").alias("price")).withColumn("day", F.col("purchased_at").cast("date"))
    sale = F.struct("purchased_at", "price")

    days = moments.groupBy(*product, "day").agg(F.max(sale).alias("last"))
    days = days.select(*product, "day", F.lag("last").over(Window.partitionBy(*product).orderBy("day")).alias("earlier"))
    within = F.lag(sale).over(Window.partitionBy(*product, "day").orderBy("purchased_at"))
    found = moments.withColumn("within", within).join(days, [*product, "day"])
    found = found.withColumn("previous", F.coalesce("within", "earlier")).where("price != previous.price")
    return found.select(
        *product,
        F.col("purchased_at").alias("changed_at"),
        F.col("previous.purchased_at").alias("previous_at"),
        F.col("previous.price").alias("old_price"),
        F.col("price").alias("new_price"),
        (ratio("price", "previous.price") - 1).alias("change"),
    )
