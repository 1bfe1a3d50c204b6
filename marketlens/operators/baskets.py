"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of one order that a task pairs with as many others at once.
TILE_PRODUCTS = 1_000


def bought_together(order_items: DataFrame, tile_products: int = TILE_PRODUCTS) -> DataFrame:
    """Every pair of products that share an order: ``product_a, product_b, orders_together, orders_a, orders_b, lift``.

    Takes raw item lines; a blank order or product doesn't count, and a product
    counts once per order. ``product_a`` is the smaller id. ``lift`` compares the
    shared orders with what chance would give.

    An order of more than ``tile_products`` products is cut into parts, and each
    two parts meet in a group of their own, so many tasks share a huge order.
    Orders of a single product take part in no join.
    """
    lines = order_items.where("order_id != '' AND product_id != ''").select("order_id", "product_id").distinct()
    sizes = lines.groupBy("order_id").agg(F.count("*").alias("products")).where("products > 1")
    parts = F.ceil(F.col("products") / tile_products).cast("int")
    baskets = lines.join(sizes, "order_id").select("order_id", "product_id", parts.alias("parts"))
    baskets = baskets.withColumn("part", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int"))

    # The tile (low, high) holds the products of both parts.
    first = baskets.select("order_id", F.col("product_id").alias("one"), F.col("part").alias("low"), F.explode(F.expr("sequence(part, parts - 1)")).alias("high"))
    second = baskets.select("order_id", F.col("product_id").alias("other"), F.explode(F.expr("sequence(0, part)")).alias("low"), F.col("part").alias("high"))
    pairs = first.join(second, ["order_id", "low", "high"]).where("low < high OR one < other")
    pairs = pairs.groupBy(F.least("one", "other").alias("product_a"), F.greatest("one", "other").alias("product_b"))
    pairs = pairs.agg(F.count("*").alias("orders_together"))

    orders = lines.groupBy("product_id").agg(F.count("*").alias("orders"))
    every = lines.agg(F.countDistinct("order_id")).scalar()
    counted = pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together").cast("double") * every / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
